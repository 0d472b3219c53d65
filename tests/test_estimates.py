"""Test the bounds, invariants and accuracy of sketches and models, whose results are approximate."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from railtally.models.delays import (
    backtest_arrival_delays,
    backtest_late_arrivals,
    query_arrival_delay_model,
    query_late_arrival_model,
)
from railtally.models.lines import query_line_name_model, with_predicted_line
from railtally.models.stations import (
    query_station_profile_clusters,
    station_profile_clusters,
)
from railtally.plans import sketches
from railtally.sources.inputs import read_table
from tests.support import collect_sorted_rows, table

KEY = ("run_ymd", "trn_no", "dptre_stn_nm")
BACKTESTS = pytest.mark.parametrize(
    ("backtest", "estimate", "usable"),
    [
        (backtest_late_arrivals, "late_probability", "arr_delay IS NOT NULL"),
        (
            backtest_arrival_delays,
            "predicted_delay",
            "abs(arr_delay) <= 360 AND abs(dep_delay) <= 360",
        ),
    ],
    ids=["late", "minutes"],
)


def test_train_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    stops_df = spark.range(400_000).select(
        F.lit("서울").alias("stn_nm"),
        (F.col("id") % 3).cast("string").alias("run_ymd"),
        (F.col("id") % 200_000).cast("string").alias("trn_no"),
    )
    daily_df = sketches.daily_train_sketches(stops_df)
    assert daily_df.agg(F.max(F.length("trains"))).first()[0] < 140_000
    result = collect_sorted_rows(sketches.approx_station_trains(daily_df))
    assert result == [("서울", 3, pytest.approx(200_000, rel=0.05))]
    with_duplicates_df = sketches.daily_train_sketches(
        stops_df.union(stops_df).repartition(5)
    )
    assert (
        collect_sorted_rows(sketches.approx_station_trains(with_duplicates_df))
        == result
    )


def test_late_arrival_model_beats_any_constant_baseline_on_held_out_dates(
    spark, medium_tables
):
    result = backtest_late_arrivals(read_table(spark, medium_tables, "train_delay"))
    is_late, probability = np.array(
        collect_sorted_rows(result.predictions, "is_late", "late_probability")
    ).T
    assert len(is_late) > 1000 and 0 <= probability.min() and probability.max() <= 1
    assert result.error == pytest.approx(np.mean((is_late - probability) ** 2))
    assert result.error < 0.9 * is_late.var() <= 0.9 * result.baseline_error
    predictions_df = query_late_arrival_model(spark, medium_tables)
    brier_score = F.avg((F.col("is_late").cast("int") - F.col("late_probability")) ** 2)
    assert predictions_df.agg(brier_score).first()[0] == pytest.approx(result.error)


def test_arrival_model_beats_departure_delay_baseline_on_held_out_dates(
    spark, medium_tables
):
    result = backtest_arrival_delays(read_table(spark, medium_tables, "train_delay"))
    columns = ("dep_delay", "arr_delay", "predicted_delay")
    dep_delay, arr_delay, predicted_delay = np.array(
        collect_sorted_rows(result.predictions, *columns)
    ).T
    assert result.error == pytest.approx(np.abs(arr_delay - predicted_delay).mean())
    assert result.baseline_error == pytest.approx(np.abs(arr_delay - dep_delay).mean())
    assert len(arr_delay) > 1000 and result.error < 0.9 * result.baseline_error
    predictions_df = query_arrival_delay_model(spark, medium_tables)
    mae = F.avg(F.abs(F.col("arr_delay") - F.col("predicted_delay")))
    assert predictions_df.agg(mae).first()[0] == pytest.approx(result.error)


@BACKTESTS
def test_models_predict_without_training_data(spark, backtest, estimate, usable):
    run = dict(
        id=1,
        run_ymd="20260317",
        trn_no="1",
        dptre_stn_nm="서울",
        dep_delay=1,
        arr_delay=9,
    )
    [(prediction,)] = collect_sorted_rows(
        backtest(table(spark, "train_delay", [run])).predictions, estimate
    )
    assert 0 < prediction <= 1
    assert backtest(table(spark, "train_delay", [])).predictions.isEmpty()


def test_line_prediction_falls_back_from_train_to_route_to_most_frequent_line(spark):
    def make_run(trn_no, origin, terminus, **extra_fields) -> dict:
        return {
            "trn_no": trn_no,
            "dptre_stn_nm": origin,
            "arvl_stn_nm": terminus,
            **extra_fields,
        }

    history = [
        make_run("1", "a", "b", mrnt_nm="가선"),
        make_run("", "a", "c", mrnt_nm="나선"),
    ]
    history += 3 * [make_run("3", "x", "y", mrnt_nm="다선")] + 9 * [
        make_run("1", "a", "b", mrnt_nm="")
    ]
    feature_rows = [("1", "x", "y"), ("9", "a", "c"), (None, None, "b"), ("", "p", "q")]
    plans_df = table(
        spark,
        "run_plans",
        [make_run(*features, src_seq=n) for n, features in enumerate(feature_rows)],
    )

    def predict_lines(delays: list[dict]) -> list[str]:
        predictions_df = with_predicted_line(
            plans_df, table(spark, "train_delay", delays)
        )
        return [
            line
            for _, line in collect_sorted_rows(
                predictions_df, "src_seq", "predicted_line"
            )
        ]

    assert predict_lines(history) == ["가선", "나선", "가선", "다선"]
    assert predict_lines([]) == [None] * 4


@pytest.mark.parametrize("shapes", [0, 1, 2, 4])
def test_one_cluster_per_profile_when_few_are_distinct(spark, shapes):
    stops = [
        {"trn_no": name, "stn_nm": name, "trn_dptre_dt": f"2026-3-7 {hour}:0:0.0"}
        for hour in range(shapes)
        for name in (f"{hour}", f"twin of {hour}")
    ]
    clustered_df = station_profile_clusters(table(spark, "run_stops", stops))
    pairs = set(collect_sorted_rows(clustered_df, "peak_hour", "cluster_no"))
    assert sorted(cluster for _, cluster in pairs) == list(range(shapes))
