"""Test shuffle behaviour and edge cases in the reports on actual stops."""

import re
from datetime import datetime

import pytest

from railtally.operators import sequences
from railtally.operators.sequences import PIECE_LENGTH, collect_chunked_lists
from railtally.plans import stops
from tests.support import get_final_plan, frame, collect_sorted_rows, table

DAY = "20260317"


def stop(trn_no, src_seq, stn_nm, departs=None, arrives=None, run_ymd=DAY) -> dict:
    return {
        **{"run_ymd": run_ymd, "trn_no": trn_no, "src_seq": src_seq, "stn_nm": stn_nm},
        "trn_dptre_dt": departs and f"2026-03-17 {departs}:00.0",
        "trn_arvl_dt": arrives and f"2026-03-17 {arrives}:00.0",
    }


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_headways_shuffle_once_without_skew(spark, small_tables):
    plan = get_final_plan(stops.query_station_headways(spark, small_tables))
    assert extract_shuffle_keys(plan) == [["stn_nm", "run_ymd"]]


def test_skewed_day_is_partitioned_by_second(spark):
    sequence_df = spark.range(stops.CROWDED_DAY_STOPS + 1).withColumnRenamed(
        "id", "src_seq"
    )
    stops_df = sequence_df.crossJoin(
        table(spark, "run_stops", [stop("1", 1, "a", "06:00")]).drop("src_seq")
    )
    headways_df = stops.station_headways(stops_df)
    assert ["stn_nm", "run_ymd", "second"] in extract_shuffle_keys(
        get_final_plan(headways_df)
    )
    assert collect_sorted_rows(headways_df, "departures", "max_headway") == [
        (sequence_df.count(), 0)
    ]


@pytest.mark.parametrize("crowded_above", [0, 5, 100])
def test_headways_handle_duplicates_ties_and_null_keys(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(stops, "CROWDED_DAY_STOPS", crowded_above)
    departures = ["06:00", "06:05", "06:15", "06:15", "06:25"]
    stop_rows = [
        stop(str(index), 1, "ties", departure)
        for index, departure in enumerate(departures)
    ] * 2
    stop_rows += [stop("1", 2, "alone", "07:00")] * 3 + [stop("2", 2, "alone", "25:00")]
    stop_rows += [
        stop("1", 3, "same id", departure) for departure in ("08:00", "08:01")
    ]
    stop_rows += [
        stop(trn_no, None, "nulls", "09:00", run_ymd=None)
        for trn_no in (None, None, "1")
    ]
    stop_rows += [
        stop(trn_no, 4, station, "10:00") for trn_no in "12" for station in (None, "")
    ]
    assert collect_sorted_rows(
        stops.station_headways(table(spark, "run_stops", stop_rows))
    ) == [
        ("nulls", None, 2, 0, 0, datetime(2026, 3, 17, 9)),
        ("same id", DAY, 2, 60, 60, datetime(2026, 3, 17, 8)),
        ("ties", DAY, 5, 300, 600, datetime(2026, 3, 17, 6, 5)),
    ]


def test_short_runs_are_paired_with_one_scan_and_one_shuffle(spark, small_tables):
    plan = get_final_plan(stops.query_segment_run_times(spark, small_tables))
    assert sum("trn_no" in keys for keys in extract_shuffle_keys(plan)) == 1
    assert "ReusedExchange" not in plan and plan.count("FileScan") == 1


def test_segments_handle_duplicates_null_keys_and_multi_chunk_runs(spark):
    stop_rows = [
        stop("short", 1, "a", "06:00"),
        stop("short", 2, "b", arrives="06:10"),
    ] * 2
    stop_rows += [
        stop("long", 1, "a", "07:00"),
        stop("long", 5 * PIECE_LENGTH, "b", arrives="07:20"),
    ]
    stop_rows += [stop("below", -PIECE_LENGTH, "a"), stop("below", 0, "b")]
    stop_rows += [
        stop("blank", seq, station)
        for seq, station in enumerate(["a", None, "b", "", "a"])
    ]
    stop_rows += [
        stop(None, 1, "a"),
        stop(None, PIECE_LENGTH, "b"),
        stop("short", None, "c"),
    ]
    run_times_df = stops.segment_run_times(table(spark, "run_stops", stop_rows))
    assert collect_sorted_rows(run_times_df) == [("a", "b", 3, 2, 600, 600, 900.0)]


@pytest.mark.parametrize("most_keys", [1, 100])
def test_excluding_first_items_preserves_adjacent_pairs(spark, monkeypatch, most_keys):
    monkeypatch.setattr(sequences, "MOST_BROADCAST_KEYS", most_keys)
    boundaries = [
        -(2**63),
        -PIECE_LENGTH,
        1 - PIECE_LENGTH,
        PIECE_LENGTH - 1,
        PIECE_LENGTH,
        2**63 - 1,
    ]
    rows = [
        (f"{low} {high}", position, value)
        for low in boundaries
        for high in boundaries
        for position in (low, high, None)
        for value in (None, 1, 1, 2)
    ]
    lists = collect_chunked_lists(
        frame(spark, "key string, at long, value int", rows), ["key"], "at"
    )
    expected_df = lists.neighbours().filter("previous IS NOT NULL")
    pairs_df = lists.neighbours(with_first=False)
    columns = ("key", "previous.*", "this.*")
    assert collect_sorted_rows(pairs_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )
    assert ("Broadcast" in get_final_plan(pairs_df)) == (
        most_keys > len(boundaries) ** 2
    )
