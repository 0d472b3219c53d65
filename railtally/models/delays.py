"""Regression analysis and forecasting of arrival delays."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.basics import is_non_empty, integer_divide
from railtally.functions.times import minute_of_day
from railtally.models.effects import (
    EffectsModel,
    fit_effects,
    mean_residual,
    median_residual,
)
from railtally.plans.punctuality import (
    current_delays,
    known_arrivals,
    filter_valid_dates,
)
from railtally.sources.inputs import read_table
from railtally.workspace import materialize_measuring

log = logging.getLogger(__name__)

# Absolute delays above this many minutes may be caused by midnight wraparound.
MAX_PLAUSIBLE_DELAY = 360
HELD_OUT_DAYS = 7

_KEY = ("run_ymd", "trn_no", "dptre_stn_nm")


@dataclass(frozen=True)
class Backtest:
    """A model trained on earlier dates, with its predictions and errors on the held-out dates."""

    model: EffectsModel
    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def line_delay_regression(delays: DataFrame) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay for each named line.

    The fit uses exact integer sums, so the result is independent of row order and a constant delay
    has a variance of exactly zero.
    """
    x, y = F.col("dep_delay"), F.col("arr_delay")

    def exact_sum(value: Column) -> Column:
        return F.sum(value).cast("decimal(19,0)")

    def scaled_cov(a: Column, b: Column) -> Column:
        return (F.count("*") * exact_sum(a * b) - exact_sum(a) * exact_sum(b)).cast(
            "double"
        )

    slope = F.try_divide(scaled_cov(x, y), scaled_cov(x, x))
    return (
        _plausible_delays(delays)
        .filter(is_non_empty("mrnt_nm"))
        .groupBy("mrnt_nm")
        .agg(
            F.count("*").alias("runs"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            (slope * F.try_divide(scaled_cov(x, y), scaled_cov(y, y))).alias(
                "r_squared"
            ),
        )
    )


def backtest_late_arrivals(
    delays: DataFrame, held_out_days: int = HELD_OUT_DAYS
) -> Backtest:
    """Backtest a pre-departure model of late-arrival probability based on line, hour and train.

    The metric is mean squared error. The baseline always predicts the training set's late rate.
    """
    runs = known_arrivals(delays).select(
        *_KEY,
        "mrnt_nm",
        integer_divide(minute_of_day("plan_dep"), 60).alias("dep_hour"),
        (F.col("arr_delay") > 0).alias("is_late"),
    )
    training, held_out = _split_by_date(runs, held_out_days)
    label = F.col("is_late").cast("double")
    late_rate = F.lit(training.agg(F.coalesce(F.avg(label), F.lit(0.5))).first()[0])
    factors = ["mrnt_nm", "dep_hour", "trn_no"]
    model = fit_effects(
        training, label, late_rate, factors, mean_residual, prior_examples=5
    )
    probability = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("estimate")))
    predictions = model.predict(held_out, "estimate").select(
        *_KEY, "is_late", probability.alias("late_probability")
    )
    errors = [
        (label - estimate) ** 2 for estimate in (F.col("late_probability"), late_rate)
    ]
    return _evaluate_backtest(
        "late arrivals, mean squared error", model, predictions, *errors
    )


def backtest_arrival_delays(
    delays: DataFrame, held_out_days: int = HELD_OUT_DAYS
) -> Backtest:
    """Backtest a post-departure model of arrival delay in minutes: the departure delay plus
    effects for the line, the departure delay bucket and the train.

    The metric is mean absolute error. The baseline predicts the departure delay unchanged.
    """
    dep_delay = F.col("dep_delay")
    # Log-scale buckets: two for each doubling of the delay.
    bucket = F.signum(dep_delay).cast("int") * F.floor(2 * F.log2(1 + F.abs(dep_delay)))
    runs = _plausible_delays(delays).select(
        *_KEY, "mrnt_nm", "dep_delay", bucket.alias("dep_band"), "arr_delay"
    )
    training, held_out = _split_by_date(runs, held_out_days)
    arr_delay = F.col("arr_delay")
    factors = ["mrnt_nm", "dep_band", "trn_no"]
    model = fit_effects(
        training, arr_delay, dep_delay, factors, median_residual, prior_examples=2
    )
    predictions = model.predict(held_out, "predicted_delay").select(
        *_KEY, "dep_delay", "arr_delay", "predicted_delay"
    )
    errors = [
        F.abs(arr_delay - estimate)
        for estimate in (F.col("predicted_delay"), dep_delay)
    ]
    return _evaluate_backtest(
        "arrival delays, mean absolute error", model, predictions, *errors
    )


def _plausible_delays(delays: DataFrame) -> DataFrame:
    bounds = -MAX_PLAUSIBLE_DELAY, MAX_PLAUSIBLE_DELAY
    is_plausible = F.col("dep_delay").between(*bounds) & F.col("arr_delay").between(
        *bounds
    )
    return current_delays(delays).filter(is_plausible)


def _split_by_date(runs: DataFrame, held_out_days: int) -> tuple[DataFrame, DataFrame]:
    runs, metrics = materialize_measuring(
        filter_valid_dates(runs), days=F.collect_set("day")
    )
    is_held_out = F.col("day").isin(sorted(metrics["days"])[-held_out_days:])
    return runs.filter(~is_held_out), runs.filter(is_held_out)


def _evaluate_backtest(
    name: str,
    model: EffectsModel,
    predictions: DataFrame,
    error: Column,
    baseline_error: Column,
) -> Backtest:
    predictions, metrics = materialize_measuring(
        predictions, model=F.avg(error), baseline=F.avg(baseline_error)
    )
    log.info(
        "%s on held-out dates: %s, baseline %s",
        name,
        metrics["model"],
        metrics["baseline"],
    )
    return Backtest(model, predictions, metrics["model"], metrics["baseline"])


def query_line_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much departure delay propagates to arrival on each line."""
    return line_delay_regression(read_table(spark, data_dir, "train_delay"))


def query_late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-arrival probability for runs on the last seven dates."""
    return backtest_late_arrivals(
        read_table(spark, data_dir, "train_delay")
    ).predictions


def query_arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay for runs on the last seven dates."""
    backtest = backtest_arrival_delays(read_table(spark, data_dir, "train_delay"))
    return backtest.predictions.drop("dep_delay")
