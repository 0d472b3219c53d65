"""Fast aggregates over the full history, computed from compact, mergeable summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.basics import is_non_empty
from railtally.plans.punctuality import REPORTED_PERCENTILES
from railtally.sources.inputs import read_table
from railtally.sources.tables import overwrite_table
from railtally.workspace import materialize_measuring, new_scratch_path

# A train sketch retains up to about 2^13 hashes. It is exact below that, with about 1% error above.
TRAIN_SKETCH_BITS = 13


def approx_delay_quantiles(delays: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate arrival delay percentiles per origin, with relative rank error up to ``rank_error``."""
    probabilities = [percent / 100 for percent in REPORTED_PERCENTILES]
    estimates = F.percentile_approx("arr_delay", probabilities, int(1 / rank_error))
    return (
        delays.dropna(subset=["dptre_stn_nm", "arr_delay"])
        .groupBy("dptre_stn_nm")
        .agg(
            F.count("*").alias("known_arrivals"),
            *(estimates[i].alias(f"p{p}") for i, p in enumerate(REPORTED_PERCENTILES)),
        )
    )


def daily_train_sketches(stops: DataFrame) -> DataFrame:
    """Build a theta sketch of the distinct ``trains`` per station and service date."""
    # Hash the train number first, because the sketch ignores empty strings.
    train_sketch = F.theta_sketch_agg(F.xxhash64("trn_no"), TRAIN_SKETCH_BITS)
    named_stops = stops.filter(is_non_empty("stn_nm"))
    return named_stops.groupBy("stn_nm", "run_ymd").agg(train_sketch.alias("trains"))


def approx_station_trains(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trains per station by merging the given :func:`daily_train_sketches`."""
    trains_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("trains", TRAIN_SKETCH_BITS)
    )
    return sketches.groupBy("stn_nm").agg(
        F.count("*").alias("service_days"), trains_estimate.alias("trains_estimate")
    )


def frequent_routes(schedule: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Return the origin-terminus pairs with at least ``1 / support_denominator`` of all runs.

    The counts are exact. Unlike a sketch, their state grows with the number of routes, but each
    task shuffles only one partial count per route, and the merge is distributed across executors.
    """
    route_counts = (
        schedule.filter(is_non_empty("dptre_stn_nm") & is_non_empty("arvl_stn_nm"))
        .groupBy("dptre_stn_nm", "arvl_stn_nm")
        .agg(F.count("*").alias("runs_estimate"))
    )
    route_counts, metrics = materialize_measuring(
        route_counts, runs=F.sum("runs_estimate")
    )
    return route_counts.withColumn(
        "total_runs", F.lit(metrics["runs"]).cast("long")
    ).filter(F.col("runs_estimate") * support_denominator >= F.col("total_runs"))


def query_approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate arrival delay percentiles per origin."""
    return approx_delay_quantiles(read_table(spark, data_dir, "train_delay"))


def query_approx_station_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distinct train count per station, from stored daily sketches."""
    sketches = daily_train_sketches(read_table(spark, data_dir, "run_stops"))
    return approx_station_trains(
        overwrite_table(sketches, new_scratch_path(spark, "train-sketches"))
    )


def query_approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent routes in the timetable."""
    return frequent_routes(read_table(spark, data_dir, "train_schedule"))
