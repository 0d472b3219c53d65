"""Route, station and segment reports computed from actual stops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.functions.basics import is_non_empty
from railtally.functions.times import (
    SECONDS_PER_DAY,
    from_seconds,
    parse_timestamp,
    to_seconds,
)
from railtally.operators.projection import with_computed
from railtally.operators.quantiles import (
    histogram,
    mean,
    median,
    row_count,
    value_count,
)
from railtally.operators.sequences import collect_chunked_lists
from railtally.schemas import RUN_KEYS
from railtally.sources.inputs import read_table

ROUTE_SEPARATOR = " > "
UNKNOWN_STOP_NAME = "?"

STATION_DAY_KEYS = ["stn_nm", "run_ymd"]
# Skew threshold: above this many stops, pre-aggregating a station-day by second reduces its size.
CROWDED_DAY_STOPS = SECONDS_PER_DAY


def departure_second() -> Column:
    """Return a stop's departure time in whole seconds, or null if it cannot be parsed."""
    return to_seconds(parse_timestamp("trn_dptre_dt"))


def arrival_second() -> Column:
    """Return a stop's arrival time in whole seconds, or null if it cannot be parsed."""
    return to_seconds(parse_timestamp("trn_arvl_dt"))


def distinct_stops_with_metric(
    stops: DataFrame, metric_name: str, metric: Column, gather_by: Sequence[str] = ()
) -> DataFrame:
    """Return distinct stops with a station name and a non-null ``metric``, added as ``metric_name``.

    ``gather_by`` lists optional repartition keys. Each group, including duplicates, must fit in one
    task. Later operations on these keys then reuse the deduplication shuffle.
    """
    with_metric = with_computed(
        stops.filter(is_non_empty("stn_nm")), **{metric_name: metric}
    )
    valid_stops = with_metric.filter(F.col(metric_name).isNotNull())
    projected = valid_stops.select(*RUN_KEYS, "src_seq", "stn_nm", metric_name)
    return (projected.repartition(*gather_by) if gather_by else projected).distinct()


def legs(stops: DataFrame, timed: bool = True) -> DataFrame:
    """Return each run's pairs of consecutive stops as ``from_stn`` and ``to_stn``.

    The two station names must be non-empty and different. If ``timed`` is set, also include
    ``departs`` and ``arrives`` in whole seconds, null where invalid.
    """
    stop_time_cols = [
        departure_second().alias("departs"),
        arrival_second().alias("arrives"),
    ]
    leg_time_cols = [F.col("previous.departs"), F.col("this.arrives")]
    projected = stops.select(
        *RUN_KEYS, "src_seq", "stn_nm", *(stop_time_cols if timed else [])
    )
    stop_pairs = (
        collect_chunked_lists(projected, RUN_KEYS, "src_seq")
        .neighbours(with_first=False)
        .select(
            *RUN_KEYS,
            F.col("this.src_seq"),
            F.col("previous.stn_nm").alias("from_stn"),
            F.col("this.stn_nm").alias("to_stn"),
            *(leg_time_cols if timed else []),
        )
    )
    stations_differ = F.col("from_stn") != F.col("to_stn")
    return stop_pairs.filter(
        is_non_empty("from_stn") & is_non_empty("to_stn") & stations_differ
    )


def train_stop_patterns(stops: DataFrame) -> DataFrame:
    """Return each train's most frequent station sequence, breaking ties by latest service date."""
    stop_name = (
        F.when(is_non_empty("stn_nm"), F.col("stn_nm"))
        .otherwise(UNKNOWN_STOP_NAME)
        .alias("name")
    )
    route_chunk = F.struct(
        "piece_no", F.array_join("items.name", ROUTE_SEPARATOR).alias("names")
    )
    route = F.array_join(
        F.sort_array(F.collect_list(route_chunk))["names"], ROUTE_SEPARATOR
    )
    routes = (
        collect_chunked_lists(
            stops.select(*RUN_KEYS, "src_seq", stop_name), RUN_KEYS, "src_seq"
        )
        .pieces.groupBy(*RUN_KEYS)
        .agg(route.alias("route"))
        .groupBy("trn_no", "route")
        .agg(F.count("*").alias("route_runs"), F.max("run_ymd").alias("last_ymd"))
    )
    return routes.groupBy("trn_no").agg(
        F.sum("route_runs").alias("runs"),
        F.count("*").alias("routes"),
        F.max_by("route", F.struct("route_runs", "last_ymd")).alias("usual_route"),
        F.max("route_runs").alias("usual_runs"),
    )


def station_dwell_times(stops: DataFrame) -> DataFrame:
    """Compute dwell time statistics per station in seconds, excluding negative durations."""
    dwell_times = distinct_stops_with_metric(
        stops, "seconds", departure_second() - arrival_second()
    )
    return histogram(
        dwell_times.filter(F.col("seconds") >= 0), ["stn_nm"], "seconds"
    ).agg(
        row_count().alias("calls"),
        mean("seconds").alias("mean_seconds"),
        median("seconds").alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def segment_run_times(stops: DataFrame) -> DataFrame:
    """Compute travel time statistics for each pair of consecutive stations, per direction."""
    duration = F.col("arrives") - F.col("departs")
    leg_durations = legs(stops).withColumn("seconds", F.when(duration > 0, duration))
    return histogram(leg_durations, ["from_stn", "to_stn"], "seconds").agg(
        row_count().alias("legs"),
        value_count("seconds").alias("timed_legs"),
        F.min("seconds").alias("min_seconds"),
        median("seconds").alias("median_seconds"),
        mean("seconds").alias("mean_seconds"),
    )


def station_headways(stops: DataFrame) -> DataFrame:
    """Compute headways (seconds between consecutive departures) per station and service date.

    A non-skewed station-day is shuffled once, to a single task. A skewed one is distributed across
    all tasks and pre-aggregated by second, which limits its window to one row per second.
    """
    skewed_keys = F.broadcast(_find_skewed_station_days(stops))
    regular, skewed = (
        stops.join(skewed_keys, STATION_DAY_KEYS, how) for how in ("anti", "semi")
    )
    regular_departures = distinct_stops_with_metric(
        regular, "second", departure_second(), gather_by=STATION_DAY_KEYS
    )
    skewed_departures = distinct_stops_with_metric(skewed, "second", departure_second())
    return _aggregate_headways(
        regular_departures.withColumn("count", F.lit(1))
    ).unionByName(
        _aggregate_headways(
            skewed_departures.groupBy(*STATION_DAY_KEYS, "second").count()
        )
    )


def _find_skewed_station_days(stops: DataFrame) -> DataFrame:
    """Return the station-day keys with too many stops for one task.

    The result is capped at the shuffle partition count, since any further key has fewer rows than
    an average task.
    """
    num_partitions = int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stop_counts = (
        stops.filter(is_non_empty("stn_nm")).groupBy(*STATION_DAY_KEYS).count()
    )
    skewed = stop_counts.filter(F.col("count") > CROWDED_DAY_STOPS)
    return (
        skewed.orderBy(F.desc("count"), *STATION_DAY_KEYS)
        .limit(num_partitions)
        .drop("count")
    )


def _aggregate_headways(seconds: DataFrame) -> DataFrame:
    """Compute headway statistics per station-day from rows of ``second`` and departure ``count``."""
    day_window = Window.partitionBy(*STATION_DAY_KEYS).orderBy("second")
    second = F.col("second")
    prev_second = F.col("before")
    headway_structs = F.array(
        _headway_struct(length=second - prev_second, start=prev_second, times=F.lit(1)),
        _headway_struct(length=F.lit(0), start=second, times=F.col("count") - 1),
    )
    headways = (
        seconds.withColumn("before", F.lag(second).over(day_window))
        .select(*STATION_DAY_KEYS, F.inline(headway_structs))
        .filter(F.col("start").isNotNull() & (F.col("times") > 0))
    )
    longest_then_earliest = F.struct(-F.col("headway"), "start")
    return histogram(
        headways, STATION_DAY_KEYS, "headway", weight="times", merge=False
    ).agg(
        (row_count() + 1).alias("departures"),
        median("headway").alias("median_headway"),
        F.max("headway").alias("max_headway"),
        from_seconds(F.min_by("start", longest_then_earliest)).alias(
            "longest_wait_from"
        ),
    )


def _headway_struct(length: Column, start: Column, times: Column) -> Column:
    return F.struct(length.alias("headway"), start.alias("start"), times.alias("times"))


def query_train_stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each train's most frequent stop pattern, which is not in the timetable."""
    return train_stop_patterns(read_table(spark, data_dir, "run_stops"))


def query_station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train dwell times at each station."""
    return station_dwell_times(read_table(spark, data_dir, "run_stops"))


def query_segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel times between consecutive stations."""
    return segment_run_times(read_table(spark, data_dir, "run_stops"))


def query_station_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time between consecutive departures at each station."""
    return station_headways(read_table(spark, data_dir, "run_stops"))
