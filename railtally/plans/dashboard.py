"""Dashboard datasets, aggregated from the serving tables without deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.basics import is_non_empty, fill_null
from railtally.functions.times import parse_service_date, parse_timestamp, service_date
from railtally.operators.joins import lookup_join
from railtally.operators.ranking import with_rank
from railtally.plans.delays import run_delays
from railtally.plans.timetable import filter_runs
from railtally.schemas import MAIN_STATION
from railtally.sources.inputs import read_table, read_tables
from railtally.workspace import materialize

NETWORK_SCOPE = "all"
UNKNOWN_HOUR = -1


def arrival_counts(late_above: int = 0) -> list[Column]:
    """Return the ``runs``, ``known_arrivals`` and ``late_arrivals`` aggregates for delay rows."""
    return [
        F.count("*").alias("runs"),
        F.count("arr_delay").alias("known_arrivals"),
        F.count_if(F.col("arr_delay") > late_above).alias("late_arrivals"),
    ]


def daily_runs(schedule: DataFrame) -> DataFrame:
    """Count stored runs and distinct trains per service date."""
    return (
        _drop_null_dates(schedule)
        .groupBy("run_ymd")
        .agg(F.count("*").alias("runs"), F.count_distinct("trn_no").alias("trains"))
    )


def daily_delays(delays: DataFrame, late_above: int = 0) -> DataFrame:
    """Return the count and share of arrivals over ``late_above`` minutes late per service date."""
    daily_df = (
        _drop_null_dates(delays).groupBy("run_ymd").agg(*arrival_counts(late_above))
    )
    return daily_df.withColumn(
        "late_share", F.try_divide("late_arrivals", "known_arrivals")
    )


def destination_share(schedule: DataFrame, station: str = MAIN_STATION) -> DataFrame:
    """Return each destination's daily runs, share and rank, network-wide and from ``station``."""
    day_keys = ["scope", "run_ymd"]
    is_from_station = F.col("dptre_stn_nm") == station
    scopes = F.when(is_from_station, F.lit([NETWORK_SCOPE, station])).otherwise(
        F.lit([NETWORK_SCOPE])
    )
    scoped_df = _drop_null_dates(schedule).select(
        F.explode(scopes).alias("scope"), "run_ymd", fill_null("arvl_stn_nm", "")
    )
    destinations_df = materialize(
        scoped_df.groupBy(*day_keys, "arvl_stn_nm").agg(F.count("*").alias("runs"))
    )
    totals_df = destinations_df.groupBy(*day_keys).agg(F.sum("runs").alias("total"))
    return lookup_join(
        with_rank(destinations_df, day_keys, "runs", "arvl_stn_nm"), totals_df, day_keys
    ).select(
        *day_keys,
        "arvl_stn_nm",
        "runs",
        (F.col("runs") / F.col("total")).alias("share"),
        "place"
    )


def line_mean_delay(delays: DataFrame) -> DataFrame:
    """Rank lines by mean arrival delay, highest first. Early arrivals count as negative delays."""
    lines_df = (
        delays.filter(F.col("mrnt_nm").isNotNull())
        .groupBy("mrnt_nm")
        .agg(*arrival_counts(), F.sum("arr_delay").alias("total_delay"))
        .withColumn("mean_delay", F.try_divide("total_delay", "known_arrivals"))
    )
    return with_rank(lines_df, [], "mean_delay", "mrnt_nm")


def hourly_runs(schedule: DataFrame) -> DataFrame:
    """Count planned departures per service date and hour. Unparseable times map to hour -1."""
    hour = F.coalesce(F.hour(parse_timestamp("trn_plan_dptre_dt")), F.lit(UNKNOWN_HOUR))
    hourly_groups = _drop_null_dates(schedule).groupBy(
        "run_ymd", hour.alias("dep_hour")
    )
    return hourly_groups.agg(F.count("*").alias("runs"))


def daily_headlines(
    destinations: DataFrame, hourly_counts: DataFrame, delays: DataFrame
) -> DataFrame:
    """Summarize daily runs, top destination, busiest and quietest hours, and previous-day delays.

    ``destinations`` and ``hourly_counts`` are the results of :func:`destination_share` and
    :func:`hourly_runs`. Ties are broken by ascending name or hour.
    """
    runs, hour = F.col("runs"), F.col("dep_hour")
    is_valid_date = parse_service_date("run_ymd").isNotNull()
    traffic_df = (
        hourly_counts.filter(is_valid_date)
        .groupBy("run_ymd")
        .agg(
            F.sum(runs).alias("runs"),
            _top_name_by_score("dep_hour", runs, among=hour != UNKNOWN_HOUR).alias(
                "busiest_hour"
            ),
            _top_name_by_score("dep_hour", -runs, among=hour != UNKNOWN_HOUR).alias(
                "quietest_hour"
            ),
        )
    )
    top_destinations_df = (
        destinations.filter(F.col("scope") == NETWORK_SCOPE)
        .groupBy("run_ymd")
        .agg(
            _top_name_by_score(
                "arvl_stn_nm", runs, among=is_non_empty("arvl_stn_nm")
            ).alias("top_destination")
        )
    )
    mean_delay = F.col("mean_delay")
    named_line_mean = F.when(is_non_empty("mrnt_nm"), F.avg("arr_delay"))
    previous_day_df = (
        delays.groupBy("run_ymd", "mrnt_nm")
        .agg(*arrival_counts(), named_line_mean.alias("mean_delay"))
        .groupBy(service_date(parse_service_date("run_ymd"), 1).alias("run_ymd"))
        .agg(
            F.sum("late_arrivals").alias("previous_delays"),
            _top_name_by_score(
                "mrnt_nm", mean_delay, among=mean_delay.isNotNull()
            ).alias("worst_line"),
            F.max(mean_delay).alias("worst_line_delay"),
        )
    )
    return (
        traffic_df.join(top_destinations_df, "run_ymd", "left")
        .join(previous_day_df, "run_ymd", "left")
        .select(
            "run_ymd",
            "runs",
            "top_destination",
            "busiest_hour",
            "quietest_hour",
            fill_null("previous_delays", 0),
            "worst_line",
            "worst_line_delay",
        )
    )


def _drop_null_dates(df: DataFrame) -> DataFrame:
    return df.filter(F.col("run_ymd").isNotNull())


def _top_name_by_score(name_col: str, score: Column, among: Column) -> Column:
    return F.min_by(name_col, F.when(among, F.struct(-score, name_col)))


def query_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned trains per day."""
    return daily_runs(read_table(spark, data_dir, "train_schedule"))


def query_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late arrivals per day."""
    return daily_delays(read_table(spark, data_dir, "train_delay"))


def query_destination_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's share of daily runs."""
    return destination_share(read_table(spark, data_dir, "train_schedule"))


def query_line_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lines by mean arrival delay."""
    return line_mean_delay(read_table(spark, data_dir, "train_delay"))


def query_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned departures per day and hour."""
    return hourly_runs(read_table(spark, data_dir, "train_schedule"))


def query_main_station_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lines by mean arrival delay of trains from the main station, using plans and stops."""
    plans, stops = read_tables(spark, data_dir, "run_plans", "run_stops")
    return line_mean_delay(run_delays(filter_runs(plans, origin=MAIN_STATION), stops))
