"""Data quality reports on the actual stops feed: completeness, validity and impact on delay metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.basics import ColumnOrName, is_non_empty
from railtally.functions.delays import clock_minutes, wrap_midnight
from railtally.functions.times import (
    MICROS_PER_MINUTE,
    extract_hhmm,
    to_micros,
    parse_service_date,
    parse_timestamp,
    to_local,
)
from railtally.operators.latest import latest_per_key
from railtally.operators.projection import with_computed
from railtally.operators.sequences import collect_chunked_lists
from railtally.plans.delays import position_if_present
from railtally.plans.timetable import latest_plans
from railtally.schemas import RUN_KEYS
from railtally.sources.inputs import read_table, read_tables

# Candidate start hours for the delay job, in local time on the morning after the service date.
CUTOFF_HOURS = (2, 4, 6)

_MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def actuals_readiness(
    stops: DataFrame, cutoff_hours: Sequence[int] = CUTOFF_HOURS
) -> DataFrame:
    """Count the runs that are complete, partial or absent in the source, per date and cutoff hour."""
    runs = stops.groupBy(*RUN_KEYS).agg(
        _micros_since_service_day_end(F.min("listed_at")).alias("first_listed"),
        _micros_since_service_day_end(F.max("listed_at")).alias("last_listed"),
    )
    cutoff = F.col("cutoff_hour") * _MICROS_PER_HOUR
    has_stops = F.col("first_listed") <= cutoff
    is_complete = F.col("last_listed") <= cutoff
    return (
        runs.select("*", F.explode(F.lit(list(cutoff_hours))).alias("cutoff_hour"))
        .filter(is_complete.isNotNull())
        .groupBy("run_ymd", "cutoff_hour")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_complete).alias("whole_runs"),
            F.count_if(has_stops & ~is_complete).alias("partial_runs"),
            F.count_if(~has_stops).alias("absent_runs"),
        )
        .withColumn("whole_share", F.col("whole_runs") / F.col("runs"))
    )


def early_analysis_drift(
    plans: DataFrame, stops: DataFrame, cutoff_hours: Sequence[int] = CUTOFF_HOURS
) -> DataFrame:
    """Compare the arrival delays as of each cutoff hour with their final values.

    A single aggregation over the stops computes the final arrival and the arrival at every cutoff.
    """
    parsed_stops = with_computed(
        stops,
        listed=_micros_since_service_day_end("listed_at"),
        arrival=clock_minutes(extract_hhmm("trn_arvl_dt")),
        position=position_if_present("trn_arvl_dt"),
    )

    def get_arrival_as_of(hour: int) -> Column:
        is_available = F.col("listed") <= hour * _MICROS_PER_HOUR
        return F.struct(
            F.lit(hour).alias("cutoff_hour"),
            (~F.bool_or(is_available)).alias("missing"),
            F.max_by("arrival", F.when(is_available, F.col("position"))).alias("early"),
        )

    runs = (
        parsed_stops.filter(F.col("listed").isNotNull())
        .groupBy(*RUN_KEYS)
        .agg(
            F.max_by("arrival", "position").alias("final"),
            F.array(*map(get_arrival_as_of, cutoff_hours)).alias("cutoffs"),
        )
    )
    planned_arrival = clock_minutes(extract_hhmm("trn_plan_arvl_dt")).alias("due")
    delay_cols = {
        name: wrap_midnight(F.col(name) - F.col("due")) for name in ("early", "final")
    }
    is_mismatch = ~F.col("missing") & ~F.col("early").eqNullSafe(F.col("final"))
    return (
        latest_plans(plans)
        .select(*RUN_KEYS, planned_arrival)
        .join(runs, list(RUN_KEYS))
        .select("*", F.inline("cutoffs"))
        .withColumns(delay_cols)
        .groupBy("run_ymd", "cutoff_hour")
        .agg(
            F.count("*").alias("final_runs"),
            F.count_if("missing").alias("missing_runs"),
            F.count_if(is_mismatch).alias("wrong_runs"),
            F.avg("early").alias("early_mean"),
            F.avg("final").alias("final_mean"),
        )
    )


def plan_actual_reconciliation(plans: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the runs that the delay metrics omit or misreport, with the first matching reason."""
    planned_runs = latest_per_key(plans, RUN_KEYS, "src_seq").select(
        *RUN_KEYS,
        F.lit(True).alias("planned"),
        F.col("arvl_stn_nm").alias("planned_end"),
    )
    actual_stops = stops.select(
        *RUN_KEYS,
        "src_seq",
        F.col("stn_nm").alias("actual_end"),
        is_non_empty("trn_arvl_dt").alias("arrived"),
    )
    terminus_differs = F.col("planned_end") != F.col("actual_end")
    finding = (
        F.when(F.col("arrived").isNull(), "no_actuals")
        .when(F.col("planned").isNull(), "unplanned")
        .when(
            is_non_empty("planned_end") & is_non_empty("actual_end") & terminus_differs,
            "other_terminus",
        )
        .when(~F.col("arrived"), "no_final_arrival")
    )
    return (
        planned_runs.join(
            latest_per_key(actual_stops, RUN_KEYS, "src_seq"), list(RUN_KEYS), "full"
        )
        .select(
            "run_ymd", "trn_no", finding.alias("finding"), "planned_end", "actual_end"
        )
        .filter(F.col("finding").isNotNull())
    )


def stop_feed_quality(stops: DataFrame) -> DataFrame:
    """Count duplicates, blank station names, and invalid or out-of-order times per service date."""
    parsed_stops = with_computed(
        stops,
        departs=parse_timestamp("trn_dptre_dt"),
        arrives=parse_timestamp("trn_arvl_dt"),
    )
    invalid_departure = is_non_empty("trn_dptre_dt") & F.col("departs").isNull()
    invalid_arrival = is_non_empty("trn_arvl_dt") & F.col("arrives").isNull()
    flagged_stops = parsed_stops.select(
        *RUN_KEYS,
        "src_seq",
        "departs",
        "arrives",
        (~is_non_empty("stn_nm")).alias("blank"),
        (invalid_departure | invalid_arrival).alias("invalid"),
    )
    arrival_time = F.col("this.arrives")
    checks = {
        "blank_names": F.col("this.blank"),
        "invalid_times": F.col("this.invalid"),
        "leaves_before_arrival": F.col("this.departs") < arrival_time,
        "arrives_before_previous": arrival_time < F.col("previous.departs"),
    }
    violation_counts = [
        F.count_if(condition).alias(name) for name, condition in checks.items()
    ]
    stops_by_date = (
        collect_chunked_lists(flagged_stops, RUN_KEYS, "src_seq")
        .neighbours()
        .groupBy("run_ymd")
    )
    daily_counts = stops_by_date.agg(F.count("*").alias("stops"), *violation_counts)
    return daily_counts.join(stops.groupBy("run_ymd").count(), "run_ymd").select(
        "run_ymd",
        "stops",
        (F.col("count") - F.col("stops")).alias("extra_copies"),
        *checks,
    )


def _micros_since_service_day_end(listed_at: ColumnOrName) -> Column:
    """Return microseconds since the local midnight ending the service date; null for invalid dates."""
    midnight = F.date_add(parse_service_date("run_ymd"), 1).cast("timestamp_ntz")
    return to_micros(to_local(listed_at)) - to_micros(midnight)


def query_actuals_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each day's stops at each cutoff hour the next morning."""
    return actuals_readiness(read_table(spark, data_dir, "run_stops"))


def query_early_analysis_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy lost by starting the delay job earlier."""
    return early_analysis_drift(*read_tables(spark, data_dir, "run_plans", "run_stops"))


def query_plan_actual_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs with discrepancies between their plan and actual stops."""
    return plan_actual_reconciliation(
        *read_tables(spark, data_dir, "run_plans", "run_stops")
    )


def query_stop_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each day's actual stops."""
    return stop_feed_quality(read_table(spark, data_dir, "run_stops"))
