"""Timetable reports: latest plans, change history and planned network load."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.functions.basics import fill_null
from railtally.functions.times import (
    extract_hhmm,
    correct_overnight_arrival,
    parse_service_date,
    parse_timestamp,
)
from railtally.operators.joins import lookup_join
from railtally.operators.latest import (
    has_non_null_key,
    latest_per_key,
    latest_with_count,
)
from railtally.operators.ordered import slice_ordered_groups
from railtally.operators.projection import with_computed
from railtally.schemas import PLAN_FIELDS, RUN_ORIGIN_KEYS, TRAIN_ORIGIN_KEYS
from railtally.sources.inputs import read_table

# Callback that streams use to read the plans for the given service dates, as of the call.
PlanReader = Callable[[Collection[str]], DataFrame]


def filter_runs(
    df: DataFrame,
    dates: Collection[str] | None = None,
    trains: Collection[str] | None = None,
    origin: str | None = None,
) -> DataFrame:
    """Filter by service date, train number or origin. The predicates are pushed down to the scan.

    Trains that pass through ``origin`` without starting there are excluded.
    """
    for col_name, values in (("run_ymd", dates), ("trn_no", trains)):
        if values is not None:
            df = df.filter(F.col(col_name).isin(list(values)))
    return df if origin is None else df.filter(F.col("dptre_stn_nm") == origin)


def latest_plans(plans: DataFrame) -> DataFrame:
    """Return the latest plan for each run and origin, by ``src_seq``."""
    return latest_per_key(plans, RUN_ORIGIN_KEYS, "src_seq")


def latest_plans_with_counts(plans: DataFrame) -> DataFrame:
    """Like :func:`latest_plans`, with the record count per run and origin as ``listings``."""
    projected = plans.select(*PLAN_FIELDS, "src_seq")
    return latest_with_count(projected, RUN_ORIGIN_KEYS, "src_seq", count_as="listings")


def get_latest_records(history: DataFrame) -> DataFrame:
    """Return the latest record for each run and origin in the schedule or delay table."""
    return latest_per_key(history, RUN_ORIGIN_KEYS, "id")


def planned_clocks() -> list[Column]:
    """Return a plan's display time columns, ``plan_dep`` and ``plan_arr``."""
    return [
        extract_hhmm("trn_plan_dptre_dt").alias("plan_dep"),
        extract_hhmm("trn_plan_arvl_dt").alias("plan_arr"),
    ]


def with_planned_times(plans: DataFrame) -> DataFrame:
    """Add the ``dep_time`` and ``arr_time`` timestamps, each null if it cannot be parsed."""
    return with_computed(
        plans,
        dep_time=parse_timestamp("trn_plan_dptre_dt"),
        arr_time=parse_timestamp("trn_plan_arvl_dt"),
    )


def with_trip_times(plans: DataFrame) -> DataFrame:
    """Like :func:`with_planned_times`, but correct the date of overnight arrivals."""
    arrival = correct_overnight_arrival(F.col("dep_time"), F.col("arr_time"))
    return with_planned_times(plans).withColumn("arr_time", arrival)


def plan_clocks(plans: DataFrame) -> DataFrame:
    """Return the display times and parsed timestamps of every plan."""
    return with_planned_times(plans).select(
        "src_seq", *planned_clocks(), "dep_time", "arr_time"
    )


def timetable_changes(plans: DataFrame) -> DataFrame:
    """Find trains added, removed, rerouted or retimed since the previous date with a timetable."""
    service_dates = (
        plans.filter(has_non_null_key(RUN_ORIGIN_KEYS)).select("run_ymd").distinct()
    )
    date_pairs = (
        slice_ordered_groups(service_dates, [], "run_ymd")
        .with_previous("earlier", "run_ymd")
        .rows
    )
    # Each date is the new side of its own comparison and the old side of the next date's.
    sides = F.array(
        F.struct("run_ymd", F.lit(True).alias("is_new")),
        F.struct(F.col("earlier").alias("run_ymd"), F.lit(False).alias("is_new")),
    )
    comparisons = date_pairs.filter(F.col("earlier").isNotNull()).select(
        F.col("run_ymd").alias("later"), F.inline(sides)
    )
    plan_attributes = latest_plans(
        plans.select("src_seq", *RUN_ORIGIN_KEYS, _timetable_attributes())
    )
    compared = (
        lookup_join(plan_attributes, comparisons, ["run_ymd"])
        .groupBy(*TRAIN_ORIGIN_KEYS, "later")
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("pattern"))).alias("old"),
            F.max(F.when(F.col("is_new"), F.col("pattern"))).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old["arvl_stn_nm"] != new["arvl_stn_nm"], "rerouted")
        .otherwise("retimed")
    )
    detail_cols = [
        F.col(side)[field].alias(f"{side}_{suffix}")
        for side in ("old", "new")
        for field, suffix in (
            ("arvl_stn_nm", "end"),
            ("plan_dep", "dep"),
            ("plan_arr", "arr"),
        )
    ]
    return compared.filter(~old.eqNullSafe(new)).select(
        F.col("later").alias("run_ymd"),
        *TRAIN_ORIGIN_KEYS,
        change_kind.alias("change_kind"),
        *detail_cols,
    )


def timetable_versions(schedule: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each train's terminus and planned times.

    A date on which the train does not run does not close a version. Records are deduplicated first,
    so the windows process one row per train, origin and date.
    """
    daily_plans = get_latest_records(
        schedule.select("id", *RUN_ORIGIN_KEYS, _timetable_attributes())
    )
    daily_plans = daily_plans.filter(parse_service_date("run_ymd").isNotNull())
    date_window = Window.partitionBy(*TRAIN_ORIGIN_KEYS).orderBy("run_ymd")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = daily_plans.withColumns(
        {
            "unchanged": F.lag("pattern")
            .over(date_window)
            .eqNullSafe(F.col("pattern")),
            "days_left": F.count("*").over(unbounded_window)
            - F.row_number().over(date_window)
            + 1,
        }
    ).filter(~F.col("unchanged"))
    return version_starts.select(
        *TRAIN_ORIGIN_KEYS,
        F.row_number().over(date_window).alias("version_no"),
        "pattern.*",
        F.col("run_ymd").alias("valid_from"),
        F.lead("run_ymd").over(date_window).alias("valid_until"),
        (F.col("days_left") - F.lead("days_left", 1, 0).over(date_window)).alias(
            "service_days"
        ),
    )


def trains_in_transit(plans: DataFrame) -> DataFrame:
    """Compute the running count of trains in transit after each planned departure or arrival time."""
    trips = with_trip_times(latest_plans(plans)).filter(
        F.col("arr_time") > F.col("dep_time")
    )
    event_counts = (
        trips.select(
            F.posexplode(F.array("dep_time", "arr_time")).alias("end", "moment")
        )
        .groupBy("moment")
        .agg(
            F.count_if(F.col("end") == 0).alias("departures"),
            F.count_if(F.col("end") == 1).alias("arrivals"),
        )
    )
    net_change = F.col("departures") - F.col("arrivals")
    return (
        slice_ordered_groups(event_counts, [], "moment")
        .with_running_sum("under_way", net_change)
        .rows
    )


def _timetable_attributes() -> Column:
    """Return a struct of the attributes tracked for changes: the terminus and both display times."""
    return F.struct(fill_null("arvl_stn_nm", ""), *planned_clocks()).alias("pattern")


def query_latest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest plan for each run and origin."""
    return latest_plans_with_counts(read_table(spark, data_dir, "run_plans"))


def query_plan_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each plan's display times and parsed timestamps."""
    return plan_clocks(read_table(spark, data_dir, "run_plans"))


def query_timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-over-day timetable changes."""
    return timetable_changes(read_table(spark, data_dir, "run_plans"))


def query_timetable_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the version history of each train's terminus and planned times."""
    return timetable_versions(read_table(spark, data_dir, "train_schedule"))


def query_trains_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the planned number of trains in transit across the network over time."""
    return trains_in_transit(read_table(spark, data_dir, "run_plans"))
