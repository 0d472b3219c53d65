"""Reports on the stored board history, which has one row per train shown per poll."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.functions.basics import integer_divide
from railtally.functions.status import PHASE_PREFIXES, status_phase
from railtally.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    correct_midnight_rollover,
    to_micros,
    micros_of_day,
    minute_of_day,
    service_date,
    to_local,
)
from railtally.operators.joins import lookup_join
from railtally.operators.latest import has_non_null_key, latest_per_key
from railtally.operators.ordered import slice_ordered_groups
from railtally.operators.projection import with_computed
from railtally.plans.timetable import get_latest_records
from railtally.schemas import RUN_ORIGIN_KEYS, TRAIN_ORIGIN_KEYS
from railtally.sources.inputs import read_table, read_tables

POLL_INTERVAL = timedelta(seconds=60)
MAX_FEED_GAP = 3 * POLL_INTERVAL


def snapshot_countdowns(snapshots: DataFrame) -> DataFrame:
    """Compute each snapshot's trip duration, elapsed time and remaining time from times of day."""
    snapshot_times = snapshots.withColumn(
        "local_time", to_local("created_at")
    ).withColumns(
        {
            "now": integer_divide(micros_of_day("local_time"), MICROS_PER_SECOND).cast(
                "int"
            ),
            "departs": minute_of_day("plan_dep") * 60,
            "arrives": minute_of_day("plan_arr") * 60,
        }
    )
    now = F.col("now")
    departure_time = F.col("departs")
    arrival_time = F.col("arrives")
    return snapshot_times.select(
        "id",
        "local_time",
        correct_midnight_rollover(arrival_time - departure_time).alias("trip_seconds"),
        correct_midnight_rollover(now - departure_time).alias("elapsed_seconds"),
        correct_midnight_rollover(arrival_time - now).alias("remaining_seconds"),
    )


def current_board(
    snapshots: DataFrame, poll_interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Return the latest snapshot of each train within its station's last poll interval."""
    valid_snapshots = snapshots.filter(has_non_null_key(TRAIN_ORIGIN_KEYS))
    last_polls = valid_snapshots.groupBy("dptre_stn_nm").agg(
        F.max("created_at").alias("last_poll")
    )
    recent_snapshots = lookup_join(
        valid_snapshots, last_polls, ["dptre_stn_nm"]
    ).filter(F.col("created_at") > F.col("last_poll") - F.lit(poll_interval))
    return latest_per_key(
        recent_snapshots, TRAIN_ORIGIN_KEYS, "created_at", "id"
    ).select(
        "dptre_stn_nm",
        "trn_no",
        "id",
        "arvl_stn_nm",
        "plan_dep",
        "plan_arr",
        "status",
        "progress_pct",
        "created_at",
    )


def board_phase_spans(snapshots: DataFrame) -> DataFrame:
    """Group consecutive snapshots with the same phase into spans, per train and local day.

    The train key can be heavily skewed, since all unknown trains share the number '?'.
    """
    train_day_keys = ["board_ymd", "dptre_stn_nm", "trn_no"]
    phases = snapshots.filter(has_non_null_key(TRAIN_ORIGIN_KEYS)).select(
        service_date(to_local("created_at")).alias("board_ymd"),
        *TRAIN_ORIGIN_KEYS,
        "created_at",
        "id",
        status_phase("status").alias("phase"),
    )
    phase_changed = (~F.col("phase").eqNullSafe(F.col("phase_before"))).cast("int")
    numbered_phases = (
        slice_ordered_groups(phases, train_day_keys[::-1], "created_at", "id")
        .with_previous("phase_before", "phase")
        .with_running_sum("span_no", phase_changed)
        .rows
    )
    return numbered_phases.groupBy(
        *train_day_keys, F.col("span_no").cast("int").alias("span_no"), "phase"
    ).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count("*").alias("snapshots"),
    )


def activity_slots(
    df: DataFrame, timestamp_col: str, max_gap: timedelta = MAX_FEED_GAP
) -> DataFrame:
    """Aggregate ``first_at``, ``last_at`` and ``rows`` per station and slot of length ``max_gap``.

    A gap longer than ``max_gap`` cannot fit within a slot, so these aggregates are enough to detect
    it. A station's slot count is bounded by the time range, regardless of its traffic. ``df`` may
    be a streaming DataFrame.
    """
    slot = integer_divide(
        to_micros(timestamp_col), max_gap // timedelta(microseconds=1)
    ).alias("slot")
    return (
        df.filter(F.col("dptre_stn_nm").isNotNull())
        .groupBy("dptre_stn_nm", slot)
        .agg(
            F.min(timestamp_col).alias("first_at"),
            F.max(timestamp_col).alias("last_at"),
            F.count("*").alias("rows"),
        )
    )


def previous_slot_end() -> Column:
    """Return ``last_at`` from the station's previous row in the :func:`activity_slots` output."""
    return F.lag("last_at").over(Window.partitionBy("dptre_stn_nm").orderBy("slot"))


def board_feed_gaps(
    snapshots: DataFrame, max_gap: timedelta = MAX_FEED_GAP
) -> DataFrame:
    """Find periods longer than ``max_gap`` in which a station's board was not refreshed."""
    gaps = activity_slots(snapshots, "created_at", max_gap).select(
        "dptre_stn_nm",
        previous_slot_end().alias("gap_start"),
        F.col("first_at").alias("gap_end"),
    )
    gap_duration = F.col("gap_end") - F.col("gap_start")
    start_date, end_date = (to_local(c).cast("date") for c in ("gap_start", "gap_end"))
    return gaps.filter(gap_duration > F.lit(max_gap)).withColumns(
        {
            "gap_seconds": integer_divide(gap_duration, F.lit(timedelta(seconds=1))),
            "overnight": start_date != end_date,
        }
    )


def board_estimate_check(snapshots: DataFrame, delays: DataFrame) -> DataFrame:
    """Measure how often each station's board showed a train as running before its actual departure.

    Delays are whole minutes, so a run's snapshots are pre-aggregated per minute before the join.
    """
    running_snapshots = with_computed(
        snapshots.filter(F.col("status").startswith(PHASE_PREFIXES["running"])),
        local_time=to_local("created_at"),
        planned_minute=minute_of_day("plan_dep"),
    )
    snapshot_minute = integer_divide(micros_of_day("local_time"), MICROS_PER_MINUTE)
    counts_per_minute = running_snapshots.groupBy(
        *TRAIN_ORIGIN_KEYS,
        service_date("local_time").alias("run_ymd"),
        (snapshot_minute - F.col("planned_minute")).alias("minutes_after_plan"),
    ).count()
    departures = get_latest_records(delays).select(*RUN_ORIGIN_KEYS, "dep_delay")
    is_premature = F.col("minutes_after_plan") < F.col("dep_delay")
    return (
        counts_per_minute.join(departures, list(RUN_ORIGIN_KEYS))
        .filter(is_premature.isNotNull())
        .groupBy("dptre_stn_nm")
        .agg(
            F.sum("count").alias("checked"),
            F.sum(F.when(is_premature, F.col("count")).otherwise(0)).alias("premature"),
        )
        .withColumn("premature_share", F.col("premature") / F.col("checked"))
    )


def query_snapshot_countdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, elapsed and remaining trip seconds for each board snapshot."""
    return snapshot_countdowns(read_table(spark, data_dir, "train_realtime"))


def query_current_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's current board, reconstructed from the stored history."""
    return current_board(read_table(spark, data_dir, "train_realtime"))


def query_board_phase_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each train was shown as waiting, boarding, running or arrived."""
    return board_phase_spans(read_table(spark, data_dir, "train_realtime"))


def query_board_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which each station's board was stale."""
    return board_feed_gaps(read_table(spark, data_dir, "train_realtime"))


def query_board_estimate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each station's estimated board showed departures prematurely."""
    return board_estimate_check(
        *read_tables(spark, data_dir, "train_realtime", "train_delay")
    )
