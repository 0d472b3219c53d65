"""Serving table maintenance: backfill, compaction and upserting corrections.

Each job commits in a single final write, so an interrupted run leaves the table unchanged.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.times import to_utc
from railtally.operators.latest import has_non_null_key, latest_per_key
from railtally.plans.delays import delay_records, run_endpoints
from railtally.plans.timetable import get_latest_records, latest_plans, filter_runs
from railtally.schemas import (
    DELAY,
    DELAY_FIELDS,
    RUN_ORIGIN_KEYS,
    SCHEDULE,
    TABLES,
    build_schema,
)
from railtally.sources.inputs import read_table, read_tables
from railtally.sources.messages import decode_and_validate
from railtally.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    materialize_with_partitions,
    serving_table,
)
from railtally.workspace import new_scratch_path, scratch_scope

log = logging.getLogger(__name__)

# The delay table schema plus each row's message timestamp (null for rows from the initial load)
# and the action of the last merge that touched the row: kept, updated or inserted.
MERGED_DELAYS_SCHEMA = build_schema(
    *DELAY.table_schema.names, "sent_at", "merge_action"
)


@dataclass(frozen=True)
class CompactionResult:
    kept: int
    superseded: int
    quarantined: int


def backfill_delays(
    table: DatePartitionedTable,
    plans: DataFrame,
    stops: DataFrame,
    dates: Sequence[str] | None = None,
    incomplete_dates: Collection[str] = (),
) -> list[str]:
    """Recompute and overwrite the delays for ``dates`` (default: all dates that have plans).

    An entire ``service_date_range`` runs as one job. A date is left unchanged if it produces no
    rows, or if it is in ``incomplete_dates`` because its plans or stops are known to be
    incomplete. Those dates are logged and returned.
    """
    if dates is None:
        dates = [row.run_ymd for row in plans.select("run_ymd").distinct().collect()]
    skipped_dates = sorted(set(dates) & set(incomplete_dates))
    for run_ymd in skipped_dates:
        log.warning(
            "the scans of %s are incomplete, so it keeps what was stored", run_ymd
        )
    dates = [run_ymd for run_ymd in dates if run_ymd not in skipped_dates]
    plans, stops = filter_runs(plans, dates), filter_runs(stops, dates)
    # The ids are stable across reruns, and negative so any message stored later takes precedence.
    backfill_df = delay_records(
        latest_plans(plans), run_endpoints(stops), keep=["src_seq"]
    ).select(
        F.bitwise_not("src_seq").alias("id"),
        *DELAY_FIELDS,
        F.lit(DELAY.data_type).alias("data_type"),
        to_utc(F.current_timestamp()).alias("created_at"),
    )
    empty_dates = sorted(set(dates) - set(table.replace_dates(backfill_df, dates)))
    for run_ymd in empty_dates:
        log.warning(
            "backfill gave no rows for %s, which keeps what was stored", run_ymd
        )
    return sorted(skipped_dates + empty_dates)


def compact(table: DatePartitionedTable, quarantine_path: str) -> CompactionResult:
    """Deduplicate the schedule or delay table, keeping the last stored row per run and origin.

    Rows with a null key column are first upserted into a quarantine table keyed by ``id``.
    """
    quarantine = KeyedTable(table.spark, quarantine_path, table.schema, ["id"])
    snapshot_df, version = table.snapshot()
    quarantined_count = quarantine.upsert(
        snapshot_df.filter(~has_non_null_key(RUN_ORIGIN_KEYS))
    )
    kept_count = table.replace(get_latest_records(snapshot_df), up_to=version)
    result = CompactionResult(
        kept_count,
        snapshot_df.count() - kept_count - quarantined_count,
        quarantined_count,
    )
    log.info("compacted %s: %s", table.path, result)
    return result


def get_or_create_merge_target(delays: DataFrame, path: str) -> DatePartitionedTable:
    """Return the merge target at ``path``, seeding it with the latest ``delays`` if it is empty."""
    target = DatePartitionedTable(delays.sparkSession, path, MERGED_DELAYS_SCHEMA)
    if target.read().isEmpty():
        merge_defaults = {
            "sent_at": F.lit(None).cast("timestamp_ntz"),
            "merge_action": F.lit("kept"),
        }
        target.replace(get_latest_records(delays).withColumns(merge_defaults))
    return target


def merge_delay_messages(
    target: DatePartitionedTable, messages: DataFrame, dead_letter_path: str
) -> None:
    """Upsert the most recently sent delay message for each run and origin into ``target``.

    A late-arriving message never overwrites a newer one from an earlier merge. Only date
    partitions that have messages are rewritten. Messages that fail validation or have a null key
    column go to the dead-letter table.
    """
    message_schema = TABLES["topic_messages"]
    is_valid = (F.size("faults") == 0) & has_non_null_key(RUN_ORIGIN_KEYS)
    with scratch_scope(target.spark):
        validated_df, partitions = materialize_with_partitions(
            decode_and_validate(messages, DELAY)
            .withColumns(
                {"usable": is_valid, "value": F.when(~is_valid, F.col("value"))}
            )
            .drop("faults")
        )
        dead_letter_table = KeyedTable(
            target.spark, dead_letter_path, message_schema, ["msg_id"]
        )
        dead_letter_table.upsert(validated_df.filter(~F.col("usable")))
        target.replace_days(
            _upsert_delays(target.read_days(partitions), validated_df.filter("usable"))
        )


def _upsert_delays(target_df: DataFrame, messages: DataFrame) -> DataFrame:
    value_columns = [name for name in DELAY.fields if name not in RUN_ORIGIN_KEYS]
    # Field order matters: with sent_at first, the record sent later compares as greater.
    record = F.struct("sent_at", "id", "created_at", *value_columns)
    changes_df = (
        latest_per_key(messages, RUN_ORIGIN_KEYS, "sent_at", "msg_id")
        .withColumns(
            {"id": F.col("msg_id"), "created_at": to_utc(F.current_timestamp())}
        )
        .select(*RUN_ORIGIN_KEYS, record.alias("new"))
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new") >= F.col("old"), "updated")
        .otherwise(F.col("merge_action"))
    )
    return (
        target_df.select(*RUN_ORIGIN_KEYS, record.alias("old"), "merge_action")
        .join(changes_df, list(RUN_ORIGIN_KEYS), "full")
        .withColumn("row", F.greatest("new", "old"))
        .select(*RUN_ORIGIN_KEYS, "row.*", action.alias("merge_action"))
    )


def query_delay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the delay table after backfilling all planned dates twice."""
    plans, stops, delays = read_tables(
        spark, data_dir, "run_plans", "run_stops", "train_delay"
    )
    table = serving_table(spark, new_scratch_path(spark, "backfill"), DELAY)
    table.replace(delays)
    backfill_delays(table, plans, stops)
    backfill_delays(table, plans, stops)
    return table.read().select(*DELAY.fields)


def query_schedule_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the schedule table after compaction."""
    scratch_dir = new_scratch_path(spark, "compaction")
    table = serving_table(spark, scratch_dir, SCHEDULE)
    table.replace(read_table(spark, data_dir, "train_schedule"))
    compact(table, f"{scratch_dir}/quarantine")
    return table.read()


def query_delay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delay records after upserting all delay messages."""
    delays, messages = read_tables(spark, data_dir, "train_delay", "topic_messages")
    scratch_dir = new_scratch_path(spark, "merge")
    target = get_or_create_merge_target(delays, f"{scratch_dir}/current_delays")
    merge_delay_messages(target, messages, f"{scratch_dir}/set_aside")
    return target.read().select(*DELAY_FIELDS, "merge_action")
