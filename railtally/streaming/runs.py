"""Live tables for train runs: deduplicated plans, delays, and plans matched to delay results.

A message may refer to any past date, but a batch rarely affects more than one or two. Most state
is therefore kept in date-partitioned tables, where a batch reads only the affected partitions,
rather than in a state store that would have to hold the full history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.basics import fill_null
from railtally.functions.times import to_micros
from railtally.operators.joins import lookup_join
from railtally.operators.latest import has_non_null_key, latest_per_key
from railtally.operators.ordered import asof_join
from railtally.plans.dashboard import arrival_counts
from railtally.plans.delays import delay_records, run_endpoints
from railtally.plans.timetable import PlanReader, latest_plans, filter_runs
from railtally.schemas import (
    DELAY,
    DELAY_FIELDS,
    PLAN_FIELDS,
    RUN_KEYS,
    RUN_ORIGIN_KEYS,
    SCHEDULE,
    build_schema,
)
from railtally.sources.inputs import read_table, stream_table
from railtally.sources.messages import decode
from railtally.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    materialize_with_partitions,
)
from railtally.streaming.live_table import LiveTable
from railtally.streaming.runtime import MicroBatch
from railtally.workspace import materialize_measuring, new_scratch_path

RESULT_DEADLINE = timedelta(hours=48)


class DistinctPlans(LiveTable):
    """Plans from the schedule topic, deduplicated regardless of how late a duplicate arrives."""

    def __init__(self, messages: DataFrame, base_dir: str):
        plans = (
            decode(messages, SCHEDULE)
            .filter(has_non_null_key(RUN_KEYS))
            .select(*PLAN_FIELDS)
        )
        super().__init__(plans, base_dir)
        self.table = DatePartitionedTable(self.spark, f"{base_dir}/table", plans.schema)

    def apply(self, batch: MicroBatch) -> None:
        plans, days = materialize_with_partitions(batch.rows.distinct())
        if days:
            self.table.append(plans.subtract(self.table.read_days(days)))


class LineDelays(LiveTable):
    """Arrival metrics per date and line, based on each run's latest message by send time.

    A new message can move a run to another line, so the affected date partitions are recomputed.
    """

    def __init__(self, messages: DataFrame, base_dir: str):
        results = decode(messages, DELAY).select(
            *RUN_ORIGIN_KEYS, "sent_at", "msg_id", fill_null("mrnt_nm", ""), "arr_delay"
        )
        super().__init__(results, base_dir)
        self.results = DatePartitionedTable(
            self.spark, f"{base_dir}/results", results.schema
        )
        self.memory = [self.results]
        self.table = DatePartitionedTable(
            self.spark, f"{base_dir}/table", self._figures(results).schema
        )

    def apply(self, batch: MicroBatch) -> None:
        results, days = materialize_with_partitions(self._last_sent(batch.rows))
        if days:
            self.results.append(results, batch.token)
            self.table.replace_days(
                self._figures(self._last_sent(self.results.read_days(days)))
            )

    @staticmethod
    def _last_sent(results: DataFrame) -> DataFrame:
        return latest_per_key(results, RUN_ORIGIN_KEYS, "sent_at", "msg_id")

    @staticmethod
    def _figures(results: DataFrame) -> DataFrame:
        by_date_and_line = results.groupBy("run_ymd", "mrnt_nm")
        return by_date_and_line.agg(
            *arrival_counts(), F.avg("arr_delay").alias("mean_delay")
        )


class PlanResults(LiveTable):
    """Each schedule message joined to its run's first delay message sent within ``deadline``.

    Unmatched plans have null delay columns. A stream-stream join would pair every duplicate plan
    with every duplicate result, and could not emit unmatched plans without a watermark. Instead,
    both inputs are stored and an as-of join is recomputed for the runs affected by each batch.
    """

    def __init__(
        self,
        schedule_messages: DataFrame,
        delay_messages: DataFrame,
        base_dir: str,
        deadline: timedelta = RESULT_DEADLINE,
    ):
        messages = decode(schedule_messages, SCHEDULE).unionByName(
            decode(delay_messages, DELAY), allowMissingColumns=True
        )
        messages = messages.filter(has_non_null_key(RUN_ORIGIN_KEYS)).select(
            "topic", "msg_id", "sent_at", *RUN_ORIGIN_KEYS, "arr_delay"
        )
        super().__init__(messages, base_dir)
        self.deadline = deadline
        self.received = DatePartitionedTable(
            self.spark, f"{base_dir}/received", messages.schema
        )
        self.memory = [self.received]
        schema = build_schema(
            "schedule_msg_id",
            "run_ymd",
            "trn_no",
            "dptre_stn_nm",
            "delay_msg_id",
            "arr_delay",
        )
        self.table = KeyedTable(
            self.spark, f"{base_dir}/table", schema, ["schedule_msg_id"]
        )

    def apply(self, batch: MicroBatch) -> None:
        new_messages, days = materialize_with_partitions(batch.rows)
        if days:
            self.received.append(new_messages, batch.token)
            affected_keys = new_messages.select(*RUN_ORIGIN_KEYS).distinct()
            history = lookup_join(
                self.received.read_days(days), affected_keys, RUN_ORIGIN_KEYS
            )
            self.table.upsert(self._pairs(history))

    def _pairs(self, messages: DataFrame) -> DataFrame:
        # Invert the timestamp and ID order to turn the backward as-of join into a forward one.
        inverted = messages.withColumns(
            {"until": -to_micros("sent_at"), "nth": F.bitwise_not("msg_id")}
        )
        plans, results = (
            inverted.filter(F.col("topic") == t.name) for t in (SCHEDULE, DELAY)
        )
        joined = asof_join(
            plans, results, RUN_ORIGIN_KEYS, "until", "nth", inclusive=True
        )
        within_deadline = F.col("match.sent_at") <= F.col("sent_at") + F.lit(
            self.deadline
        )
        result = F.when(within_deadline, F.col("match"))
        return joined.select(
            F.col("msg_id").alias("schedule_msg_id"),
            *RUN_ORIGIN_KEYS,
            result["msg_id"].alias("delay_msg_id"),
            result["arr_delay"].alias("arr_delay"),
        )


class RunDelays(LiveTable):
    """The delay record of each run, updated incrementally as its stops arrive.

    The state store holds only each run's two endpoints and line, not its individual stops.
    """

    def __init__(self, stops: DataFrame, plan_reader: PlanReader, base_dir: str):
        super().__init__(run_endpoints(stops), base_dir)
        self.plans_of = plan_reader
        schema = build_schema(*DELAY_FIELDS)
        self.table = KeyedTable(
            self.spark, f"{base_dir}/table", schema, RUN_ORIGIN_KEYS
        )

    def apply(self, batch: MicroBatch) -> None:
        updates, metrics = materialize_measuring(
            batch.rows, dates=F.collect_set("run_ymd")
        )
        if metrics["dates"]:
            self.table.upsert(
                delay_records(latest_plans(self.plans_of(metrics["dates"])), updates)
            )


def query_stream_schedule_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return the deduplicated plans."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return DistinctPlans(messages, new_scratch_path(spark, "distinct-plans")).catch_up()


def query_stream_line_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return arrival metrics per date and line."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return LineDelays(messages, new_scratch_path(spark, "line-delays")).catch_up()


def query_stream_schedule_delay_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and return each plan with its delay result, if sent by the deadline."""
    plans, results = (stream_table(spark, data_dir, "topic_messages") for _ in range(2))
    return PlanResults(
        plans, results, new_scratch_path(spark, "plan-results")
    ).catch_up()


def query_stream_run_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the actual stops and return each run's delays."""
    delays = RunDelays(
        stream_table(spark, data_dir, "run_stops"),
        lambda dates: filter_runs(read_table(spark, data_dir, "run_plans"), dates),
        new_scratch_path(spark, "run-delays"),
    )
    return delays.catch_up().select(
        "run_ymd",
        "trn_no",
        "dptre_stn_nm",
        "mrnt_nm",
        "real_dep",
        "real_arr",
        "dep_delay",
        "arr_delay",
        "arr_status",
    )
