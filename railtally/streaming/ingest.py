"""Streaming ingestion of the three topics into their serving tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railtally.schemas import BOARD, DELAY, SCHEDULE, TOPICS, Topic
from railtally.sources.database import DatabaseTable
from railtally.sources.inputs import stream_table
from railtally.sources.messages import to_serving_rows
from railtally.sources.tables import Table, serving_table
from railtally.streaming.runtime import MicroBatch, start_stream, await_streams
from railtally.workspace import new_scratch_path

log = logging.getLogger(__name__)

ServingTable = Table | DatabaseTable


def start_ingest(
    messages: DataFrame,
    topic: Topic,
    table: ServingTable,
    checkpoint: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Append all ``topic`` messages to ``table``, including duplicate, late and malformed ones."""

    def append_batch(batch: MicroBatch) -> None:
        if not batch.rows.isEmpty():
            row_count = table.append(to_serving_rows(batch.rows, topic), batch.token)
            log.info(
                "%s: batch %d stored %d rows", topic.table, batch.number, row_count
            )

    topic_df = messages.filter(F.col("topic") == topic.name)
    return start_stream(
        topic_df, append_batch, checkpoint, topic.ingest_seconds if continuous else None
    )


def run_ingest(
    subscribe: Callable[[Topic], DataFrame],
    tables: Mapping[Topic, ServingTable],
    checkpoint_root: str,
    continuous: bool = False,
    beside: Sequence[StreamingQuery] = (),
) -> None:
    """Run one streaming query per table concurrently, each with its own checkpoint.

    In continuous mode the job ends as soon as any query terminates, including those in ``beside``.
    Otherwise it ends when all have caught up. Queries started here are always stopped on exit, so
    a scheduler can restart the job as a whole.
    """
    with ExitStack() as stack:
        queries = []
        for topic, table in tables.items():
            checkpoint = f"{checkpoint_root}/{topic.table}"
            queries.append(
                start_ingest(subscribe(topic), topic, table, checkpoint, continuous)
            )
            stack.callback(queries[-1].stop)
        await_streams([*queries, *beside], until_all_end=not continuous)


def serving_tables(spark: SparkSession, warehouse: str) -> dict[Topic, Table]:
    return {topic: serving_table(spark, warehouse, topic) for topic in TOPICS}


def ingest_summary(tables: Mapping[Topic, Table]) -> DataFrame:
    """Count stored rows, distinct messages and distinct trains per table and origin station."""
    table_dfs = [
        table.read().select(
            F.lit(topic.table).alias("table_name"), "dptre_stn_nm", "id", "trn_no"
        )
        for topic, table in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "dptre_stn_nm")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("id").alias("messages"),
            F.count_distinct("trn_no").alias("trains"),
        )
    )


def _ingest_and_read(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "ingest")
    table = serving_table(spark, scratch_dir, topic)
    messages = stream_table(spark, data_dir, "topic_messages")
    start_ingest(messages, topic, table, f"{scratch_dir}/checkpoint").awaitTermination()
    return table.read().select(F.col("id").alias("msg_id"), *topic.fields)


def query_schedule_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into the schedule table and return its rows."""
    return _ingest_and_read(spark, data_dir, SCHEDULE)


def query_board_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into the board history table and return its rows."""
    return _ingest_and_read(spark, data_dir, BOARD)


def query_delay_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into the delay table and return its rows."""
    return _ingest_and_read(spark, data_dir, DELAY)
