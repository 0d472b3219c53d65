"""Helpers for starting and monitoring streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railtally.workspace import scratch_scope

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk, off the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_INTERVAL_SECONDS = 0.2
_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. ``token`` is an idempotency key: unique per batch and stable across replays."""

    rows: DataFrame
    number: int
    token: str


def start_stream(
    df: DataFrame,
    handler: Callable[[MicroBatch], object],
    checkpoint_path: str,
    trigger_seconds: int | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``handler``.

    If ``trigger_seconds`` is set, the query triggers at that interval until it is stopped.
    Otherwise, it processes all available data and terminates.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", str(checkpoint_path))
    )
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _start_lock, _temporary_defaults(
        spark, STATE_DEFAULTS | _local_partition_settings(spark)
    ):
        return writer.start()


def await_streams(
    queries: Sequence[StreamingQuery], until_all_end: bool = False
) -> None:
    """Block until any query terminates (all, if ``until_all_end``). Raise as soon as one fails."""
    stop_condition = all if until_all_end else any
    while not stop_condition(
        [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
    ):
        pass


def _local_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that match shuffle partitions to the default parallelism in local mode.

    Each partition has its own state store, and Spark's default of 200 is meant for clusters.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return {}


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
