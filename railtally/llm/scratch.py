"""Helpers for materializing intermediate tables in long jobs and sizing groups to fit a task.

A step materialized to the shared scratch directory survives executor loss, so its shuffle files
are no longer needed. They are cleaned up immediately, which limits a job's peak disk usage to that
of its largest step rather than the sum of all steps.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from railtally.workspace import (
    hadoop_path,
    materialize,
    materialize_measuring,
    new_scratch_path,
    escape_glob,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_GROUP_CAPACITY = 256


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table that lasts for the lifetime of the application."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`settle`, but also return aggregate ``metrics`` computed in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_measuring(rows, **metrics)


def materialize_to(rows: DataFrame, output_dir: str) -> DataFrame:
    """Like :func:`settle`, but write to ``output_dir``, which must not already exist."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(output_dir))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a scratch table that is deleted when the context exits."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "rows")
    try:
        yield materialize_to(rows, scratch_dir)
    finally:
        file_system, path = hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def group_capacity(
    spark: SparkSession, total_rows: int, max_rows_in_memory: int
) -> int:
    """Return the maximum number of rows per group.

    This is the average number of rows per shuffle partition, raised to ``_MIN_GROUP_CAPACITY`` if
    smaller and then capped at ``max_rows_in_memory``.
    """
    rows_per_partition = total_rows // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(max_rows_in_memory, max(rows_per_partition, _MIN_GROUP_CAPACITY))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
