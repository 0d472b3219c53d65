"""Shared scratch storage for materializing intermediate results.

Data is written under ``spark.checkpoint.dir``, which all executors can access, so intermediate
results survive executor loss. Each application creates its own subdirectory, which is deleted
when the application exits.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from railtally.errors import ConfigurationError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_application_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location with any URI scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current scratch directory."""
    parent_dir = _scope_folder.get() or _application_folder(spark)
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created inside the block on exit.

    Streaming queries wrap each micro-batch in a scope so scratch storage does not grow over time.
    """
    scope_dir = new_scratch_path(spark, "scope")
    try:
        with _use_scratch_folder(scope_dir):
            yield
    finally:
        _remove_scratch_folder(spark, scope_dir)


class IterationScratch:
    """Scratch storage for loops where each iteration reads nothing older than the previous one.

    An iteration's output is deleted as soon as the next iteration completes.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._previous = spark, None

    @contextmanager
    def step(self) -> Iterator[None]:
        step_dir = new_scratch_path(self._spark, "step")
        with _use_scratch_folder(step_dir):
            yield
        if self._previous:
            _remove_scratch_folder(self._spark, self._previous)
        self._previous = step_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics, so the result is
    broadcast only if it is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_measuring(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    reset_token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(reset_token)


def _remove_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory that this module allocated with :func:`new_scratch_path`."""
    fs, path = hadoop_path(spark, own_folder)
    fs.delete(path, True)


def _application_folder(spark: SparkSession) -> str:
    parent_dir = shared_folder(spark)
    cache_key = f"{parent_dir}/{spark.sparkContext.applicationId}"
    with _application_lock:
        if cache_key not in _application_folders:
            app_dir = f"{parent_dir}/railtally-{uuid.uuid4().hex}"
            fs, path = hadoop_path(spark, app_dir)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
            _application_folders[cache_key] = app_dir
        return _application_folders[cache_key]
