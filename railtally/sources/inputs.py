"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally.schemas import TABLES
from railtally.workspace import hadoop_path, escape_glob

# Limit the micro-batch size so that a stream processes a large backlog in resumable increments.
MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        _location(escape_glob(data_dir), name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    file_system, path = hadoop_path(spark, _location(data_dir, name))
    return file_system.exists(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, including files that are added later."""
    # The streaming file source rejects a single file path but accepts a glob that matches one file.
    return stream_files(
        spark, _location(escape_glob(data_dir), f"{{{name}}}"), TABLES[name]
    )


def stream_files(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Read the Parquet files matching ``pattern`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(pattern)


def _location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
