"""Export the serving tables and dashboard datasets as plain Parquet for external tools."""

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.concurrency import run_each
from railtally.jobs.dashboard import HEADLINES, REPORTS, build_datasets
from railtally.jobs.maintenance import compact
from railtally.schemas import DELAY, SCHEDULE, TOPICS, Topic
from railtally.sources.inputs import read_table
from railtally.streaming.ingest import ServingTable, serving_tables
from railtally.workspace import hadoop_path, new_scratch_path, escape_glob

# The headline metrics are exported under the name of the job that produces them.
EXPORT_NAMES = {HEADLINES: "dashboard_refresh"}
DATASETS = (*(topic.table for topic in TOPICS), *REPORTS, *EXPORT_NAMES.values())


def export_dashboard(tables: Mapping[Topic, ServingTable], export_dir: str) -> None:
    """Write a full Parquet snapshot of each of :data:`DATASETS` to ``export_dir/<dataset>``.

    All datasets are staged first. Reports are computed from the staged tables, so they stay
    consistent while streams keep writing. Each staged directory then replaces the previous export,
    which is archived under ``_superseded``. Readers never see a mixed or partially written
    dataset, although it is briefly missing during the swap.
    """
    sources = {topic.table: tables[topic].read() for topic in TOPICS}
    spark = sources[SCHEDULE.table].sparkSession
    export_id = uuid.uuid4().hex
    staging_dir = f"{export_dir}/_unfinished/{export_id}"
    archive_dir = f"{export_dir}/_superseded/{export_id}"

    def stage_dataset(name: str, df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{EXPORT_NAMES.get(name, name)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(escape_glob(path))

    staged = dict(
        run_each(
            spark,
            lambda name: (name, stage_dataset(name, sources[name])),
            list(sources),
        )
    )
    build_datasets(staged[SCHEDULE.table], staged[DELAY.table], stage_dataset)
    for name in DATASETS:
        _move_directory(spark, f"{export_dir}/{name}", f"{archive_dir}/{name}")
        _move_directory(spark, f"{staging_dir}/{name}", f"{export_dir}/{name}")


def export_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the row count and sum of ``runs`` per exported dataset and service date."""

    def read_dataset(name: str) -> DataFrame:
        df = spark.read.parquet(f"{escape_glob(export_dir)}/{name}")
        run_ymd, runs = (
            df[c] if c in df.columns else F.lit(None) for c in ("run_ymd", "runs")
        )
        return df.select(
            F.lit(name).alias("dataset"),
            run_ymd.cast("string").alias("run_ymd"),
            runs.cast("long").alias("runs"),
        )

    combined_df = reduce(DataFrame.union, run_each(spark, read_dataset, DATASETS))
    grouped = combined_df.groupBy("dataset", "run_ymd")
    return grouped.agg(F.count("*").alias("row_count"), F.sum("runs").alias("runs"))


def _move_directory(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source``, if it exists, to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = hadoop_path(
        spark, source
    ), hadoop_path(spark, target)
    if file_system.exists(source_path):
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise OSError(f"could not move {source} to {target}")


def query_dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, compact the schedule table, export again, and return the export summary."""
    scratch_dir = new_scratch_path(spark, "export")
    tables = serving_tables(spark, scratch_dir)
    export_dir = f"{scratch_dir}/export"
    run_each(
        spark, lambda t: tables[t].replace(read_table(spark, data_dir, t.table)), TOPICS
    )
    export_dashboard(tables, export_dir)
    compact(tables[SCHEDULE], f"{scratch_dir}/quarantine")
    export_dashboard(tables, export_dir)
    return export_summary(spark, export_dir)
