"""Versioned Parquet tables with atomic commits, so a job can be safely interrupted at any point.

Every write is an ordinary Spark write to a new directory, and becomes visible only once it has
finished and is committed to the table's version log::

    train_delay/write=<id>/day=20240212/part-....parquet
    train_delay/_versions/_000000000001.json

A write appends rows, replaces the date partitions it contains, or replaces the whole snapshot it
was derived from. Data files are never overwritten or deleted, so a job can rewrite a table from
its own rows without disrupting concurrent readers and writers.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from railtally.errors import ConflictError
from railtally.functions.times import (
    correct_overnight_arrival,
    is_service_date,
    parse_service_date,
    parse_timestamp,
    service_date,
)
from railtally.operators.latest import latest_per_key
from railtally.schemas import BOARD, DELAY, SCHEDULE, Topic, build_schema
from railtally.sources.inputs import stream_files
from railtally.sources.versions import (
    WRITES_PER_FILE,
    TableVersion,
    VersionLog,
    TableWrite,
)
from railtally.workspace import hadoop_path, materialize_measuring, escape_glob

_ADD, _ALL, _DAYS = "add", "all", "days"
_WRITE, _DAY, _UNDATED = "write", "day", "undated"
_WRITE_NO = "_write_no"


class Table:
    """A versioned table that supports appends and full overwrites. It is initially empty."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.versions = VersionLog(spark, f"{path}/_versions")

    def read(self) -> DataFrame:
        return self.snapshot()[0]

    def snapshot(self) -> tuple[DataFrame, int]:
        """Return the current rows and their table version number."""
        version = self._latest()
        return self._rows_of(self.versions.writes_of(version)), version.number

    def folders_in_use(self) -> list[str]:
        """Return the write directories of the current version. Superseded ones are obsolete."""
        return [write.folder for write in self._writes()]

    def highest(self, column: str) -> int:
        """Return the maximum of a column that increases across writes, or 0 for an empty table."""
        maxima = (
            self._rows_of([write]).agg(F.max(column)).first()[0]
            for write in self._writes()
        )
        return next((value for value in maxima if value is not None), 0)

    def undelivered(self, tokens: Iterable[str]) -> list[str]:
        """Return the idempotency tokens in ``tokens`` that have not been committed yet."""
        return _uncommitted_tokens(self._latest(), tokens)

    def append(self, rows: DataFrame, *tokens: str) -> int:
        """Append rows and return the count. Repeating a write with the same ``tokens`` is a no-op.

        A token ending in ``-<number>`` also covers all lower numbers, so only the last batch of a
        stream has to be tracked. Committed tokens are preserved when the table is rewritten.
        """
        if _is_duplicate_write(self._latest(), tokens):
            return 0
        write, count = self._write(rows, _ADD)
        return count if self._enter(write, tokens) else 0

    def replace(self, rows: DataFrame, up_to: int | None = None) -> int:
        """Overwrite the table with ``rows`` and return the row count.

        If ``up_to`` is set to the version of a :meth:`snapshot`, writes committed after that
        version are preserved, regardless of when they started.
        """
        write, count = self._write(rows, _ALL)

        def build_next_version(latest: TableVersion) -> TableVersion | None:
            as_of = latest.number + 1 if up_to is None else up_to
            newer_writes = [
                w for w in self.versions.writes_of(latest) if w.as_of > as_of
            ]
            if any(w.kind == _ALL for w in newer_writes):
                return None
            writes = [write._replace(as_of=as_of), *reversed(newer_writes)]
            return TableVersion(latest.number + 1, 0, writes, latest.delivered)

        self.versions.commit(build_next_version)
        return count

    def consolidate(self) -> int:
        """Compact many small writes into one without changing the data."""
        return self.replace(*self.snapshot())

    def _latest(self) -> TableVersion:
        return self.versions.latest()

    def _writes(self) -> Iterable[TableWrite]:
        return self.versions.writes_of(self._latest())

    def _write(self, rows: DataFrame, kind: str) -> tuple[TableWrite, int]:
        """Write rows to a new, uncommitted directory and return its metadata and row count."""
        write = TableWrite(f"{_WRITE}={uuid.uuid4().hex}", kind, 0, {})
        observation = Observation()
        observed = rows.select(*self.schema.names).observe(
            observation, F.count("*").alias("rows")
        )
        observed.write.parquet(self._destination(write))
        return write, observation.get["rows"]

    def _destination(self, write: TableWrite) -> str:
        return f"{self.path}/{write.folder}"

    def _enter(self, write: TableWrite, tokens: Sequence[str] = ()) -> bool:
        def build_next_version(latest: TableVersion) -> TableVersion | None:
            if _is_duplicate_write(latest, tokens):
                return None
            number = latest.number + 1
            delivered = latest.delivered | dict(map(_parse_token, tokens))
            log_entry = write._replace(as_of=number)
            if len(latest.writes) >= WRITES_PER_FILE:
                return TableVersion(number, latest.number, [log_entry], delivered)
            return TableVersion(
                number, latest.earlier, [*latest.writes, log_entry], delivered
            )

        return self.versions.commit(build_next_version)

    def _rows_of(self, writes: Iterable[TableWrite]) -> DataFrame:
        return self._scan([write.folder for write in writes])

    def _scan(self, dirs: Sequence[str], *partition_columns: str) -> DataFrame:
        if not dirs:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        reader = self.spark.read.schema(
            StructType([*self.schema, *build_schema(*partition_columns)])
        )
        if partition_columns:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(f"{escape_glob(self.path)}/{subdir}" for subdir in dirs)
        )


class AppendOnlyTable(Table):
    """An append-only table that can be used as a streaming source.

    Spark's file source reads any file it finds, so writes go to a staging directory and are moved
    into place only after commit. An interrupted move is completed on the next table access.
    """

    def append(self, rows: DataFrame, *tokens: str) -> int:
        count = super().append(rows, *tokens)
        self._latest()
        return count

    def stream(self) -> DataFrame:
        self._latest()
        return stream_files(
            self.spark, f"{escape_glob(self.path)}/{_WRITE}=*", self.schema
        )

    def _destination(self, write: TableWrite) -> str:
        return f"{self.path}/_unreleased/{write.folder}"

    def _latest(self) -> TableVersion:
        version = super()._latest()
        file_system, pattern = hadoop_path(
            self.spark, f"{escape_glob(self.path)}/_unreleased/*"
        )
        for staged in (
            status.getPath() for status in file_system.globStatus(pattern) or []
        ):
            dir_name = staged.getName()
            if any(
                write.folder == dir_name for write in self.versions.writes_of(version)
            ):
                file_system.rename(
                    staged, hadoop_path(self.spark, f"{self.path}/{dir_name}")[1]
                )
        return version


class DatePartitionedTable(Table):
    """A table partitioned by service date, so dates can be read and overwritten individually.

    Rows with a null or invalid ``run_ymd`` share one extra partition, so bad values cannot inflate
    the partition count. A filter on ``run_ymd`` prunes the dated partitions.
    """

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._rows_of(self._writes(), days)

    def read_dates(self, dates: Collection[str]) -> DataFrame:
        """Read the rows whose ``run_ymd`` exactly matches a string in ``dates``."""
        days = {date if is_service_date(date) else _UNDATED for date in dates}
        return self.read_days(days).filter(F.col("run_ymd").isin(list(dates)))

    def replace_days(self, rows: DataFrame) -> list[str]:
        """Overwrite the partitions present in ``rows`` and return their partition values."""
        write, _ = self._write(rows, _DAYS)
        self._enter(write)
        return list(write.days)

    def replace_dates(self, rows: DataFrame, dates: Collection[str]) -> list[str]:
        """Overwrite and return the ``dates`` present in ``rows``, matched as exact strings."""
        rows = rows.filter(F.col("run_ymd").isin(list(dates)))
        invalid = [date for date in dates if not is_service_date(date)]
        if invalid:
            # Invalid dates share the undated partition with other rows, which must be preserved.
            invalid = (
                rows.filter(F.col("run_ymd").isin(invalid))
                .agg(F.collect_set("run_ymd"))
                .first()[0]
            )
            is_retained = F.col("run_ymd").isNull() | ~F.col("run_ymd").isin(invalid)
            rows = rows.unionByName(self.read_days([_UNDATED]).filter(is_retained))
        days = [day for day in self.replace_days(rows) if day != _UNDATED]
        return sorted(days + invalid)

    def _touched_dates(self) -> list[Column]:
        """Return the date expressions whose overall min and max are recorded per partition."""
        return []

    def _write(self, rows: DataFrame, kind: str) -> tuple[TableWrite, int]:
        write = TableWrite(f"{_WRITE}={uuid.uuid4().hex}", kind, 0, {})
        observation = Observation()
        date_stats = [
            F.concat_ws(" ", _DAY, date) for date in self._touched_dates()
        ] or [_DAY]
        date_stats = F.concat(*map(F.collect_set, date_stats)).alias("marks")
        (
            rows.select(*self.schema.names, _date_partition().alias(_DAY))
            # Rebalance so small partitions get one file and large ones are split across tasks.
            .hint("rebalance", _DAY)
            .observe(observation, F.count("*").alias("rows"), date_stats)
            .write.partitionBy(_DAY)
            .parquet(self._destination(write))
        )
        dates_by_partition = defaultdict(list)
        for day, *dates in map(str.split, sorted(observation.get["marks"])):
            dates_by_partition[day] += dates
        date_ranges = {
            day: dates[:1] + dates[-1:] for day, dates in dates_by_partition.items()
        }
        return write._replace(days=date_ranges), observation.get["rows"]

    def _rows_of(
        self, writes: Iterable[TableWrite], days: Collection[str] | None = None
    ) -> DataFrame:
        dated, undated, replaced = [], [], set()
        for write in writes:
            selected = (
                write.days.keys() if days is None else write.days.keys() & days
            ) - replaced
            dirs = {day: f"{write.folder}/{_DAY}={day}" for day in sorted(selected)}
            if _UNDATED in dirs:
                undated.append(dirs.pop(_UNDATED))
            dated += (
                [write.folder]
                if dirs and selected == write.days.keys()
                else dirs.values()
            )
            if write.kind == _DAYS:
                replaced.update(write.days)
        dfs = [self._scan(undated)] if undated or not dated else []
        if dated:
            # Derive run_ymd from the partition column so filters on it enable partition pruning.
            dated_df = self._scan(dated, _WRITE, _DAY).filter(F.col(_DAY) != _UNDATED)
            dfs.append(dated_df.withColumn("run_ymd", F.col(_DAY)).drop(_WRITE, _DAY))
        return reduce(DataFrame.unionByName, dfs)


class ScheduleTable(DatePartitionedTable):
    """The stored timetable. Tracks the departure-to-arrival date range of each partition."""

    def read_running_on(self, dates: Collection[str]) -> DataFrame:
        """Read the partitions for ``dates`` and any others whose date range covers one of them."""
        writes = list(self._writes())
        overlapping_days = {
            day
            for write in writes
            for day, date_range in write.days.items()
            if date_range
            and any(date_range[0] <= date <= date_range[1] for date in dates)
        }
        return self._rows_of(writes, overlapping_days | set(dates))

    def _touched_dates(self) -> list[Column]:
        dep_ts = parse_timestamp("trn_plan_dptre_dt")
        arr_ts = parse_timestamp("trn_plan_arvl_dt")
        return [
            service_date(dep_ts),
            service_date(correct_overnight_arrival(dep_ts, arr_ts)),
        ]


class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    An upsert writes only the changed rows, and reads select the latest version for each key.
    Compaction drops the older versions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(
            spark, path, StructType([*schema, StructField(_WRITE_NO, LongType())])
        )
        self.keys = keys

    def upsert(self, rows: DataFrame) -> int:
        """Upsert ``rows`` and return the row count. Keys must be unique and non-null."""
        return self.append(rows)

    def _write(self, rows: DataFrame, kind: str) -> tuple[TableWrite, int]:
        # A full overwrite ranks lowest because any write that survives it is newer.
        write_no = 0 if kind == _ALL else self._latest().number + 1
        return super()._write(
            rows.withColumn(_WRITE_NO, F.lit(write_no).cast("long")), kind
        )

    def _rows_of(self, writes: Iterable[TableWrite]) -> DataFrame:
        return latest_per_key(super()._rows_of(writes), self.keys, _WRITE_NO).drop(
            _WRITE_NO
        )


def materialize_with_partitions(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialize ``rows`` and return them with their :class:`DatePartitionedTable` partitions."""
    rows, metrics = materialize_measuring(rows, days=F.collect_set(_date_partition()))
    return rows, metrics["days"]


def serving_table(spark: SparkSession, warehouse: str, topic: Topic) -> Table:
    """Return a topic's serving table, partitioned by service date if its rows have one."""
    table_cls = {SCHEDULE: ScheduleTable, BOARD: Table, DELAY: DatePartitionedTable}[
        topic
    ]
    return table_cls(spark, f"{warehouse}/{topic.table}", topic.table_schema)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def date_token(job: str, run_ymd: str) -> str:
    """Return the idempotency token for a job and service date."""
    return f"{job} ({run_ymd})"


def _parse_token(token: str) -> tuple[str, int]:
    match = re.fullmatch(r"(.*)-([0-9]+)", token)
    return (match[1], int(match[2])) if match else (token, 0)


def _uncommitted_tokens(version: TableVersion, tokens: Iterable[str]) -> list[str]:
    def is_uncommitted(writer_id: str, sequence_no: int) -> bool:
        return sequence_no > version.delivered.get(writer_id, -1)

    return [token for token in tokens if is_uncommitted(*_parse_token(token))]


def _is_duplicate_write(version: TableVersion, tokens: Sequence[str]) -> bool:
    uncommitted = _uncommitted_tokens(version, tokens)
    if 0 < len(uncommitted) < len(tokens):
        raise ConflictError(
            "another writer has delivered some of these rows; run the job again"
        )
    return len(uncommitted) < len(tokens)


def _date_partition() -> Column:
    is_valid_date = parse_service_date("run_ymd").isNotNull()
    return F.when(is_valid_date, F.col("run_ymd")).otherwise(_UNDATED)
