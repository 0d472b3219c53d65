"""Helpers for building test data and comparing results."""

import json
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally.operators import sequences
from railtally.schemas import TABLES


def frame(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as "a int, b string"."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_arrow_table(name: str, records) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, records) -> DataFrame:
    """Create a DataFrame from dicts using the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, records), TABLES[name])


def append_parquet_file(data_dir, name: str, records) -> None:
    """Append one Parquet file to a table in the input directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(name, records), table_dir / f"part-{part_index}.parquet"
    )


def read_records(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_page_body(items, total=None, message="OK") -> str:
    body = {"items": {"item": items}} | ({} if total is None else {"totalCount": total})
    response = {"response": {"header": {"resultMsg": message}, "body": body}}
    return json.dumps(response, ensure_ascii=False)


def fail(*args, **kwargs):
    raise ConnectionError("made-up outage")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(rows, key=sort_key)


def run_sql(sql: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the input directory and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], sort_rows(
            cursor.fetchall()
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> int:
    """Assert that columns and rows match the DuckDB result, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    approx_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]
    assert collect_sorted_rows(df) == approx_rows
    return len(approx_rows)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_table_paths(spark: SparkSession):
    """Force small inputs through the large-table code paths, in a time zone that observes DST."""
    values = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, values), pytest.MonkeyPatch.context() as patch:
        patch.setattr(sequences, "PIECE_LENGTH", 3)
        yield


def run_concurrently(action, items) -> dict[object, Future]:
    """Run ``action`` on all items concurrently and wait, since a small query uses only one core.

    An exception is raised only when ``result()`` is called on the failed item's future.
    """
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(action, item) for item in items}
