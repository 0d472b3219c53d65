"""Test table storage, the database and the scratch workspace."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from railtally import workspace
from railtally.errors import ConfigurationError, ConflictError
from railtally.schemas import build_schema
from railtally.sources import tables, versions
from railtally.sources.tables import DatePartitionedTable, KeyedTable, Table
from tests.support import (
    fail,
    get_final_plan,
    frame,
    collect_sorted_rows,
    run_concurrently,
    sort_rows,
    table,
)

RUNS_SCHEMA = build_schema("run_ymd", "trn_no")


def runs(spark, *rows):
    return frame(spark, "run_ymd string, trn_no string", rows)


def get_input_paths(df) -> list[Path]:
    return [Path(urlsplit(uri).path) for uri in df.inputFiles()]


@pytest.mark.parametrize("kind", [Table, DatePartitionedTable])
def test_append_is_idempotent_per_token_even_after_replace(spark, tmp_path, kind):
    target = kind(spark, tmp_path / "odd [name] {1}", RUNS_SCHEMA)
    assert collect_sorted_rows(target.read()) == []
    rows_written = [
        target.append(runs(spark, ("20240301", t)), t)
        for t in ("a-1", "a-11", "a-1", "1")
    ]
    assert rows_written == [1, 1, 0, 1]
    assert collect_sorted_rows(target.read(), "trn_no") == [("1",), ("a-1",), ("a-11",)]
    target.replace(target.read().filter("trn_no = 'a-11'"))
    assert target.append(runs(spark, ("20240301", "a-1")), "a-1") == 0
    assert collect_sorted_rows(target.read(), "trn_no") == [("a-11",)]


def test_failed_or_uncommitted_write_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    target = Table(spark, tmp_path, RUNS_SCHEMA)
    target.append(runs(spark, ("20240301", "kept")))
    with pytest.raises(Exception, match="lost"):
        target.replace(
            target.read().withColumn("trn_no", F.raise_error("lost").cast("string"))
        )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(versions, "create_once", fail)
        target.append(runs(spark, ("20240301", "half written")), "batch")
    assert collect_sorted_rows(target.read(), "trn_no") == [("kept",)]
    assert target.append(runs(spark, ("20240301", "retried")), "batch") == 1


@pytest.mark.parametrize("kind", [Table, DatePartitionedTable])
def test_rows_appended_during_rewrite_are_preserved(spark, tmp_path, kind):
    target = kind(spark, tmp_path, RUNS_SCHEMA)
    target.append(runs(spark, ("20240301", "dropped"), ("20240301", "kept")))
    snapshot_df, version = target.snapshot()
    target.append(runs(spark, ("20240301", "meanwhile")))
    target.replace(snapshot_df.filter("trn_no = 'kept'"), up_to=version)
    assert target.consolidate() == 2
    assert collect_sorted_rows(target.read(), "trn_no") == [("kept",), ("meanwhile",)]


@pytest.mark.parametrize(
    "change", [DatePartitionedTable.replace, DatePartitionedTable.replace_days]
)
def test_rewrite_from_stale_snapshot_does_not_undo_replacement(spark, tmp_path, change):
    target = DatePartitionedTable(spark, tmp_path, RUNS_SCHEMA)
    target.append(runs(spark, ("20240301", "old")))
    snapshot = target.snapshot()
    change(target, runs(spark, ("20240301", "new")))
    target.replace(*snapshot)
    target.replace(*snapshot)
    assert collect_sorted_rows(target.read(), "trn_no") == [("new",)]


@pytest.mark.parametrize("kind", [Table, DatePartitionedTable])
def test_in_flight_write_survives_concurrent_compaction(
    spark, tmp_path, monkeypatch, kind
):
    slow_writer = kind(spark, tmp_path, RUNS_SCHEMA)
    fast_writer = kind(spark, tmp_path, RUNS_SCHEMA)

    def commit_after_compaction(change):
        fast_writer.append(runs(spark, ("20240301", "quick")))
        fast_writer.consolidate()
        return fast_writer.versions.commit(change)

    monkeypatch.setattr(slow_writer.versions, "commit", commit_after_compaction)
    assert slow_writer.append(runs(spark, ("20240301", "slow"))) == 1
    assert collect_sorted_rows(slow_writer.read(), "trn_no") == [("quick",), ("slow",)]


def test_concurrent_appends_commit_exactly_once_per_token(spark, tmp_path):
    def append(writer_id: int) -> int:
        batch_df = runs(spark, ("20240301", str(writer_id % 6)))
        return Table(spark, tmp_path, RUNS_SCHEMA).append(
            batch_df, f"sender {writer_id % 6}"
        )

    assert (
        sum(future.result() for future in run_concurrently(append, range(18)).values())
        == 6
    )
    assert collect_sorted_rows(
        Table(spark, tmp_path, RUNS_SCHEMA).read(), "trn_no"
    ) == [(n,) for n in "012345"]


def test_replay_is_detected_after_compaction_and_retention(spark, tmp_path):
    target = Table(spark, tmp_path / "whole", RUNS_SCHEMA)
    batch_df = runs(spark, ("20240301", "1"))
    target.append(batch_df, "stream-7")
    target.consolidate()
    for folder in target.folders_in_use():
        shutil.copytree(tmp_path / "whole" / folder, tmp_path / "retained" / folder)
    (tmp_path / "retained/_versions").mkdir()
    shutil.copy(
        max(tmp_path.glob("whole/_versions/*.json")), tmp_path / "retained/_versions"
    )
    retained_table = Table(spark, tmp_path / "retained", RUNS_SCHEMA)
    assert [
        retained_table.append(batch_df, f"stream-{batch_id}") for batch_id in (7, 8)
    ] == [0, 1]
    assert retained_table.read().count() == 2


def test_append_rejects_mix_of_new_and_committed_tokens(spark, tmp_path):
    target = Table(spark, tmp_path, RUNS_SCHEMA)
    batch_df = runs(spark, ("20240301", "1"))
    target.append(batch_df, "first date")
    with pytest.raises(ConflictError):
        target.append(batch_df, "first date", "second date")


def test_reading_one_date_after_many_writes_makes_few_filesystem_calls(
    spark, tmp_path, monkeypatch
):
    target = DatePartitionedTable(spark, tmp_path, RUNS_SCHEMA)
    calls = []
    target.append(runs(spark, ("20240301", "wanted")))
    # These directories do not exist, so even listing one would fail the read.
    for write_id in range(999):
        target._enter(
            versions.TableWrite(f"write={write_id}", "add", 0, {"20240302": []})
        )

    def spy_hadoop_path(spark, location):
        calls.append(location)
        return workspace.hadoop_path(spark, location)

    for module in (tables, versions):
        monkeypatch.setattr(module, "hadoop_path", spy_hadoop_path)
    day_df = DatePartitionedTable(spark, tmp_path, RUNS_SCHEMA).read_dates(["20240301"])
    assert collect_sorted_rows(day_df, "trn_no") == [("wanted",)] and len(calls) < 10
    assert len(target.folders_in_use()) == 1000


def test_date_filter_prunes_partitions(spark, tmp_path):
    target = DatePartitionedTable(spark, tmp_path, RUNS_SCHEMA)
    target.append(runs(spark, ("20240301", "1"), ("20240302", "2")))
    day_df = target.read().filter("run_ymd = '20240302'")
    assert re.search(
        r"PartitionFilters: \[.*day#\d+ = 20240302", get_final_plan(day_df)
    )


def test_task_retry_does_not_double_count_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    input_df = spark.range(50_000, numPartitions=2)
    flaky_df = input_df.mapInArrow(fail_first_attempt, input_df.schema)
    materialized_df, metrics = workspace.materialize_measuring(
        flaky_df, rows=F.count("*")
    )
    assert metrics["rows"] == materialized_df.count() == 50_000
    target = Table(spark, tmp_path, input_df.schema)
    assert target.append(flaky_df) == target.read().count() == 50_000


def test_replace_dates_matches_exact_strings_and_leaves_other_partitions_untouched(
    spark, tmp_path
):
    dates = ["20240301", "20240302", "20240230", "00012", "", "a/b=c", None]
    target = DatePartitionedTable(spark, tmp_path, RUNS_SCHEMA)
    target.append(runs(spark, *((day, "old") for day in dates)))
    original_paths = get_input_paths(target.read_days(["20240302"]))
    updates_df = runs(
        spark, ("20240301", "new"), ("00012", "new"), ("20240309", "not asked for")
    )
    assert target.replace_dates(updates_df, ["20240301", "20240302", "00012", ""]) == [
        "00012",
        "20240301",
    ]
    expected = [
        (day, "new" if day in ("20240301", "00012") else "old") for day in dates
    ]
    assert collect_sorted_rows(target.read()) == sort_rows(expected)
    assert (
        get_input_paths(target.read_days(["20240302"])) == original_paths
        and len(original_paths) == 1
    )


def test_keyed_table_returns_latest_record_per_key_after_compaction(spark, tmp_path):
    target = KeyedTable(spark, tmp_path, RUNS_SCHEMA, ["trn_no"])
    target.upsert(runs(spark, ("1", "a"), ("1", "b")))
    target.upsert(runs(spark, (None, "a"), ("2", "c")))
    snapshot = target.snapshot()
    target.upsert(runs(spark, ("3", "c")))
    target.replace(*snapshot)
    assert collect_sorted_rows(target.read(), "trn_no", "run_ymd") == [
        ("a", None),
        ("b", "1"),
        ("c", "3"),
    ]


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
