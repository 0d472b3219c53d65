"""Test that streaming results match batch results regardless of input batching or crashes."""

import json
import logging
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from railtally.functions.times import local_now
from railtally.schemas import BOARD, DELAY, SCHEDULE
from railtally.sources import versions
from railtally.sources.inputs import stream_table
from railtally.streaming import board, ingest, monitors
from railtally.streaming.runtime import start_stream, await_streams
from tests.support import append_parquet_file, read_records, collect_sorted_rows, table

MESSAGES_TABLE = "topic_messages"


def delete_last_commits(base_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in base_dir.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def deliver_in_batches(
    table_name: str, data_dir: str, base_dir: Path, catch_up
) -> None:
    """Stream a table in three out-of-order batches, with restarts and one replayed batch."""
    records = read_records(data_dir, table_name)
    for batch_index in range(3):
        append_parquet_file(base_dir, table_name, records[batch_index::3])
        catch_up()
        if batch_index == 1:
            delete_last_commits(base_dir)


def make_message(msg_id: int, topic, sent_at=datetime(2026, 3, 17), **payload) -> dict:
    return {
        "msg_id": msg_id,
        "topic": topic.name,
        "sent_at": sent_at,
        "value": json.dumps(payload),
    }


def test_late_message_merges_two_sessions(spark, tmp_path):
    def make_board_message(offset_seconds: int) -> dict:
        sent_at = datetime(2026, 3, 17) + timedelta(seconds=offset_seconds)
        return make_message(offset_seconds, BOARD, sent_at, dptre_stn_nm="서울")

    sessions = monitors.BoardSessions(
        stream_table(spark, tmp_path, MESSAGES_TABLE), tmp_path
    )
    append_parquet_file(
        tmp_path, MESSAGES_TABLE, [make_board_message(0), make_board_message(360)]
    )
    assert collect_sorted_rows(sessions.catch_up(), "messages") == [(1,), (1,)]
    append_parquet_file(tmp_path, MESSAGES_TABLE, [make_board_message(180)])
    assert collect_sorted_rows(sessions.catch_up(), "messages") == [(3,)]


def test_tick_stream_polls_every_station_in_local_time(spark, tmp_path):
    ticks = []
    ticks_df = board.stream_ticks(spark, ["서울", "나루"], every_seconds=1)
    query = start_stream(
        ticks_df, lambda batch: ticks.extend(batch.rows.collect()), tmp_path, 1
    )
    deadline = time.monotonic() + 60
    while len(ticks) < 4 and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    assert sorted(tick[:2] for tick in ticks)[:4] == [
        (0, "서울"),
        (1, "나루"),
        (2, "서울"),
        (3, "나루"),
    ]
    assert abs(ticks[0].as_of - local_now()) < timedelta(minutes=2)


def test_ingest_skips_write_when_batch_has_no_messages_for_topic(spark, tmp_path):
    append_parquet_file(tmp_path, MESSAGES_TABLE, [make_message(1, BOARD)])
    delay_table = ingest.serving_tables(spark, tmp_path)[DELAY]
    messages_df = stream_table(spark, tmp_path, MESSAGES_TABLE)
    ingest.start_ingest(
        messages_df, DELAY, delay_table, tmp_path / "checkpoint"
    ).awaitTermination()
    assert not Path(delay_table.path).exists()


def test_continuous_streams_use_configured_trigger_intervals(
    spark, tmp_path, monkeypatch
):
    triggers = []
    monkeypatch.setattr(DataStreamWriter, "start", lambda writer: None)
    monkeypatch.setattr(
        DataStreamWriter, "trigger", lambda w, **opts: triggers.append(opts) or w
    )
    for topic in (SCHEDULE, BOARD, DELAY):
        ingest.start_ingest(
            stream_table(spark, tmp_path, MESSAGES_TABLE), topic, None, tmp_path, True
        )
    board.start_departure_board(board.stream_ticks(spark), None, None, tmp_path, True)
    assert triggers == [
        {"processingTime": f"{seconds} seconds"} for seconds in (10, 10, 30, 60)
    ]


def test_ingest_stops_all_streams_when_one_fails(spark, tmp_path, monkeypatch):
    def failing_append(df, token):
        raise ConnectionError("made-up outage")

    append_parquet_file(tmp_path, MESSAGES_TABLE, [make_message(1, SCHEDULE)])
    tables = ingest.serving_tables(spark, tmp_path)
    monkeypatch.setattr(tables[SCHEDULE], "append", failing_append)
    messages_df = stream_table(spark, tmp_path, MESSAGES_TABLE)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        ingest.run_ingest(
            lambda topic: messages_df, tables, tmp_path / "checkpoints", continuous=True
        )
    assert spark.streams.active == []


def test_await_streams_returns_when_any_stream_is_stopped(spark, tmp_path):
    messages_df = stream_table(spark, tmp_path, MESSAGES_TABLE)
    stopped_query, running_query = (
        start_stream(messages_df, print, tmp_path / name, 1) for name in "ab"
    )
    stopped_query.stop()
    await_streams([running_query, stopped_query])
    assert running_query.isActive
    running_query.stop()
