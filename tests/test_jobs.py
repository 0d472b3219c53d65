"""Tests for batch job output, reporting and safe reruns after interruption."""

import json
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from railtally.jobs import maintenance
from railtally.schemas import DELAY
from railtally.sources.inputs import read_table
from railtally.sources.messages import decode
from railtally.sources.tables import serving_table
from railtally.streaming.ingest import serving_tables
from tests.support import make_page_body, collect_sorted_rows, table

FIRST, SECOND = "20260317", "20260318"


def make_response_pages(spark, *dates: str, stop_dates=(FIRST,)):
    """Build a three-train timetable per date (totalCount is 4), with stops for two on ``stop_dates``."""
    origins = {"1": "서울", "2": "서울", "3": "나루"}
    plans = [
        {"trn_no": trn_no, "dptre_stn_nm": name} for trn_no, name in origins.items()
    ]
    requests = [
        (day, "plan", None, [p | {"run_ymd": day} for p in plans], 4) for day in dates
    ]
    requests += [
        (day, "stops", trn_no, [{}], 1) for day in stop_dates for trn_no in "13"
    ]
    pages = [
        {
            "scan_id": scan_id,
            "page_no": 1,
            "feed_id": 1,
            "body": make_page_body(items, total),
        }
        | {"run_ymd": day, "endpoint": endpoint, "trn_no": trn_no}
        for scan_id, (day, endpoint, trn_no, items, total) in enumerate(requests)
    ]
    return table(spark, "response_pages", pages)


def read_published_rows(jobs, topic, *columns):
    return collect_sorted_rows(decode(jobs.broker.read(topic), topic), *columns)


def test_backfill_overwrites_only_requested_dates_with_data(spark, tmp_path, caplog):
    third_date = "20260319"
    target = serving_table(spark, tmp_path, DELAY)
    stale_rows = [
        {"id": 1, "run_ymd": day, "trn_no": "stale"}
        for day in (FIRST, SECOND, third_date)
    ]
    target.append(table(spark, DELAY.table, stale_rows))
    runs = [
        {"src_seq": seq, "run_ymd": day, "trn_no": "fresh", "dptre_stn_nm": "나루"}
        for seq, day in enumerate((FIRST, third_date))
    ]
    plans_df = table(spark, "run_plans", runs)
    stops_df = table(spark, "run_stops", runs)
    for _ in range(2):
        assert maintenance.backfill_delays(
            target, plans_df, stops_df, [FIRST, SECOND]
        ) == [SECOND]
        rows = collect_sorted_rows(target.read(), "run_ymd", "trn_no", "id")
        assert rows == [
            (FIRST, "fresh", -1),
            (SECOND, "stale", 1),
            (third_date, "stale", 1),
        ]
    assert f"backfill gave no rows for {SECOND}" in caplog.text


def test_late_arriving_message_does_not_overwrite_newer_record(spark, tmp_path):
    run = {"run_ymd": FIRST, "trn_no": "1", "dptre_stn_nm": "서울"}
    target = maintenance.get_or_create_merge_target(
        table(spark, DELAY.table, [run | {"id": 99}]), tmp_path
    )
    for msg_id, hour in ((1, 9), (2, 8)):
        metadata = {
            "msg_id": msg_id,
            "topic": DELAY.name,
            "sent_at": datetime(2026, 3, 18, hour),
        }
        message = metadata | {"value": json.dumps(run | {"arr_delay": hour})}
        messages_df = table(spark, "topic_messages", [message])
        maintenance.merge_delay_messages(target, messages_df, tmp_path / "aside")
    assert collect_sorted_rows(target.read(), "arr_delay", "merge_action") == [
        (9, "updated")
    ]
