"""CLI tests that simulate a day of operations on a single warehouse."""

import pytest

from railtally import cli
from railtally.plans.dashboard_sql import HOURLY_RUNS
from railtally.schemas import BOARD, DELAY, SCHEDULE
from railtally.streaming.results_sql import TOPIC_WINDOWS
from railtally.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    make_page_body,
    collect_sorted_rows,
    run_sql,
    table,
)

DAY = "20260317"


def land_one_train(warehouse: Warehouse, arrives: str, first_scan_id: int) -> None:
    plan = {
        "run_ymd": DAY,
        "trn_no": "00001",
        "dptre_stn_nm": "서울",
        "arvl_stn_nm": "나루",
        "trn_plan_dptre_dt": "2026-03-17 10:00:00.0",
        "trn_plan_arvl_dt": "2026-03-17 12:00:00.0",
    }
    stops = [
        {"stn_nm": "서울", "mrnt_nm": "가선", "trn_dptre_dt": "2026-03-17 10:02:00.0"},
        {"stn_nm": "나루", "trn_arvl_dt": f"2026-03-17 {arrives}:00.0"},
    ]
    responses = [
        {"endpoint": "plan", "run_ymd": DAY, "body": make_page_body([plan], 1)},
        {"endpoint": "plan", "run_ymd": "20260318", "body": make_page_body([plan], 1)},
        {
            "endpoint": "stops",
            "run_ymd": DAY,
            "trn_no": "00001",
            "body": make_page_body(stops, 2),
        },
    ]
    pages = [
        response | {"scan_id": scan_id, "page_no": 1, "feed_id": 1}
        for scan_id, response in enumerate(responses, first_scan_id)
    ]
    warehouse.landed_pages.append(table(warehouse.spark, "response_pages", pages))


def test_end_to_end_from_landed_pages_to_dashboard(spark, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        cli.main(["--warehouse", str(tmp_path), *args])
        return capsys.readouterr().out

    warehouse = Warehouse(spark, str(tmp_path))
    land_one_train(warehouse, arrives="12:07", first_scan_id=1)
    run_cli("load-timetable", "--dates", DAY)
    run_cli("analyse-delays", "--dates", DAY)
    run_cli("ingest")
    run_cli("compact")
    assert collect_sorted_rows(warehouse.read(SCHEDULE.table), "trn_no") == [("00001",)]
    assert "지연(+7분)" in run_cli(
        "refresh", "--sql", "SELECT arr_status FROM train_delay"
    )
    assert "7.0" in run_cli("rank-lines", "--dates", DAY)
    follow_output = run_cli("follow", "line_delays")
    run_cli("consolidate", "line_delays")
    assert "7.0" in follow_output and run_cli("follow", "line_delays") == follow_output
    assert "50%진행" in run_cli("live", "--at", "2026-03-17T11:00+09:00")
    assert "서울➡️나루" in run_cli("trace", "--at", "2026-03-18T11:00+09:00")

    run_cli("board-chain", "--dates", DAY)
    assert warehouse.read(BOARD.table).count() == 10 * 60 + 1

    land_one_train(warehouse, arrives="12:40", first_scan_id=10)
    run_cli("backfill", "--dates", f"20260316..{DAY}")
    assert collect_sorted_rows(
        warehouse.read(DELAY.table), "dep_delay", "arr_delay"
    ) == [(2, 40)]


def test_recorded_inputs_can_be_replayed(spark, small_tables, tmp_path):
    def run_cli(*args: str) -> None:
        cli.main(["--warehouse", str(tmp_path), "--inputs", small_tables, *args])

    run_cli("replay")
    run_cli("--output", f"{tmp_path}/windows", "follow", "topic_windows")
    totals_df = (
        spark.read.parquet(f"{tmp_path}/windows")
        .groupBy()
        .sum("messages", "unreadable")
    )
    totals_sql = f"SELECT sum(messages), sum(unreadable) FROM ({TOPIC_WINDOWS})"
    assert collect_sorted_rows(totals_df) == run_sql(totals_sql, small_tables)[1]

    read_topic = Warehouse(spark, str(tmp_path)).broker.read
    initial_count = read_topic(BOARD).count()
    run_cli("board")
    assert read_topic(BOARD).count() > initial_count
    run_cli("check-messages", "--into", f"{tmp_path}/checked")
    run_cli("merge-delays")
    assert (tmp_path / "checked/verdict=accepted").exists()
    assert (tmp_path / "current_delays").exists()


def test_no_page_limit_by_default(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    page = {"scan_id": 1, "endpoint": "plan", "feed_id": 1, "run_ymd": DAY}
    pages = [
        page | {"page_no": page_no, "body": make_page_body([{}], 12)}
        for page_no in range(1, 13)
    ]
    warehouse.landed_pages.append(table(spark, "response_pages", pages))
    cli.main(["--warehouse", warehouse.path, "load-timetable", "--dates", DAY])
    assert warehouse.broker.read(SCHEDULE).count() == 12


def test_report_runs_without_warehouse(spark, small_tables, tmp_path):
    cli.main(
        [
            "--inputs",
            small_tables,
            "--output",
            f"{tmp_path}/out",
            "report",
            "hourly_runs",
        ]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), HOURLY_RUNS, small_tables)


def test_missing_input_error_includes_table_name(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["--warehouse", str(tmp_path), "replay"])
    assert (
        "topic_messages has to come from a folder of inputs" in capsys.readouterr().err
    )


def test_parses_date_lists_and_ranges():
    dates = cli.service_dates("20240101,20240228..20240301")
    assert dates == ["20240101", "20240228", "20240229", "20240301"]


@pytest.mark.parametrize(
    "line",
    [
        "ingest",
        "--warehouse w reanalyse",
        "--warehouse w backfill --dates 20240230",
        "--warehouse w backfill --dates 20240302..20240301",
        "--warehouse w --jdbc jdbc:postgresql://db.invalid/rail compact",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.main(line.split())
