"""Test paginated fetching with fake URLs, keys and responses. No real API calls are made."""

import json
from io import BytesIO
from itertools import pairwise
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from railtally import cli
from railtally.errors import ConfigurationError, FetchError
from railtally.jobs.landing import land_dates
from railtally.schemas import DELAY
from railtally.sources.service import (
    PAGES_PER_FETCH_ROUND,
    RailService,
    http_transport,
    build_plan_requests,
)
from railtally.warehouse import Warehouse
from tests.support import make_page_body, collect_sorted_rows, table

PAGE = {
    "endpoint": "stops",
    "feed_id": 4,
    "run_ymd": "20260317",
    "trn_no": "00012",
    "page_no": 2,
}


def make_listing_transport():
    """Stub a transport where feed N lists N trains. Feed 130 has short pages; 300 fails on page 2."""

    def fetch_page(page: dict) -> str | None:
        total = page["feed_id"] if page["endpoint"] == "plan" else 2
        page_size = 40 if total == 130 else 100
        if (total, page["page_no"]) == (300, 2):
            return None
        train_numbers = range(total)[(page["page_no"] - 1) * page_size :][:page_size]
        items = [
            {"trn_no": str(n), "dptre_stn_nm": "서울" if n < 2 else "나루"}
            for n in train_numbers
        ]
        return json.dumps(
            {"response": {"body": {"items": {"item": items}, "totalCount": total}}}
        )

    return fetch_page


def make_scripted_transport(outcomes: list, calls: list):
    def opener(url, timeout):
        calls.append(url)
        outcome = outcomes[len(calls) - 1]
        if isinstance(outcome, Exception):
            raise outcome
        return BytesIO(outcome.encode())

    return http_transport("https://rail.invalid/{feed_id}", "a%2Bb", 1, (0, 0), opener)


def make_http_error(code: int) -> HTTPError:
    return HTTPError(
        "https://rail.invalid", code, "refused", None, BytesIO(b"key a+b\nor a%2Bb")
    )


def test_request_includes_page_date_and_train_parameters():
    calls = []
    assert make_scripted_transport(["답"], calls)(PAGE) == "답"
    url = urlsplit(calls[0])
    assert url.path.startswith("/4/")
    assert dict(parse_qsl(url.query)) == {
        "serviceKey": "a+b",
        "returnType": "JSON",
        "pageNo": "2",
        "numOfRows": "100",
        "cond[run_ymd::EQ]": "20260317",
        "cond[trn_no::EQ]": "00012",
    }


@pytest.mark.parametrize(
    ("outcomes", "told"),
    [
        ([URLError("down"), make_http_error(429), "{}"], "{}"),
        (
            [make_http_error(503), TimeoutError(), make_http_error(500)],
            "HTTP 500 refused key *** or ***",
        ),
        ([make_http_error(403)], "HTTP 403 refused key *** or ***"),
        (3 * [URLError("down")], "URLError: <urlopen error down>"),
    ],
)
def test_retries_only_transient_errors_and_redacts_key_in_error_message(outcomes, told):
    calls = []
    try:
        result = make_scripted_transport(outcomes, calls)(PAGE)
    except ConnectionError as error:
        result = str(error)
    assert result == told and len(calls) == len(outcomes)


def test_missing_service_key_is_rejected_before_any_request():
    with pytest.raises(ConfigurationError, match="service key"):
        http_transport("https://rail.invalid", "")


def test_explicit_page_limit_warns_only_when_scan_is_truncated(spark, caplog):
    service = RailService(make_listing_transport(), pages_per_second=1000, max_pages=10)
    assert service.fetch(build_plan_requests(spark, ["20260317"], [1000])).count() == 10
    assert "limit" not in caplog.text
    assert service.fetch(build_plan_requests(spark, ["20260317"], [1050])).count() == 10
    assert "the limit of 10 pages cuts some scans short" in caplog.text


def test_inflated_total_count_adds_only_one_fetch_round(spark):
    bodies = make_page_body([{}], 10**15), make_page_body([], 10**15)
    service = RailService(
        lambda page: bodies[page["page_no"] > 1], pages_per_second=1000
    )
    assert (
        service.fetch(build_plan_requests(spark, ["20260317"], [1])).count()
        == 1 + PAGES_PER_FETCH_ROUND
    )


def test_failures_are_logged_and_job_fails_when_all_requests_fail(
    spark, tmp_path, caplog
):
    def fetch_page(page: dict) -> str:
        if page["feed_id"] < 3:
            raise ConnectionError("HTTP 401")
        return "<html>" if page["feed_id"] == 3 else "{}"

    service = RailService(fetch_page, pages_per_second=1000)
    warehouse = Warehouse(spark, str(tmp_path))
    land_dates(service, warehouse.landed_pages, ["20260317"], [1, 2, 3, 4])
    assert "2 of 4 pages failed: HTTP 401" in caplog.text
    assert "1 of 4 pages failed: the answer is not JSON" in caplog.text
    with pytest.raises(FetchError, match="HTTP 401"):
        land_dates(service, warehouse.landed_pages, ["20260317"], [1, 2, 3])


def test_backfill_loads_full_feed_and_skips_incomplete_dates_unless_forced(
    spark, tmp_path, caplog
):
    def run_backfill(*options: str, global_options: tuple[str, ...] = ()) -> int:
        cli.main(
            [
                "--warehouse",
                warehouse.path,
                *global_options,
                "backfill",
                "--dates",
                "20260317",
                *options,
            ]
        )
        return warehouse.read(DELAY.table).count()

    warehouse = Warehouse(spark, str(tmp_path))
    service = RailService(make_listing_transport(), pages_per_second=10_000)
    for station in ("서울", "나루"):
        land_dates(
            service, warehouse.landed_pages, ["20260317"], [1250], stops_from=station
        )
    assert warehouse.read("run_plans").count() == run_backfill() == 1250
    assert run_backfill(global_options=("--max-pages", "10")) == 1250
    assert (
        "rows beyond page 10" in caplog.text
        and "20260317 are incomplete" in caplog.text
    )
    assert (
        run_backfill("--even-if-incomplete", global_options=("--max-pages", "10"))
        == 1000
    )


def test_run_plans_preserve_order_with_large_scan_ids(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    page = PAGE | {"endpoint": "plan", "page_no": 1}
    pages = [
        page
        | {
            "scan_id": n,
            "feed_id": n,
            "body": make_page_body([{"trn_no": t} for t in trains], 2),
        }
        for n, trains in {2**62: "ef", 5: "ab", 2**44: "cd"}.items()
    ]
    warehouse.landed_pages.append(table(spark, "response_pages", pages))
    assert collect_sorted_rows(
        warehouse.read("run_plans"), "src_seq", "trn_no"
    ) == list(enumerate("abcdef", 1))


def test_http_transport_runs_on_executors(spark):
    def echo_path(url, timeout):
        return BytesIO(urlsplit(url).path.encode())

    service = RailService(
        http_transport("https://rail.invalid/{feed_id}", "key", opener=echo_path)
    )
    [(body,)] = collect_sorted_rows(
        service.fetch(build_plan_requests(spark, ["20260317"], [7])), "body"
    )
    assert body.startswith("/7/")


def test_requests_are_rate_limited(spark):
    service = RailService(make_listing_transport(), connections=1, pages_per_second=10)
    pages_df = service.fetch(build_plan_requests(spark, ["20260317"], [1, 2, 3, 4]))
    fetch_times = [
        fetched_at for (fetched_at,) in collect_sorted_rows(pages_df, "fetched_at")
    ]
    assert (
        sum(
            (later - earlier).total_seconds()
            for earlier, later in pairwise(fetch_times)
        )
        > 0.25
    )


def test_landing_fetches_stops_for_trains_from_station_and_uses_latest_scan(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    service = RailService(make_listing_transport(), pages_per_second=1000)
    land_dates(service, warehouse.landed_pages, ["20260317"], [5])
    land_dates(service, warehouse.landed_pages, ["20260317"], [5], stops_from="서울")
    scans = collect_sorted_rows(warehouse.read("response_pages"), "scan_id", "endpoint")
    assert [endpoint for _, endpoint in scans] == ["plan", "plan", "stops", "stops"]
    assert [scan_id for scan_id, _ in scans] == [1, 2, 3, 4]
    plans = collect_sorted_rows(warehouse.read("run_plans"), "src_seq", "trn_no")
    assert [trn_no for _, trn_no in plans] == list("01234")
    stops = collect_sorted_rows(warehouse.read("run_stops"), "trn_no", "src_seq")
    assert stops == [("0", 1), ("0", 2), ("1", 1), ("1", 2)]
