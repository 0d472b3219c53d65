"""Fetch daily response pages from the rail service into the landing table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.errors import FetchError
from railtally.sources.pages import PLAN, STOPS, parse_pages, scan_items, scans_of
from railtally.sources.service import RailService, build_plan_requests
from railtally.sources.tables import Table
from railtally.workspace import materialize_measuring

log = logging.getLogger(__name__)

MAX_LOGGED_REASONS = 10


def land_pages(
    service: RailService, requests: DataFrame, landing_table: Table
) -> DataFrame:
    """Fetch each request as a new scan, append the raw pages to ``landing_table`` and return them.

    Logs the most common failure reasons. If no page is readable, raises :class:`FetchError` after
    landing any responses that were received.
    """
    pages = service.fetch(requests, first_scan_id=landing_table.highest("scan_id") + 1)
    total_pages = landing_table.append(pages)
    outcome = F.col("outcome")
    reason_col = F.when(
        outcome == "failed", F.coalesce("failure", F.lit("no answer"))
    ).when(outcome == "not_json", "the answer is not JSON")
    failure_counts, failure_metrics = materialize_measuring(
        parse_pages(pages).groupBy(reason_col.alias("reason")).count().dropna(),
        pages=F.sum("count"),
    )
    top_failures = failure_counts.orderBy(F.desc("count"), "reason").take(
        MAX_LOGGED_REASONS
    )
    for reason, count in top_failures:
        log.warning("%d of %d pages failed: %s", count, total_pages, reason)
    if failure_metrics["pages"] == total_pages:
        raise FetchError(f"every request failed, most with: {top_failures[0].reason}")
    return pages


def land_dates(
    service: RailService,
    landing_table: Table,
    dates: Sequence[str],
    feeds: Sequence[int] = (1,),
    stops_from: str | None = None,
) -> None:
    """Land the timetables for ``dates`` and the stops of trains originating at ``stops_from``."""
    plan_pages = land_pages(
        service, build_plan_requests(landing_table.spark, dates, feeds), landing_table
    )
    if stops_from is not None:
        trains = scan_items(scans_of(plan_pages, PLAN, service.max_pages)).filter(
            (F.col("item.dptre_stn_nm") == stops_from)
            & F.col("item.trn_no").isNotNull()
        )
        endpoint = F.lit(STOPS).alias("endpoint")
        requests = trains.select(endpoint, "feed_id", "run_ymd", "item.trn_no")
        land_pages(service, requests, landing_table)
