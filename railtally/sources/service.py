"""Parallel, rate-limited client for the paginated rail service API.

Executors only send the requests. Responses are stored raw, and Spark determines which pages to
request next using the same pagination logic that later reads them.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, quote_plus, unquote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from railtally.errors import ConfigurationError
from railtally.operators.ordered import slice_ordered_groups
from railtally.schemas import TABLES, build_schema
from railtally.sources.pages import PLAN, REQUEST, STOPS, assemble_scans
from railtally.workspace import materialize, materialize_measuring

log = logging.getLogger(__name__)

# API operation name for each endpoint, and the number of rows requested per page.
OPERATIONS = {PLAN: "travelerTrainRunPlan2", STOPS: "travelerTrainRunInfo2"}
PAGE_SIZE = 100

# The reported total count can be far too high, so cap the pages requested per scan in each round.
PAGES_PER_FETCH_ROUND = 12

_RESPONSES_PER_BATCH = 200
_MAX_ERROR_LENGTH = 300

# Takes a dict of ``endpoint``, ``feed_id``, ``run_ymd``, ``trn_no`` and ``page_no``, and returns the
# response body. On failure, it returns None or raises an OSError with the reason. It runs on the
# executors.
Transport = Callable[[dict], str | None]


def http_transport(
    base_url: str,
    service_key: str,
    timeout_seconds: float = 10,
    retry_delays: Sequence[float] = (1, 4),
    opener: Callable = urlopen,
) -> Transport:
    """Build a transport that calls the service over HTTP. ``base_url`` may contain ``{feed_id}``.

    Network errors, server errors and rate limit responses (HTTP 429) are retried after each delay
    in ``retry_delays``. The service key may be plain or percent-encoded. It is not included in
    results and is redacted from errors.
    """
    if not service_key:
        raise ConfigurationError("the rail service needs a service key")
    if not base_url.startswith(("http://", "https://")):
        raise ConfigurationError(f"not an HTTP address: {base_url}")

    def fetch_page(page: dict) -> str:
        query = {
            "serviceKey": unquote(service_key),
            "returnType": "JSON",
            "pageNo": page["page_no"],
            "numOfRows": PAGE_SIZE,
            **{
                f"cond[{c}::EQ]": page[c]
                for c in ("run_ymd", "trn_no")
                if page[c] is not None
            },
        }
        url = f"{base_url.format(**page)}/{OPERATIONS[page['endpoint']]}?{urlencode(query)}"
        for delay in (0, *retry_delays):
            time.sleep(delay)
            try:
                with opener(url, timeout=timeout_seconds) as response:
                    return response.read().decode("utf-8", "replace")
            except HTTPError as http_error:
                reason = f"HTTP {http_error.code} {http_error.reason}"
                with suppress(OSError, HTTPException):
                    reason += f" {http_error.read().decode('utf-8', 'replace')}"
                if http_error.code < 500 and http_error.code != 429:
                    break
            except (OSError, HTTPException) as error:
                reason = f"{type(error).__name__}: {error}"
        plain_key = query["serviceKey"]
        for key_variant in (
            service_key,
            plain_key,
            quote(plain_key),
            quote_plus(plain_key),
        ):
            reason = reason.replace(key_variant, "***")
        raise ConnectionError(" ".join(reason.split())[:_MAX_ERROR_LENGTH])

    return fetch_page


@dataclass(frozen=True)
class RailService:
    """API client that limits concurrent connections and their combined request rate."""

    transport: Transport
    connections: int = 4
    pages_per_second: float = 3.0
    max_pages: int | None = None

    def fetch(self, requests: DataFrame, first_scan_id: int = 1) -> DataFrame:
        """Fetch one scan per distinct request as ``response_pages`` rows with consecutive scan IDs.

        A failed page has a null body and its error message in ``failure``. The first round fetches
        page 1 of every scan. Later rounds fetch more pages until each scan reaches its reported
        total, a page without items, or ``max_pages``. Each round is materialized, so downstream
        actions do not call the service again.
        """
        distinct_requests = slice_ordered_groups(
            requests.select(*REQUEST).distinct(), [], *REQUEST
        )
        numbered_requests = distinct_requests.with_running_sum("nth", F.lit(1)).rows
        scan_id = (F.col("nth") - 1 + first_scan_id).alias("scan_id")
        page_requests = numbered_requests.select(
            scan_id, F.lit(1).alias("page_no"), *REQUEST
        )
        fetched_pages = active_scan_pages = materialize(
            self._answers(materialize(page_requests))
        )
        within_limit = (
            F.lit(True)
            if self.max_pages is None
            else F.col("page_no") <= self.max_pages
        )
        while True:
            page_requests, metrics = materialize_measuring(
                self._next_pages(active_scan_pages),
                pages=F.count_if(within_limit),
                cut=F.bool_or(~within_limit),
            )
            if metrics["cut"]:
                log.warning(
                    "the limit of %d pages cuts some scans short", self.max_pages
                )
            if not metrics["pages"]:
                return fetched_pages
            fetched_pages = fetched_pages.unionByName(
                materialize(self._answers(page_requests.where(within_limit)))
            )
            active_scan_pages = fetched_pages.join(
                page_requests, "scan_id", "left_semi"
            )

    def _next_pages(self, fetched_pages: DataFrame) -> DataFrame:
        accepted = F.col("pages_accepted")
        items = F.col("item_count")
        total = F.col("total_count")
        pages_to_fetch = F.least(
            F.ceil((total - items) / PAGE_SIZE), F.lit(PAGES_PER_FETCH_ROUND)
        ).cast("int")
        page_no = F.explode(F.sequence(accepted + 1, accepted + pages_to_fetch)).alias(
            "page_no"
        )
        return (
            assemble_scans(fetched_pages)
            .where((accepted == F.size("pages")) & (items < total))
            .select("scan_id", page_no, *REQUEST)
        )

    def _answers(self, page_requests: DataFrame) -> DataFrame:
        schema = build_schema(*TABLES["response_pages"].names, "failure")
        arrow_schema = to_arrow_schema(schema)
        transport = self.transport
        interval = self.connections / self.pages_per_second

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_request_time = time.monotonic()
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    pages = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
                    for page in pages:
                        time.sleep(max(0.0, next_request_time - time.monotonic()))
                        next_request_time = time.monotonic() + interval
                        try:
                            page["body"] = transport(page)
                        except OSError as error:
                            page["failure"] = str(error)
                        page["fetched_at"] = datetime.now(timezone.utc).replace(
                            tzinfo=None
                        )
                    yield pa.RecordBatch.from_pylist(pages, arrow_schema)

        sort_keys = [*REQUEST, "page_no"]
        partitioned = page_requests.repartitionByRange(
            self.connections, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return partitioned.mapInArrow(fetch_partition, schema)


def build_plan_requests(
    spark: SparkSession, dates: Sequence[str], feed_ids: Sequence[int]
) -> DataFrame:
    """Build one timetable request per feed and service date."""
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(feed_ids)).cast("array<long>")).alias("feed_id"))
        .select(
            F.lit(PLAN).alias("endpoint"),
            "feed_id",
            F.explode(F.lit(list(dates))).alias("run_ymd"),
            F.lit(None).cast("string").alias("trn_no"),
        )
    )
