"""Departure board pipeline: landed pages to timetables, boards and serving tables."""

from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.times import (
    MINUTES_PER_DAY,
    is_service_date,
    parse_service_date,
    to_seconds,
)
from railtally.jobs.publishing import DailyJobs, jobs_in_folder, landed_dates
from railtally.plans.listings import as_run_plans, first_plan_scans
from railtally.plans.snapshots import POLL_INTERVAL
from railtally.plans.timetable import filter_runs
from railtally.schemas import BOARD, MAIN_STATION, SCHEDULE, TABLES, Topic
from railtally.sources.brokers import EARLIEST
from railtally.sources.inputs import read_table
from railtally.sources.pages import PLAN, scans_of
from railtally.sources.tables import AppendOnlyTable, date_token
from railtally.streaming.board import stream_ticks, start_departure_board
from railtally.streaming.ingest import ServingTable, run_ingest, serving_tables
from railtally.workspace import new_scratch_path

# Returns the landed pages for the given service dates, as of the time of the call.
PageReader = Callable[[Collection[str]], DataFrame]


def run_board_pipeline(
    read_pages: PageReader,
    jobs: DailyJobs,
    tables: Mapping[Topic, ServingTable],
    checkpoint_dir: str,
    dates: Collection[str] | None = None,
    station: str = MAIN_STATION,
) -> None:
    """Publish timetables and the station's per-minute departure boards, and ingest both topics.

    If ``dates`` is given, replay all their polls without waiting and exit. Otherwise, poll every
    60 seconds until stopped, loading each date's timetable when the date begins or as soon as its
    pages land. Boards use the first scan of each feed, matching the timetable published by this or
    an earlier run. Reruns are idempotent: they add no messages or rows.
    """
    spark, is_live = jobs.ledger.spark, dates is None

    def load_plans(poll_dates: Collection[str]) -> DataFrame:
        pages = filter_runs(read_pages(poll_dates), poll_dates)
        if is_live:
            jobs.load_timetable(pages, poll_dates)
        return as_run_plans(first_plan_scans(scans_of(pages, PLAN, jobs.max_pages)))

    if is_live:
        ticks = stream_ticks(spark, [station])
        checkpoint = f"{checkpoint_dir}/live_board"
    else:
        jobs.load_timetable(read_pages(dates), dates)
        polls_table = AppendOnlyTable(
            spark, f"{checkpoint_dir}/replayed_polls", TABLES["board_ticks"]
        )
        _add_missing_polls(polls_table, station, dates)
        ticks = polls_table.stream()
        checkpoint = f"{checkpoint_dir}/replayed_board"

    with ExitStack() as stack:
        board_query = start_departure_board(
            ticks, load_plans, jobs.broker, checkpoint, is_live
        )
        stack.callback(board_query.stop)
        if not is_live:
            board_query.awaitTermination()
        run_ingest(
            lambda topic: jobs.broker.subscribe(topic, EARLIEST),
            {topic: tables[topic] for topic in (SCHEDULE, BOARD)},
            checkpoint_dir,
            continuous=is_live,
            beside=[board_query],
        )


def _add_missing_polls(
    polls_table: AppendOnlyTable, station: str, dates: Collection[str]
) -> None:
    """Append one poll per minute for each valid date not yet written for the station."""
    dates_by_token = {
        date_token(station, run_ymd): run_ymd
        for run_ymd in filter(is_service_date, dates)
    }
    if pending_tokens := polls_table.undelivered(dates_by_token):
        run_ymd = F.explode(
            F.lit([dates_by_token[token] for token in pending_tokens])
        ).alias("run_ymd")
        minutes = polls_table.spark.range(MINUTES_PER_DAY, numPartitions=1).select(
            "id", run_ymd
        )
        midnight = parse_service_date("run_ymd").cast("timestamp_ntz")
        as_of = midnight + F.lit(POLL_INTERVAL) * F.col("id")
        columns = {
            "tick_id": to_seconds(as_of),
            "stn_nm": F.lit(station),
            "as_of": as_of,
        }
        polls_table.append(minutes.withColumns(columns), *pending_tokens)


def query_source_to_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every landed date and return the stored board history."""
    pages = read_table(spark, data_dir, "response_pages")
    scratch_path = new_scratch_path(spark, "board-chain")
    jobs = jobs_in_folder(spark, scratch_path)
    tables = serving_tables(spark, scratch_path)
    run_board_pipeline(
        lambda dates: pages,
        jobs,
        tables,
        f"{scratch_path}/checkpoints",
        landed_dates(pages),
    )
    return tables[BOARD].read().select(*BOARD.fields)
