"""Dashboard refresh job and the end-to-end pipeline that feeds it."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from railtally.concurrency import run_each
from railtally.jobs.publishing import DailyJobs, jobs_in_folder, landed_dates
from railtally.plans import dashboard
from railtally.plans.boards import live_view
from railtally.schemas import BOARD, DELAY, MAIN_STATION, SCHEDULE
from railtally.sources.brokers import EARLIEST
from railtally.sources.inputs import has_table, read_table, read_tables
from railtally.sources.pages import STANDARD_PAGE_LIMIT
from railtally.sources.tables import serving_table, overwrite_table
from railtally.streaming.ingest import ServingTable, run_ingest
from railtally.workspace import new_scratch_path, scratch_scope

# Maps each report name to its transform and the topic of its source serving table.
REPORTS = {
    "daily_runs": (dashboard.daily_runs, SCHEDULE),
    "daily_delays": (dashboard.daily_delays, DELAY),
    "destination_share": (dashboard.destination_share, SCHEDULE),
    "line_mean_delay": (dashboard.line_mean_delay, DELAY),
    "hourly_runs": (dashboard.hourly_runs, SCHEDULE),
}
HEADLINES = "daily_headlines"


def build_datasets(
    schedule: DataFrame, delays: DataFrame, save: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Build the reports and headline metrics, and return them keyed by dataset name.

    ``save`` writes each dataset and returns a DataFrame that reads the written copy.
    """
    spark = schedule.sparkSession
    tables = {SCHEDULE: schedule, DELAY: delays}

    def build_report(name: str) -> tuple[str, DataFrame]:
        transform, topic = REPORTS[name]
        return name, save(name, transform(tables[topic]))

    with scratch_scope(spark):
        reports = dict(run_each(spark, build_report, list(REPORTS)))
    headlines = dashboard.daily_headlines(
        reports["destination_share"], reports["hourly_runs"], delays
    )
    return reports | {HEADLINES: save(HEADLINES, headlines)}


def refresh_dashboard(
    schedule: DataFrame,
    delays: DataFrame,
    output_dir: str,
    snapshots: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the dashboard datasets under ``output_dir`` and return the daily headline metrics.

    The datasets, the serving tables and the current departure board (``live_board``) are
    registered as temporary views so they can be queried with SQL.
    """
    views = build_datasets(
        schedule, delays, lambda name, df: overwrite_table(df, f"{output_dir}/{name}")
    )
    views |= {
        SCHEDULE.table: schedule,
        DELAY.table: delays,
        "live_board": live_view(schedule),
    }
    if snapshots is not None:
        views[BOARD.table] = snapshots
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views[HEADLINES]


def run_line_ranking_pipeline(
    pages: DataFrame,
    jobs: DailyJobs,
    table: ServingTable,
    checkpoint_dir: str,
    dates: Collection[str] | None = None,
    station: str = MAIN_STATION,
) -> DataFrame:
    """Publish the delays for ``dates``, ingest them into ``table``, and rank lines by mean delay.

    The publish ledger and the checkpoint make reruns incremental. Without a checkpoint, the topic
    is read from the earliest offset, so the first run also ingests the messages it just published.
    """
    jobs.analyse_delays(pages, dates, station)
    run_ingest(
        lambda topic: jobs.broker.subscribe(topic, EARLIEST),
        {DELAY: table},
        checkpoint_dir,
    )
    return dashboard.line_mean_delay(table.read()).drop("total_delay")


def query_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all dashboard datasets and return the daily headline metrics."""
    schedule, delays = read_tables(spark, data_dir, SCHEDULE.table, DELAY.table)
    has_snapshots = has_table(spark, data_dir, BOARD.table)
    snapshots = read_table(spark, data_dir, BOARD.table) if has_snapshots else None
    return refresh_dashboard(
        schedule, delays, new_scratch_path(spark, "dashboard"), snapshots
    )


def query_source_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and ingest every landed date, and return the most delayed lines."""
    pages = read_table(spark, data_dir, "response_pages")
    scratch_dir = new_scratch_path(spark, "chain")
    jobs = jobs_in_folder(spark, scratch_dir, max_pages=STANDARD_PAGE_LIMIT)
    table = serving_table(spark, scratch_dir, DELAY)
    return run_line_ranking_pipeline(
        pages, jobs, table, f"{scratch_dir}/checkpoints", landed_dates(pages)
    )
