"""Access to a deployment's landed pages, topics, serving tables and checkpoints."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.errors import ConfigurationError
from railtally.jobs.publishing import DailyJobs, jobs_in_folder
from railtally.plans.listings import (
    as_run_plans,
    as_run_stops,
    incomplete_dates,
    last_plan_scans,
)
from railtally.plans.timetable import filter_runs
from railtally.schemas import SCHEDULE, TABLES, TOPICS, Topic
from railtally.sources.brokers import Broker
from railtally.sources.database import Database, database_tables
from railtally.sources.inputs import has_table, read_table, stream_table
from railtally.sources.pages import PLAN, STOPS, assemble_scans, scans_of
from railtally.sources.tables import DatePartitionedTable
from railtally.streaming.ingest import ServingTable, serving_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Storage rooted at ``path``, with an optional external broker for topics and database for
    serving tables. Tables in the ``inputs`` directory override warehouse tables of the same name.
    """

    spark: SparkSession
    path: str
    external_broker: Broker | None = None
    database: Database | None = None
    inputs: str | None = None
    max_pages: int | None = None

    def __post_init__(self):
        if self.max_pages is not None:
            log.warning(
                "rows beyond page %d of a request will be left out", self.max_pages
            )

    @cached_property
    def daily_jobs(self) -> DailyJobs:
        return jobs_in_folder(
            self.spark, self.path, self.external_broker, self.max_pages
        )

    @property
    def broker(self) -> Broker:
        return self.daily_jobs.broker

    @property
    def checkpoints(self) -> str:
        return f"{self.path}/checkpoints"

    @property
    def landed_pages(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.path}/response_pages", TABLES["response_pages"]
        )

    @cached_property
    def serving_tables(self) -> dict[Topic, ServingTable]:
        if self.database:
            return database_tables(self.database, f"{self.path}/too_wide")
        return serving_tables(self.spark, self.path)

    def has_input(self, table_name: str) -> bool:
        return self.inputs is not None and has_table(
            self.spark, self.inputs, table_name
        )

    def read(self, table_name: str, dates: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally filtered by service date. Plans and stops come from landed pages."""
        if self.has_input(table_name):
            return filter_runs(read_table(self.spark, self.inputs, table_name), dates)
        if table_name == "response_pages":
            return (
                self.landed_pages.read()
                if dates is None
                else self.landed_pages.read_days(dates)
            )
        if table_name == "run_plans":
            return as_run_plans(last_plan_scans(self._scans(PLAN, dates)))
        if table_name == "run_stops":
            return as_run_stops(self._scans(STOPS, dates))
        for topic in TOPICS:
            if table_name == topic.table:
                table = self.serving_tables[topic]
                return table.read() if dates is None else table.read_dates(dates)
        raise ConfigurationError(
            f"the table {table_name} has to come from a folder of inputs"
        )

    def plans_of(self, dates: Collection[str]) -> DataFrame:
        """Read the run plans for a micro-batch. Plans from landed pages are parsed only once."""
        return self.read("run_plans", dates)

    def schedule_on(self, run_ymd: str) -> DataFrame:
        """Read stored timetable rows covering at least every train running on a calendar date."""
        if self.database or self.has_input(SCHEDULE.table):
            return self.read(SCHEDULE.table)
        return self.serving_tables[SCHEDULE].read_running_on([run_ymd])

    def incomplete_dates(self, dates: Collection[str] | None = None) -> list[str]:
        """Return the dates for which :meth:`read` is known to be missing plans or stops."""
        table_by_endpoint = {PLAN: "run_plans", STOPS: "run_stops"}
        fetched_endpoints = [
            endpoint
            for endpoint, name in table_by_endpoint.items()
            if not self.has_input(name)
        ]
        pages_df = self.read("response_pages", dates).filter(
            F.col("endpoint").isin(fetched_endpoints)
        )
        return incomplete_dates(assemble_scans(pages_df, max_pages=self.max_pages))

    def stream(self, table_name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        if not self.has_input(table_name):
            raise ConfigurationError(
                f"the stream {table_name} has to come from a folder of inputs"
            )
        return stream_table(self.spark, self.inputs, table_name)

    def _scans(self, endpoint: str, dates: Collection[str] | None) -> DataFrame:
        return scans_of(self.read("response_pages", dates), endpoint, self.max_pages)
