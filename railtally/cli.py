"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from railtally.errors import ConfigurationError, FetchError
from railtally.functions.times import is_service_date, service_date_range
from railtally.jobs import dashboard, delivery, landing, maintenance
from railtally.jobs.board_chain import run_board_pipeline
from railtally.jobs.export import export_dashboard
from railtally.jobs.publishing import default_date
from railtally.plans.boards import live_view, create_ticks, train_trace
from railtally.reports import describe_reports, discover_reports
from railtally.schemas import (
    BOARD,
    DELAY,
    DELAY_JOB,
    MAIN_STATION,
    SCHEDULE,
    SCHEDULE_JOB,
)
from railtally.session import build_session
from railtally.sources.brokers import KafkaBroker
from railtally.sources.database import Database
from railtally.sources.service import RailService, http_transport
from railtally.streaming import monitors, relay, runs
from railtally.streaming.board import stream_ticks, start_departure_board
from railtally.streaming.ingest import run_ingest
from railtally.streaming.live_table import LiveTable
from railtally.warehouse import Warehouse

# Read secrets from environment variables to keep them out of process listings.
SERVICE_KEY_ENV_VAR = "RAILTALLY_SERVICE_KEY"
DATABASE_ENV_VARS = {
    "user": "RAILTALLY_JDBC_USER",
    "password": "RAILTALLY_JDBC_PASSWORD",
    "driver": "RAILTALLY_JDBC_CLASS",
}

LIVE_TABLES = {
    "distinct_plans": lambda house, path: runs.DistinctPlans(
        house.broker.subscribe(SCHEDULE), path
    ),
    "line_delays": lambda house, path: runs.LineDelays(
        house.broker.subscribe(DELAY), path
    ),
    "plan_results": lambda house, path: runs.PlanResults(
        house.broker.subscribe(SCHEDULE), house.broker.subscribe(DELAY), path
    ),
    "run_delays": lambda house, path: runs.RunDelays(
        house.stream("run_stops"), house.plans_of, path
    ),
    "train_states": lambda house, path: monitors.TrainStates(
        house.broker.subscribe(BOARD), path
    ),
    "board_sessions": lambda house, path: monitors.BoardSessions(
        house.broker.subscribe(BOARD), path
    ),
    "topic_windows": lambda house, path: monitors.TopicWindows(
        relay.subscribe_all_topics(house.broker), path
    ),
    "message_log": lambda house, path: relay.MessageLog(
        relay.subscribe_all_topics(house.broker), path
    ),
}


def fetch(house: Warehouse, args: Namespace) -> None:
    """Land today's timetable or, with --actuals, yesterday's timetable and train stops."""
    transport = http_transport(args.url, os.environ.get(SERVICE_KEY_ENV_VAR, ""))
    service = RailService(
        transport, args.connections, args.pages_per_second, house.max_pages
    )
    dates = args.dates or [default_date(DELAY_JOB if args.actuals else SCHEDULE_JOB)]
    origin_station = args.station if args.actuals else None
    landing.land_dates(service, house.landed_pages, dates, args.feeds, origin_station)


def load_timetable(house: Warehouse, args: Namespace) -> None:
    """Publish the landed timetable for --dates (default: today), once per date."""
    dates = args.dates or [default_date(SCHEDULE_JOB)]
    house.daily_jobs.load_timetable(house.read("response_pages", dates), dates)


def analyse_delays(house: Warehouse, args: Namespace) -> None:
    """Publish delays for --dates (default: yesterday), once per date and station."""
    dates = args.dates or [default_date(DELAY_JOB)]
    house.daily_jobs.analyse_delays(
        house.read("response_pages", dates), dates, args.station
    )


def reanalyse(house: Warehouse, args: Namespace) -> None:
    """Recompute and replace database delays for --dates (default: yesterday), even if published."""
    dates = args.dates or [default_date(DELAY_JOB)]
    pages = house.read("response_pages", dates)
    table = house.serving_tables[DELAY]
    house.daily_jobs.store_delays(pages, table, dates, args.station, again=True)


def board(house: Warehouse, args: Namespace) -> None:
    """Publish departure boards for the recorded input polls if provided, otherwise every minute."""
    has_recorded_ticks = house.has_input("board_ticks")
    ticks = (
        house.stream("board_ticks")
        if has_recorded_ticks
        else stream_ticks(house.spark, args.stations)
    )
    checkpoint = (
        f"{house.checkpoints}/{'recorded' if has_recorded_ticks else 'live'}_board"
    )
    continuous = args.continuous or not has_recorded_ticks
    query = start_departure_board(
        ticks, house.plans_of, house.broker, checkpoint, continuous
    )
    query.awaitTermination()


def board_chain(house: Warehouse, args: Namespace) -> None:
    """Run the timetable, board and ingest pipeline, either live or for every minute of --dates."""
    read_pages = partial(house.read, "response_pages")
    tables = house.serving_tables
    run_board_pipeline(
        read_pages,
        house.daily_jobs,
        tables,
        house.checkpoints,
        args.dates,
        args.station,
    )


def ingest(house: Warehouse, args: Namespace) -> None:
    """Ingest the three topics into their serving tables."""
    run_ingest(
        house.broker.subscribe, house.serving_tables, house.checkpoints, args.continuous
    )


def follow(house: Warehouse, args: Namespace) -> DataFrame:
    """Update a live table once, or continuously at the --every interval."""
    table = _create_live_table(house, args.live_table)
    table.start(args.every).awaitTermination()
    return table.read()


def consolidate(house: Warehouse, args: Namespace) -> None:
    """Compact the small files of a live table."""
    _create_live_table(house, args.live_table).consolidate()


def replay(house: Warehouse, args: Namespace) -> None:
    """Replay the input message log to the topics."""
    relay.relay_messages(house.read("topic_messages"), house.broker)


def check_messages(house: Warehouse, args: Namespace) -> DataFrame:
    """Split the input message log into accepted and quarantined messages."""
    classified_messages = delivery.sort_out_messages(
        house.read("topic_messages"), args.into
    )
    return delivery.message_faults(classified_messages)


def backfill(house: Warehouse, args: Namespace) -> None:
    """Recompute --dates (default: all planned dates) and overwrite them in the Parquet delay table."""
    plans, stops = (house.read(name, args.dates) for name in ("run_plans", "run_stops"))
    incomplete_dates = (
        [] if args.even_if_incomplete else house.incomplete_dates(args.dates)
    )
    maintenance.backfill_delays(
        house.serving_tables[DELAY], plans, stops, args.dates, incomplete_dates
    )


def compact(house: Warehouse, args: Namespace) -> None:
    """Deduplicate the schedule by run and origin, and compact the other Parquet tables' files."""
    maintenance.compact(
        house.serving_tables[SCHEDULE], f"{house.path}/quarantine/{SCHEDULE.table}"
    )
    for topic in (BOARD, DELAY):
        house.serving_tables[topic].consolidate()


def merge_delays(house: Warehouse, args: Namespace) -> None:
    """Merge the input delay messages into the current delays table."""
    target = maintenance.get_or_create_merge_target(
        house.read(DELAY.table), f"{house.path}/current_delays"
    )
    quarantine_path = f"{house.path}/quarantine/delay_messages"
    maintenance.merge_delay_messages(
        target, house.read("topic_messages"), quarantine_path
    )


def refresh(house: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the dashboard datasets and show the summary metrics, or query them with --sql."""
    schedule, delays, snapshots = (
        house.read(topic.table) for topic in (SCHEDULE, DELAY, BOARD)
    )
    summary = dashboard.refresh_dashboard(
        schedule, delays, f"{house.path}/dashboard", snapshots
    )
    return (
        house.spark.sql(args.sql)
        if args.sql
        else summary.orderBy("run_ymd", ascending=False)
    )


def export(house: Warehouse, args: Namespace) -> None:
    """Export the serving tables and dashboard datasets as plain Parquet under --to."""
    export_dashboard(house.serving_tables, args.to)


def rank_lines(house: Warehouse, args: Namespace) -> DataFrame:
    """Run the line ranking pipeline from landed pages through the delay topic and table."""
    pages = house.read("response_pages", args.dates)
    table = house.serving_tables[DELAY]
    ranking = dashboard.run_line_ranking_pipeline(
        pages, house.daily_jobs, table, house.checkpoints, args.dates, args.station
    )
    return ranking.orderBy("place")


def live(house: Warehouse, args: Namespace) -> DataFrame:
    """Show the status of all stored runs as of --at (default: now)."""
    as_of = args.at or datetime.now(timezone.utc)
    return live_view(house.schedule_on(default_date(SCHEDULE_JOB, as_of)), [as_of])


def trace(house: Warehouse, args: Namespace) -> DataFrame:
    """Show the first train from each station that has not arrived, with its previous day's stops."""
    plans = house.read("run_plans", [default_date(SCHEDULE_JOB, args.at)])
    stops = house.read("run_stops", [default_date(DELAY_JOB, args.at)])
    traces = train_trace(
        create_ticks(house.spark, args.stations, args.at), plans, stops
    )
    return traces.orderBy("tick_id", "stop_no")


def report(house: Warehouse, args: Namespace) -> DataFrame:
    """Run one of the standard reports on the input directory."""
    if house.inputs is None:
        raise ConfigurationError("a report needs a folder of inputs")
    return discover_reports()[args.report](house.spark, house.inputs)


def service_dates(text: str) -> list[str]:
    """Parse a string such as ``20240301,20240305..20240309`` into a list of service dates."""
    dates = []
    for date_range in text.split(","):
        bounds = date_range.split("..")
        if (
            len(bounds) > 2
            or not all(map(is_service_date, bounds))
            or bounds[0] > bounds[-1]
        ):
            raise argparse.ArgumentTypeError(
                f"not a date or a range of dates: {date_range}"
            )
        dates += service_date_range(bounds[0], bounds[-1])
    return dates


ARGUMENTS = {
    "--dates": {
        "type": service_dates,
        "help": "yyyyMMdd, several with commas, or FIRST..LAST",
    },
    "--station": {"default": MAIN_STATION},
    "--stations": {"nargs": "+", "default": [MAIN_STATION]},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "ISO instant, in UTC unless it has an offset",
    },
    "--continuous": {
        "action": "store_true",
        "help": "run until stopped instead of catching up",
    },
    "--every": {"type": int, "metavar": "SECONDS"},
    "--url": {
        "required": True,
        "help": f"of the service; its key is in {SERVICE_KEY_ENV_VAR}",
    },
    "--actuals": {"action": "store_true"},
    "--feeds": {"type": int, "nargs": "+", "default": [1]},
    "--connections": {"type": int, "default": RailService.connections},
    "--pages-per-second": {"type": float, "default": RailService.pages_per_second},
    "--into": {"required": True, "help": "a new folder"},
    "--to": {"required": True, "help": "a folder, which may hold an earlier export"},
    "--even-if-incomplete": {
        "action": "store_true",
        "help": "also replace dates that lack pages",
    },
    "--sql": {},
    "live_table": {"choices": sorted(LIVE_TABLES)},
    "report": {"choices": sorted(discover_reports()), "metavar": "REPORT"},
}

COMMANDS: dict[Callable[[Warehouse, Namespace], DataFrame | None], str] = {
    fetch: "--url --dates --actuals --station --feeds --connections --pages-per-second",
    load_timetable: "--dates",
    analyse_delays: "--dates --station",
    reanalyse: "--dates --station",
    board: "--stations --continuous",
    board_chain: "--dates --station",
    ingest: "--continuous",
    follow: "live_table --every",
    consolidate: "live_table",
    replay: "",
    check_messages: "--into",
    backfill: "--dates --even-if-incomplete",
    compact: "",
    merge_delays: "",
    refresh: "--sql",
    export: "--to",
    rank_lines: "--dates --station",
    live: "--at",
    trace: "--stations --at",
    report: "report",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railtally", description=__doc__)
    parser.add_argument(
        "--warehouse", help="shared folder for everything that the jobs store"
    )
    parser.add_argument(
        "--inputs", help="folder of input tables, named <table>.parquet"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="keep the topics in Kafka")
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        nargs=2,
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka connector; may be repeated",
    )
    parser.add_argument(
        "--jdbc", metavar="URL", help="keep the serving tables in a database"
    )
    parser.add_argument(
        "--max-pages", type=int, help="leave out the later pages of each request"
    )
    parser.add_argument(
        "--output", help="new folder for the whole result; else 20 rows are shown"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler is report:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = describe_reports()
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.warehouse is None and args.run is not report:
        parser.error("this command needs --warehouse")
    if args.jdbc and args.run in (backfill, compact):
        parser.error(
            "this command rewrites Parquet tables; correct a database with reanalyse"
        )
    if not args.jdbc and args.run is reanalyse:
        parser.error("this command needs --jdbc; correct Parquet tables with backfill")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("railtally").setLevel(logging.INFO)
    try:
        result = args.run(_open_warehouse(args), args)
    except ConfigurationError as error:
        parser.error(str(error))
    except FetchError as error:
        parser.exit(1, f"{error}\n")
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)


def _create_live_table(house: Warehouse, name: str) -> LiveTable:
    return LIVE_TABLES[name](house, f"{house.path}/live/{name}")


def _open_warehouse(args: Namespace) -> Warehouse:
    spark = build_session(f"railtally {args.run.__name__}")
    jdbc_properties = {
        key: os.environ[env_var]
        for key, env_var in DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    broker = (
        KafkaBroker(spark, args.kafka, dict(args.kafka_option)) if args.kafka else None
    )
    database = Database(spark, args.jdbc, jdbc_properties) if args.jdbc else None
    return Warehouse(
        spark, args.warehouse, broker, database, args.inputs, args.max_pages
    )
