"""Departure boards and train tracking, estimated from the timetable.

A *tick* is one poll of a station's board at local time ``as_of``. For consistency with the stored
history, the polled board compares times of day without dates, so just after midnight its look-back
wraps around to the end of the same day. :func:`live_view` uses full timestamps.
"""

from collections.abc import Sequence
from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.functions.basics import fill_null
from railtally.functions.status import countdown_seconds, progress_percent, status_text
from railtally.functions.text import format_template
from railtally.functions.times import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    extract_hhmm,
    format_hhmm,
    floor_to_hhmm,
    local_now,
    to_micros,
    micros_of_day,
    minute_of_day_lenient,
    parse_service_date,
    service_date,
    to_local,
    to_utc,
    utc_literal,
)
from railtally.operators.joins import lookup_join
from railtally.operators.projection import with_computed
from railtally.operators.ranking import top_n_per_group, with_smallest_preceding
from railtally.operators.sequences import collect_chunked_lists
from railtally.plans.timetable import (
    get_latest_records,
    planned_clocks,
    filter_runs,
    with_trip_times,
)
from railtally.schemas import BOARD_FIELDS, RUN_KEYS
from railtally.sources.inputs import read_table, read_tables
from railtally.workspace import materialize, materialize_measuring

BOARD_TRAINS = 5
LOOK_BACK = timedelta(minutes=15)
TRACED_STOPS = 5

# Sentinels for unknown times. Compared as strings, they make a train always shown, never tracked.
UNKNOWN_DEPARTURE = "99:99"
UNKNOWN_ARRIVAL = "00:00"

# Display defaults for missing values in the board and the trace.
UNKNOWN_NAME = "?"
UNKNOWN_TRAIN = "00000"
UNKNOWN_TERMINUS = "모름"
UNKNOWN_STOP = "미확인역"
STATUS_NOT_DEPARTED = "출발 전"
STATUS_RUNNING = "운행중"
ROUTE_TEMPLATE = "{origin}➡️{terminus}"

# As-of times for the standard reports: just after midnight and two busy times of day.
REPORT_TIMES_OF_DAY = (time(0, 30), time(8, 0), time(11, 59, 30))
REPORT_TIMESTAMPS = (
    datetime(2024, 1, 24, 15, 30, 30, tzinfo=timezone.utc),
    datetime(2024, 1, 24, 23, 0, 0, tzinfo=timezone.utc),
    datetime(2024, 1, 25, 9, 15, 45, tzinfo=timezone.utc),
)

_STATION_DAY_KEYS = ("dptre_stn_nm", "run_ymd")
_NO_DATE = ""


def create_ticks(
    spark: SparkSession, stations: Sequence[str], timestamp: datetime | None = None
) -> DataFrame:
    """Create one tick per station at ``timestamp``, which defaults to now."""
    as_of = F.lit(local_now(timestamp).isoformat()).cast("timestamp_ntz").alias("as_of")
    indexed_stations = F.posexplode(F.lit(list(stations))).alias("tick_id", "stn_nm")
    return spark.range(1, numPartitions=1).select(indexed_stations, as_of)


def run_status(plans: DataFrame, times_of_day: Sequence[time]) -> DataFrame:
    """Estimate the status and progress of every plan at each of a few times of day."""
    time_strings = F.lit([time_of_day.isoformat() for time_of_day in times_of_day])
    micros_since_midnight = [
        (datetime.combine(datetime.min, time_of_day) - datetime.min)
        // timedelta(microseconds=1)
        for time_of_day in times_of_day
    ]
    runs_df = _with_planned_minutes(plans.select("src_seq", *planned_clocks()))
    exploded_df = runs_df.select(
        "*", F.posexplode(time_strings).alias("_nth", "now_clock")
    )
    status_df = _with_clock_status(
        exploded_df, F.lit(micros_since_midnight)[F.col("_nth")]
    )
    return status_df.select("src_seq", "now_clock", "status", "progress_pct")


def departure_board(
    ticks: DataFrame,
    plans: DataFrame,
    trains: int = BOARD_TRAINS,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Return the first ``trains`` plans per tick that depart no earlier than ``look_back`` ago.

    Plans are ranked in source order, which may differ from departure order.
    """
    display_cols = [
        fill_null(name, UNKNOWN_NAME)
        for name in ("trn_no", "dptre_stn_nm", "arvl_stn_nm")
    ]
    board_df = _first_plans_per_tick(
        ticks,
        plans,
        cutoff=format_hhmm(F.col("as_of") - F.lit(look_back)),
        plan_clock=extract_hhmm("trn_plan_dptre_dt", UNKNOWN_DEPARTURE),
        details=[*display_cols, *planned_clocks()],
        limit=trains,
    )
    status_df = _with_clock_status(
        _with_planned_minutes(board_df), micros_of_day("as_of")
    )
    return status_df.select("tick_id", "as_of", "place", *BOARD_FIELDS)


def tracked_trains(ticks: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the first train in source order from each tick's station that has not yet arrived."""
    terminus = fill_null("arvl_stn_nm", UNKNOWN_TERMINUS)
    return _first_plans_per_tick(
        ticks,
        plans,
        cutoff=format_hhmm("as_of"),
        plan_clock=extract_hhmm("trn_plan_arvl_dt", UNKNOWN_ARRIVAL),
        details=[
            F.col("trn_no"),
            format_template(
                ROUTE_TEMPLATE, origin="dptre_stn_nm", terminus=terminus
            ).alias("route"),
        ],
        limit=1,
    ).drop("place")


def train_trace(
    ticks: DataFrame, plans: DataFrame, stops: DataFrame, limit: int = TRACED_STOPS
) -> DataFrame:
    """Return the first ``limit`` stops that each tick's tracked train made on the previous day.

    That is the latest day with recorded stops. A tracked train with no matching stops still gets
    one row, with ``stop_no`` 0.
    """
    tracked_df = tracked_trains(ticks, plans).withColumn(
        "run_ymd", service_date("as_of", -1)
    )
    tracked_df, metrics = materialize_measuring(
        tracked_df.drop("as_of"), dates=F.collect_set("run_ymd")
    )
    stops = filter_runs(stops, metrics["dates"])
    # Few runs are tracked, so filter out the rest before collecting their stops.
    tracked_stops_df = lookup_join(
        stops, materialize(tracked_df.select(*RUN_KEYS).distinct()), RUN_KEYS
    ).select(
        *RUN_KEYS,
        "src_seq",
        F.coalesce("stn_nm", F.lit(UNKNOWN_STOP)).alias("stop_nm"),
        F.coalesce("stop_se_nm", F.lit(STATUS_RUNNING)).alias("stop_kind"),
        extract_hhmm("trn_dptre_dt", STATUS_NOT_DEPARTED).alias("real_dep"),
        extract_hhmm("trn_arvl_dt", STATUS_RUNNING).alias("real_arr"),
    )
    trace_df = lookup_join(
        tracked_df,
        collect_chunked_lists(tracked_stops_df, RUN_KEYS, "src_seq").first_items(limit),
        RUN_KEYS,
        "left",
    )
    return (
        trace_df.select("*", F.posexplode_outer("items").alias("_index", "stop"))
        .select(
            "tick_id",
            F.coalesce(F.col("_index") + 1, F.lit(0)).alias("stop_no"),
            fill_null("trn_no", UNKNOWN_TRAIN),
            "route",
            "stop.*",
        )
        .drop("src_seq")
    )


def live_view(
    schedule: DataFrame, timestamps: Sequence[datetime] | None = None
) -> DataFrame:
    """Return status, progress and countdown for the day's runs and earlier runs still in progress.

    ``timestamps`` defaults to the query execution time. A train from any service date may still be
    running, so this scans the planned times of all of ``schedule``. Load it with
    ``ScheduleTable.read_running_on`` to prune irrelevant dates.
    """
    as_of_times = (
        [utc_literal(ts) for ts in timestamps]
        if timestamps
        else [to_utc(F.current_timestamp())]
    )
    # Only dates with visible runs are read in full and shuffled to find their latest records.
    # Unparseable dates all map to one sentinel, which keeps the date list bounded.
    day = F.when(parse_service_date("run_ymd").isNotNull(), F.col("run_ymd")).otherwise(
        _NO_DATE
    )
    days_df = (
        _join_visible_runs(schedule, as_of_times).select(day.alias("day")).distinct()
    )
    if timestamps:
        dates = [row.day for row in days_df.collect()]
        candidates_df = schedule.filter(
            (day if _NO_DATE in dates else F.col("run_ymd")).isin(dates)
        )
    else:
        candidates_df = schedule.withColumn("day", day).join(
            F.broadcast(days_df), "day", "left_semi"
        )
    visible_df = _join_visible_runs(get_latest_records(candidates_df), as_of_times)
    remaining_micros = F.col("to_departure"), F.col("to_arrival")
    return _with_status(visible_df, *remaining_micros).select(
        "asked_at",
        "id",
        "run_ymd",
        "trn_no",
        "dptre_stn_nm",
        "arvl_stn_nm",
        "status",
        "progress_pct",
        countdown_seconds(*remaining_micros).alias("countdown_seconds"),
    )


def _join_visible_runs(runs: DataFrame, as_of_times: Sequence[Column]) -> DataFrame:
    """Pair each run with those of a few as-of times that fall on its date or during its trip."""
    as_of_structs = [
        F.struct(
            ts.alias("asked_at"),
            to_micros(to_local(ts)).alias("now"),
            service_date(to_local(ts)).alias("today"),
        )
        for ts in as_of_times
    ]
    now = F.col("now")
    is_running = (F.col("to_departure") <= 0) & (F.col("to_arrival") > 0)
    return (
        with_trip_times(runs)
        .withColumns(
            {"departs": to_micros("dep_time"), "arrives": to_micros("arr_time")}
        )
        .select("*", F.inline(F.array(*as_of_structs)))
        .withColumns(
            {
                "to_departure": F.col("departs") - now,
                "to_arrival": F.col("arrives") - now,
            }
        )
        .filter((F.col("run_ymd") == F.col("today")) | is_running)
    )


def _first_plans_per_tick(
    ticks: DataFrame,
    plans: DataFrame,
    cutoff: Column,
    plan_clock: Column,
    details: Sequence[Column],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` plans for each tick's station and date with ``plan_clock`` >=
    ``cutoff``, compared as strings. Outputs ``tick_id``, ``as_of``, ``place`` and ``details``.

    Joining ticks directly to plans would be quadratic at a busy station. The result depends only
    on the cutoff, which has 1,440 possible values per day. Each station-day is therefore scanned
    once in reverse time order, over at most ``limit`` plans and one cutoff per minute, and ticks
    are then joined to the result. Plans are read once, and only for the polled dates.
    """
    minute_keys = (*_STATION_DAY_KEYS, "minute")
    polls_df = ticks.select("tick_id", "as_of", F.col("stn_nm").alias("dptre_stn_nm"))
    polls_df = with_computed(polls_df, run_ymd=service_date("as_of"), minute=cutoff)
    cutoffs_df, metrics = materialize_measuring(
        polls_df.select(*minute_keys).distinct(), dates=F.collect_set("run_ymd")
    )
    polled_plans_df = filter_runs(plans, metrics["dates"]).join(
        cutoffs_df, list(_STATION_DAY_KEYS), "left_semi"
    )
    timed_plans_df = with_computed(polled_plans_df, _clock=plan_clock).select(
        *_STATION_DAY_KEYS,
        floor_to_hhmm("_clock").alias("minute"),
        "src_seq",
        F.struct(*details).alias("details"),
    )
    candidates_df = materialize(
        top_n_per_group(timed_plans_df, minute_keys, ["src_seq"], limit)
    )
    timeline_df = candidates_df.select(*minute_keys, "src_seq").unionByName(
        cutoffs_df, allowMissingColumns=True
    )
    reverse_window = Window.partitionBy(*_STATION_DAY_KEYS).orderBy(
        F.desc_nulls_last("minute"), F.asc_nulls_last("src_seq")
    )
    selected_df = (
        with_smallest_preceding(timeline_df, "chosen", "src_seq", reverse_window, limit)
        .filter(F.col("src_seq").isNull())
        .select(*minute_keys, F.posexplode("chosen").alias("_index", "src_seq"))
    )
    details_df = candidates_df.select("src_seq", "details")
    return lookup_join(
        polls_df, selected_df.join(details_df, "src_seq"), minute_keys
    ).select("tick_id", "as_of", (F.col("_index") + 1).alias("place"), "details.*")


def _with_planned_minutes(df: DataFrame) -> DataFrame:
    """Add planned times as minutes since midnight. An arrival before departure rolls over a day."""
    minute_cols = {
        f"_{endpoint}": minute_of_day_lenient(f"plan_{endpoint}")
        for endpoint in ("dep", "arr")
    }
    df = df.withColumns(minute_cols)
    dep_minute = F.col("_dep")
    arr_minute = F.col("_arr")
    return df.withColumn(
        "_arr", dep_minute + F.pmod(arr_minute - dep_minute, F.lit(MINUTES_PER_DAY))
    )


def _with_clock_status(df: DataFrame, now_micros: Column) -> DataFrame:
    remaining_micros = [
        F.col(name).cast("long") * MICROS_PER_MINUTE - now_micros
        for name in ("_dep", "_arr")
    ]
    return _with_status(df, *remaining_micros)


def _with_status(df: DataFrame, to_departure: Column, to_arrival: Column) -> DataFrame:
    df = df.withColumns({"_to_departure": to_departure, "_to_arrival": to_arrival})
    remaining_micros = F.col("_to_departure"), F.col("_to_arrival")
    df = df.withColumn("progress_pct", progress_percent(*remaining_micros))
    return df.withColumn(
        "status", status_text(*remaining_micros, F.col("progress_pct"))
    )


def query_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's board status at the standard report times."""
    return run_status(read_table(spark, data_dir, "run_plans"), REPORT_TIMES_OF_DAY)


def query_departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure board for each recorded poll."""
    return departure_board(
        *read_tables(spark, data_dir, "board_ticks", "run_plans")
    ).drop("as_of")


def query_tracked_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked train for each recorded poll."""
    return tracked_trains(*read_tables(spark, data_dir, "board_ticks", "run_plans"))


def query_train_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's tracked train with its first stops from the previous day."""
    return train_trace(
        *read_tables(spark, data_dir, "board_ticks", "run_plans", "run_stops")
    )


def query_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's live view of the stored runs at the standard report timestamps."""
    return live_view(read_table(spark, data_dir, "train_schedule"), REPORT_TIMESTAMPS)
