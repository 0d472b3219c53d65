"""Next departures from a station after a poll or after another train's arrival.

Both reports number each station's departures in time order and count how many precede a given
timestamp. The following departures are then looked up by sequence number, which avoids a range
join against all of the station's departures.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.functions.basics import is_non_empty, integer_divide
from railtally.functions.times import parse_timestamp
from railtally.operators.joins import lookup_join
from railtally.operators.ordered import slice_ordered_groups
from railtally.operators.projection import with_computed
from railtally.plans.boards import BOARD_TRAINS
from railtally.plans.timetable import latest_plans, with_planned_times
from railtally.sources.inputs import read_table, read_tables
from railtally.workspace import materialize

MIN_TRANSFER_TIME = timedelta(minutes=5)
MAX_TRANSFER_TIME = timedelta(minutes=30)

# Event types on a station's timeline, in tie-break order for equal timestamps.
_FROM, _DEPARTURE, _UNTIL = 0, 1, 2


def next_departures(
    ticks: DataFrame, plans: DataFrame, trains: int = BOARD_TRAINS
) -> DataFrame:
    """Return the next ``trains`` departures per tick in time order, across all service dates."""
    departures_df = with_computed(
        latest_plans(plans), moment=parse_timestamp("trn_plan_dptre_dt")
    ).select(
        F.col("dptre_stn_nm").alias("station"),
        "moment",
        F.lit(_DEPARTURE).alias("kind"),
        F.col("src_seq").alias("entry_id"),
        F.struct("run_ymd", "trn_no", "arvl_stn_nm").alias("run"),
    )
    polls_df = ticks.select(
        F.col("stn_nm").alias("station"),
        F.col("as_of").alias("moment"),
        F.lit(_FROM).alias("kind"),
        F.col("tick_id").alias("entry_id"),
    )
    timeline_df = _with_cumulative_departures(
        departures_df.unionByName(polls_df, allowMissingColumns=True)
    )
    lookup_keys_df = (
        timeline_df.filter(F.col("kind") == _FROM)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(trains))).alias("place"))
        .withColumn("departed", F.col("departed") + F.col("place"))
        .drop("run")
    )
    wait_time = F.col("dep_time") - F.col("moment")
    return lookup_join(
        lookup_keys_df,
        _numbered_departures(timeline_df, "run"),
        ["station", "departed"],
    ).select(
        F.col("entry_id").alias("tick_id"),
        "place",
        "run.*",
        "dep_time",
        integer_divide(wait_time, F.lit(timedelta(minutes=1))).alias("minutes_left"),
    )


def transfer_options(
    plans: DataFrame,
    min_wait: timedelta = MIN_TRANSFER_TIME,
    max_wait: timedelta = MAX_TRANSFER_TIME,
) -> DataFrame:
    """For each planned arrival, count the other trains starting from that station between
    ``min_wait`` and ``max_wait`` later, and identify the earliest.
    """
    arrival_time = F.when(is_non_empty("arvl_stn_nm"), F.col("arr_time"))
    events = [
        F.struct(
            F.col(station_col).alias("station"),
            event_time.alias("moment"),
            F.lit(event_type).alias("kind"),
        )
        for station_col, event_time, event_type in (
            ("dptre_stn_nm", F.col("dep_time"), _DEPARTURE),
            ("arvl_stn_nm", arrival_time + F.lit(min_wait), _FROM),
            ("arvl_stn_nm", arrival_time + F.lit(max_wait), _UNTIL),
        )
    ]
    timeline_df = _with_cumulative_departures(
        with_planned_times(latest_plans(plans)).select(
            F.inline(F.array(*events)), F.col("src_seq").alias("entry_id"), "trn_no"
        )
    )
    arrivals_df = (
        timeline_df.filter(F.col("kind") != _DEPARTURE)
        .groupBy("entry_id", "station", "trn_no")
        .agg((F.min("departed") + 1).alias("first"), F.max("departed").alias("last"))
    )
    # Exclude transfers to the same train. It starts at a station at most once per service date.
    own_departures_df = (
        _numbered_departures(timeline_df, "trn_no")
        .groupBy("trn_no", "station")
        .agg(F.collect_list("departed").alias("own"))
    )
    first_seq = F.col("first")
    last_seq = F.col("last")
    own_seqs = F.filter(
        F.coalesce("own", F.array()), lambda seq: seq.between(first_seq, last_seq)
    )
    connection_count = last_seq - first_seq + 1 - F.size("own")
    first_connection_seq = F.array_min(
        F.array_except(F.sequence(first_seq, first_seq + F.size("own")), "own")
    )
    options_df = (
        lookup_join(arrivals_df, own_departures_df, ["trn_no", "station"], "left")
        .withColumn("own", own_seqs)
        .withColumns(
            {"connections": connection_count, "departed": first_connection_seq}
        )
        .select("entry_id", "station", "connections", "departed")
    )
    departures_df = _numbered_departures(timeline_df, "trn_no")
    has_connection = F.col("connections") > 0
    return lookup_join(
        options_df, departures_df, ["station", "departed"], "left"
    ).select(
        F.col("entry_id").alias("src_seq"),
        F.col("station").alias("arvl_stn_nm"),
        "connections",
        F.when(has_connection, F.col("trn_no")).alias("first_trn_no"),
        F.when(has_connection, F.col("dep_time")).alias("first_dep_time"),
    )


def _with_cumulative_departures(events: DataFrame) -> DataFrame:
    """Add ``departed``, the running count of departures from each event's station."""
    timed_events_df = events.filter(F.col("moment").isNotNull())
    timeline = slice_ordered_groups(
        timed_events_df, ["station"], "moment", "kind", "entry_id"
    )
    departure_flag = (F.col("kind") == _DEPARTURE).cast("int")
    return materialize(timeline.with_running_sum("departed", departure_flag).rows)


def _numbered_departures(timeline: DataFrame, detail_col: str) -> DataFrame:
    departures_df = timeline.filter(F.col("kind") == _DEPARTURE)
    return departures_df.select(
        "station", "departed", F.col("moment").alias("dep_time"), detail_col
    )


def query_next_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next five departures in time order for each recorded poll."""
    return next_departures(*read_tables(spark, data_dir, "board_ticks", "run_plans"))


def query_transfer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfer options for each planned arrival."""
    return transfer_options(read_table(spark, data_dir, "run_plans"))
