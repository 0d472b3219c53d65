"""Streaming metrics for the message topics and departure boards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtally.functions.basics import integer_divide
from railtally.functions.json import is_object
from railtally.functions.times import from_seconds, to_seconds
from railtally.operators.latest import latest_with_count
from railtally.plans.snapshots import MAX_FEED_GAP, activity_slots, previous_slot_end
from railtally.schemas import BOARD, TRAIN_ORIGIN_KEYS
from railtally.sources.inputs import stream_table
from railtally.sources.messages import decode
from railtally.streaming.live_table import LiveAggregate
from railtally.workspace import new_scratch_path


class TrainStates(LiveAggregate):
    """The latest board status by send time and the snapshot count for each train and station."""

    def __init__(self, messages: DataFrame, base_dir: str):
        snapshots = decode(messages, BOARD).select(
            "dptre_stn_nm", "trn_no", "msg_id", "sent_at", "status", "progress_pct"
        )
        keys = list(TRAIN_ORIGIN_KEYS)
        states = latest_with_count(
            snapshots, keys, "sent_at", "msg_id", count_as="snapshots"
        )
        super().__init__(states, keys, base_dir)


class TopicWindows(LiveAggregate):
    """Message, malformed message and byte counts per topic, in tumbling windows on ``sent_at``."""

    def __init__(
        self,
        messages: DataFrame,
        base_dir: str,
        length: timedelta = timedelta(minutes=10),
    ):
        seconds = int(length.total_seconds())
        window_start = from_seconds(
            integer_divide(to_seconds("sent_at"), seconds) * seconds
        )
        windows = messages.groupBy("topic", window_start.alias("window_start")).agg(
            F.count("*").alias("messages"),
            F.sum((~is_object("value")).cast("long")).alias("unreadable"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("value_bytes"),
        )
        super().__init__(windows, ["topic", "window_start"], base_dir)


class BoardSessions(LiveAggregate):
    """Board activity sessions per station, separated by gaps longer than ``max_gap``.

    A session window would send all messages of the busiest station through one task and, without a
    watermark, rewrite every session in every batch. Instead, the stream aggregates short time slots
    that are sessionized on read. A late message that bridges two sessions updates only one slot.
    """

    def __init__(
        self, messages: DataFrame, base_dir: str, max_gap: timedelta = MAX_FEED_GAP
    ):
        slots = activity_slots(decode(messages, BOARD), "sent_at", max_gap)
        super().__init__(slots, ["dptre_stn_nm", "slot"], base_dir)
        self.pause = max_gap

    def read(self) -> DataFrame:
        is_new_session = F.col("first_at") - previous_slot_end() > F.lit(self.pause)
        station_window = Window.partitionBy("dptre_stn_nm").orderBy("slot")
        return (
            self.table.read()
            .withColumn("after_pause", is_new_session)
            .withColumn("session_no", F.count_if("after_pause").over(station_window))
            .groupBy("dptre_stn_nm", "session_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("rows").alias("messages"),
            )
            .drop("session_no")
        )


def query_stream_train_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return each train's latest board status."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return TrainStates(messages, new_scratch_path(spark, "train-states")).catch_up()


def query_stream_topic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return each topic's volume per ten-minute window."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return TopicWindows(messages, new_scratch_path(spark, "topic-windows")).catch_up()


def query_stream_board_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and return each board's activity sessions."""
    messages = stream_table(spark, data_dir, "topic_messages")
    return BoardSessions(messages, new_scratch_path(spark, "board-sessions")).catch_up()
