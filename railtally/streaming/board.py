"""The live departure board: each poll produces up to five messages on the board topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railtally.functions.json import parse_object
from railtally.functions.times import service_date, to_local, to_utc
from railtally.plans.boards import departure_board
from railtally.plans.snapshots import POLL_INTERVAL
from railtally.plans.timetable import PlanReader, filter_runs
from railtally.schemas import BOARD, MAIN_STATION, build_schema
from railtally.sources.brokers import Broker, FolderBroker
from railtally.sources.inputs import read_table, stream_table
from railtally.sources.messages import encode
from railtally.streaming.runtime import MicroBatch, start_stream
from railtally.workspace import materialize_measuring, new_scratch_path

_POSITION_FIELDS = ("tick_id", "place")


def start_departure_board(
    ticks: DataFrame,
    plan_reader: PlanReader,
    broker: Broker,
    checkpoint: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Start a query that publishes the departure board for every tick, including late ones.

    ``plan_reader`` is called for each micro-batch with the dates of its ticks, so the board rolls
    over at midnight and picks up a timetable as soon as it is loaded.
    """

    def publish_batch(batch: MicroBatch) -> None:
        polls, metrics = materialize_measuring(
            batch.rows, dates=F.collect_set(service_date("as_of"))
        )
        if metrics["dates"]:
            boards = departure_board(polls, plan_reader(metrics["dates"]))
            created_at = F.replace(
                F.col("as_of").cast("string"), F.lit(" "), F.lit("T")
            )
            messages = boards.select(encode(BOARD, created_at, _POSITION_FIELDS))
            broker.publish(BOARD, messages, batch.token)

    return start_stream(
        ticks, publish_batch, checkpoint, POLL_INTERVAL.seconds if continuous else None
    )


def stream_ticks(
    spark: SparkSession,
    stations: Sequence[str] = (MAIN_STATION,),
    every_seconds: int = POLL_INTERVAL.seconds,
) -> DataFrame:
    """Return a stream with one polling tick per station at fixed wall-clock intervals."""
    rate_df = spark.readStream.format("rate").option("numPartitions", 1).load()
    # Triggers fire on interval boundaries. The latest tick they can include is two seconds earlier.
    polls = rate_df.filter((F.unix_seconds("timestamp") + 2) % every_seconds == 0)
    return polls.select(
        "*", F.posexplode(F.lit(list(stations))).alias("nth", "stn_nm")
    ).select(
        (F.col("value") * len(stations) + F.col("nth")).alias("tick_id"),
        "stn_nm",
        to_local(to_utc("timestamp")).alias("as_of"),
    )


def decode_board_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages published by :func:`start_departure_board` into rows."""
    record = parse_object("value", build_schema(*_POSITION_FIELDS, *BOARD.fields))
    return messages.select(record.alias("record")).select("record.*")


def query_departure_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded polls through the live board and return the decoded messages."""
    scratch_dir = new_scratch_path(spark, "live-board")
    broker = FolderBroker(spark, f"{scratch_dir}/topics")
    start_departure_board(
        stream_table(spark, data_dir, "board_ticks"),
        lambda dates: filter_runs(read_table(spark, data_dir, "run_plans"), dates),
        broker,
        f"{scratch_dir}/checkpoint",
    ).awaitTermination()
    return decode_board_messages(broker.read(BOARD))
