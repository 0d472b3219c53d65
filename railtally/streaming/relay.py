"""Replay a stored message log to a broker and archive broker messages, with payloads unchanged."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.concurrency import run_each
from railtally.schemas import TABLES, TOPICS, Topic
from railtally.sources.brokers import LATEST, Broker, FolderBroker
from railtally.sources.inputs import read_table
from railtally.sources.tables import Table
from railtally.streaming.live_table import LiveTable
from railtally.streaming.runtime import MicroBatch
from railtally.workspace import new_scratch_path


def relay_messages(messages: DataFrame, broker: Broker) -> None:
    """Publish stored messages to their topics without message keys."""

    def publish_topic(topic: Topic) -> None:
        broker.publish(topic, messages.filter(F.col("topic") == topic.name))

    run_each(messages.sparkSession, publish_topic, TOPICS)


def subscribe_all_topics(broker: Broker) -> DataFrame:
    """Subscribe to all three topics and union them into one stream."""
    return reduce(DataFrame.unionByName, map(broker.subscribe, TOPICS))


class MessageLog(LiveTable):
    """An archive of all raw messages received, kept beyond the broker's retention period."""

    def __init__(self, messages: DataFrame, base_dir: str):
        super().__init__(messages, base_dir)
        self.table = Table(self.spark, f"{base_dir}/table", TABLES["topic_messages"])

    def apply(self, batch: MicroBatch) -> None:
        self.table.append(batch.rows, batch.token)


def query_live_broker_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe from the latest offset, replay the full log and return the messages received."""
    scratch_dir = new_scratch_path(spark, "relay")
    broker = FolderBroker(spark, f"{scratch_dir}/topics", LATEST)
    message_log = MessageLog(subscribe_all_topics(broker), scratch_dir)
    relay_messages(read_table(spark, data_dir, "topic_messages"), broker)
    return message_log.catch_up().select("topic", "value")
