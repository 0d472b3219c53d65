"""Base classes for streaming queries that incrementally maintain a result table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from railtally.sources.tables import KeyedTable, Table
from railtally.streaming.runtime import MicroBatch, start_stream


class LiveTable(ABC):
    """A materialized view of a stream. Its tables and checkpoint share one base directory.

    Live tables use no watermark: the result depends only on which rows have arrived, not on
    arrival order, batch boundaries or restarts.
    """

    table: Table
    # Auxiliary tables that persist state from earlier batches.
    memory: Sequence[Table] = ()

    def __init__(self, changes: DataFrame, base_dir: str):
        self.spark = changes.sparkSession
        self.changes = changes
        self.folder = str(base_dir)

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Apply one micro-batch to the table. Must be idempotent, as batches can be replayed."""

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, trigger_seconds: int | None = None) -> StreamingQuery:
        return start_stream(
            self.changes, self.apply, f"{self.folder}/checkpoint", trigger_seconds
        )

    def catch_up(self) -> DataFrame:
        """Process all data available since the checkpoint, stop, and return the result."""
        self.start().awaitTermination()
        return self.read()

    def consolidate(self) -> None:
        """Compact the small writes of past batches. Safe to call while the stream is running."""
        for table in (self.table, *self.memory):
            table.consolidate()


class LiveAggregate(LiveTable):
    """A streaming aggregation whose changed groups are upserted after each batch.

    Rows are partially aggregated within each task before they are shuffled to the state store,
    which holds one small row per group.
    """

    def __init__(self, agg_df: DataFrame, keys: list[str], base_dir: str):
        super().__init__(agg_df, base_dir)
        self.table = KeyedTable(self.spark, f"{base_dir}/table", agg_df.schema, keys)

    def apply(self, batch: MicroBatch) -> None:
        self.table.upsert(batch.rows)
