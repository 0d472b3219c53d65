"""Ordered lists, such as the stops of a run, processed in chunks of bounded size.

A list is the rows of one key, ordered by an integer position. Rows with the same key and position
are duplicates and are removed before the shuffle. The chunks of a long list are distributed across
tasks, and only their boundary items are ever combined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.basics import integer_divide
from railtally.operators.joins import lookup_join
from railtally.operators.latest import has_non_null_key
from railtally.operators.ranking import top_n_per_group
from railtally.workspace import materialize_measuring

PIECE_LENGTH = 1024
MOST_BROADCAST_KEYS = 10_000


@dataclass(frozen=True)
class ChunkedLists:
    """Ordered lists split into chunks, created by :func:`collect_chunked_lists`.

    ``pieces`` has one row per chunk: the keys, ``piece_no`` and the sorted ``items``. It is
    aggregated from ``rows``, each of which has a ``position`` and produces one ``item``.
    """

    pieces: DataFrame
    keys: Sequence[str]
    rows: DataFrame
    position: str
    item: Column

    def first_items(self, limit: int) -> DataFrame:
        """Return one row per key, with the first ``limit`` items of its list in ``items``."""
        heads_df = self.pieces.withColumn("items", F.slice("items", 1, limit))
        # Chunks are never empty, so the first `limit` items are within the first `limit` chunks.
        heads_df = top_n_per_group(heads_df, self.keys, ["piece_no"], limit)
        items = F.slice(F.sort_array(F.flatten(F.collect_list("items"))), 1, limit)
        return heads_df.groupBy(*self.keys).agg(items.alias("items"))

    def neighbours(self, with_first: bool = True) -> DataFrame:
        """Return one row per item: the key, the item (``this``) and its predecessor (``previous``).

        ``previous`` is null for the first item. Positions may have gaps. ``with_first=False`` omits
        first items and is cheaper, since single-chunk lists then need no further shuffle.
        """
        pair_count = F.size("items") - 1
        previous = F.slice("items", 1, pair_count)
        current = F.slice("items", 2, pair_count)
        intra_chunk_pairs = F.inline(
            F.arrays_zip(previous.alias("previous"), current.alias("this"))
        )
        chunk_window = Window.partitionBy(*self.keys).orderBy("piece_no")
        boundaries_df = (
            self._piece_ends() if with_first else self._joinable_piece_ends()
        )
        cross_chunk_df = boundaries_df.select(
            *self.keys, F.lag("last").over(chunk_window).alias("previous"), "this"
        )
        if not with_first:
            cross_chunk_df = cross_chunk_df.filter(F.col("previous").isNotNull())
        return cross_chunk_df.unionByName(
            self.pieces.select(*self.keys, intra_chunk_pairs)
        )

    def distinct_items(self, id_col: str) -> DataFrame:
        """Return the items of all lists, replacing the key with a binary hash in ``id_col``.

        Single-chunk lists are hashed by content, so identical ones are deduplicated.
        """
        chunks_df = lookup_join(
            self.pieces, self.pieces.groupBy(*self.keys).count(), self.keys
        )
        key_json = F.to_json(F.struct(*self.keys))
        hash_input = F.when(F.col("count") == 1, F.to_json("items")).otherwise(key_json)
        hashed_df = chunks_df.select(
            F.unhex(F.sha2(hash_input, 256)).alias(id_col), "items"
        )
        return hashed_df.distinct().select(id_col, F.inline("items"))

    def _piece_ends(self) -> DataFrame:
        """Return each chunk's first item as ``this`` and its last item as ``last``."""
        first = F.col("items")[0]
        last = F.element_at("items", -1)
        return self.pieces.select(
            *self.keys, "piece_no", first.alias("this"), last.alias("last")
        )

    def _joinable_piece_ends(self) -> DataFrame:
        """Return chunk boundaries for at least the lists with items outside chunk 0.

        Only those lists can have multiple chunks. If their keys are few enough to broadcast, the
        boundaries are computed from the source rows to avoid reading the full chunk shuffle twice.
        """
        # Filter on position rather than chunk number so that Parquet can skip whole row groups.
        outside_chunk_zero = ~F.col(self.position).between(
            1 - PIECE_LENGTH, PIECE_LENGTH - 1
        )
        long_list_keys_df, metrics = materialize_measuring(
            self.rows.filter(outside_chunk_zero).select(*self.keys).distinct(),
            keys=F.count("*"),
        )
        if metrics["keys"] > MOST_BROADCAST_KEYS:
            return self._piece_ends()
        return (
            self.rows.join(F.broadcast(long_list_keys_df), list(self.keys), "semi")
            .groupBy(*self.keys, "piece_no")
            .agg(F.min(self.item).alias("this"), F.max(self.item).alias("last"))
        )


def collect_chunked_lists(
    rows: DataFrame, keys: Sequence[str], position: str
) -> ChunkedLists:
    """Collect rows into chunked lists of structs holding the position and other non-key columns."""
    value_cols = [
        name for name in rows.columns if name != position and name not in keys
    ]
    item = F.struct(position, *value_cols)
    items = F.sort_array(F.collect_set(item)).alias("items")
    chunk_keys = [*keys, "piece_no"]
    # Filter null keys now: joining chunks would add the filter to one side only and shuffle twice.
    chunked_df = rows.withColumn("piece_no", chunk_number(position)).filter(
        has_non_null_key(chunk_keys)
    )
    return ChunkedLists(
        chunked_df.groupBy(*chunk_keys).agg(items), keys, chunked_df, position, item
    )


def chunk_number(position: str) -> Column:
    return integer_divide(position, PIECE_LENGTH)
