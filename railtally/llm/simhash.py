"""SimHash near-deduplication with pigeonring filtering.

A fingerprint is split into a ring of ``d + 1`` segments. If two fingerprints are within Hamming
distance ``d``, there is a starting segment from which every chain of consecutive segments differs
by at most its proportional share of ``d`` (Qin and Xiao, "Pigeonring: A Principle for Faster
Thresholded Similarity Search", 2018).

The chain prefix is the shuffle key, so only fingerprints with a viable prefix become candidate
pairs. Tasks then filter on longer chains and compute the full distance only for the remaining pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railtally.llm.arrays import rebatch_by_group
from railtally.llm.corpus import (
    IDENTITY_COLUMNS,
    PassthroughColumns,
    with_identity_columns,
    without_broadcast,
)
from railtally.llm.scratch import group_capacity, settle, materialize_with_metrics
from railtally.operators.graphs import connected_components
from railtally.operators.joins import lookup_join

BITS = 64
SEED = 42

_KEY_SEGMENTS = 3
_ROWS_PER_BATCH = 10_000


class Ring:
    """Fingerprint segment layout and per-chain distance budgets for a maximum Hamming distance."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < BITS // 2:
            raise ValueError(f"the distance must be from 0 to {BITS // 2 - 1} bits")
        self.max_distance = max_distance
        self.segments = max_distance + 1
        self._edges = [
            half * BITS // (2 * self.segments) for half in range(2 * self.segments + 1)
        ]

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask covering ``length`` consecutive segments from ``start``."""
        return sum(self._half(2 * start + half) for half in range(2 * length))

    def probes(self) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, mask)`` pairs used to bucket fingerprints.

        Two fingerprints with a viable chain prefix match under at least one mask. Each mask covers
        a short chain, excluding the half segments that are allowed to differ within its budget.
        """
        length = min(_KEY_SEGMENTS, self.segments)
        for excluded_halves in combinations(range(2 * length), self.budget(length)):
            if all(
                sum(half < 2 * n for half in excluded_halves) <= self.budget(n)
                for n in range(length)
            ):
                for start in range(self.segments):
                    excluded_mask = sum(
                        self._half(2 * start + half) for half in excluded_halves
                    )
                    yield start, self.chain(start, length) - excluded_mask

    def _half(self, index: int) -> int:
        index %= 2 * self.segments
        return 2 ** self._edges[index + 1] - 2 ** self._edges[index]


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``group_size``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, after ASCII lowercasing. A text shorter than a shingle counts as one shingle.
    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest document id in the connected component. Buckets with more than ``max_bucket``
    distinct fingerprints are split across tasks without affecting the result.

    Null and blank texts have fingerprint zero and are matched like any other. Texts are never
    truncated. ``component_id`` is null only if every id in the group is null. Duplicate rows are
    preserved and count towards ``group_size``. Other columns are ignored, and empty input produces
    empty output.
    """
    members = _assign_groups(
        docs.select("doc_id", "text"), shingle_words, max_distance, max_bucket
    )
    component_id = F.col("first.doc_id").alias("component_id")
    return members.select("doc_id", "fingerprint", component_id, "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`simhash_groups`.

    The earliest document is kept. If it has duplicate rows, a hash of the other columns breaks ties.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    members = _assign_groups(passthrough.rows, shingle_words, max_distance, max_bucket)
    earliest_keys = settle(
        members.select("first.*").select(*IDENTITY_COLUMNS).distinct()
    )
    tie_breaker = F.xxhash64(F.struct("doc_id", *passthrough.extras).cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy(tie_breaker)
    )
    earliest_docs = with_identity_columns(passthrough.rows).join(
        without_broadcast(earliest_keys), IDENTITY_COLUMNS, "left_semi"
    )
    return passthrough.deliver(
        earliest_docs.withColumn("repeat_no", row_number).filter(
            F.col("repeat_no") == 1
        )
    )


def connect_fingerprints(
    fingerprints: DataFrame, ring: Ring, max_bucket: int
) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to ``root``, the smallest in its component.

    An oversized bucket is first split into slices that are searched independently. Such a bucket
    consists mostly of near-duplicates, so this already connects nearly all of it. A second pass
    compares only the fingerprints outside its largest component with every slice, since no other
    edge could change the result.
    """
    probes = [
        F.struct(
            F.lit(start).alias("start"),
            F.xxhash64(
                F.lit(probe_id), F.col("fingerprint").bitwiseAND(_to_signed(mask))
            ).alias("key"),
        )
        for probe_id, (start, mask) in enumerate(ring.probes())
    ]
    keyed = fingerprints.select("fingerprint", F.inline(F.array(*probes)))
    bucket_size = F.col("count")
    buckets, metrics = materialize_with_metrics(
        keyed.groupBy("key").count().filter(bucket_size > 1),
        rows=F.sum(bucket_size),
        largest=F.max(bucket_size),
    )
    capacity = group_capacity(
        fingerprints.sparkSession, metrics["rows"] or 0, max_bucket
    )
    slice_id = _slice(F.ceil(bucket_size / capacity))
    roots = _find_component_roots(
        _link_bucket_slices(keyed.join(buckets, "key"), ring, slice_id, slice_id)
    )
    if (metrics["largest"] or 0) <= capacity:
        return roots
    oversized = settle(
        _with_component_root(
            keyed.join(buckets.filter(bucket_size > capacity), "key").drop("count"),
            roots,
        )
    )
    return _find_component_roots(
        _link_oversized_buckets(oversized, ring, capacity).union(roots)
    )


def _link_oversized_buckets(
    oversized: DataFrame, ring: Ring, capacity: int
) -> DataFrame:
    """Compare each slice outside a bucket's largest component with every slice of that bucket.

    The slices outside the largest component are numbered first.
    """
    component_size = F.col("count")
    buckets = (
        oversized.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("root", component_size).alias("largest"),
            F.ceil((F.sum(component_size) - F.max(component_size)) / capacity).alias(
                "outer"
            ),
            F.ceil(F.max(component_size) / capacity).alias("inner"),
        )
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    in_largest = F.col("root") == F.col("largest")
    slice_id = F.when(in_largest, n_outer + _slice(n_inner)).otherwise(_slice(n_outer))
    other_slice_ids = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    members = oversized.join(settle(buckets.filter(n_outer > 0)), "key")
    return _link_bucket_slices(
        members.withColumn("other", F.explode(other_slice_ids)),
        ring,
        slice_id,
        F.col("other"),
    )


def _link_bucket_slices(
    members: DataFrame, ring: Ring, slice_id: Column, other_slice_id: Column
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all matching pairs in two slices."""
    tile = F.xxhash64(
        "key", F.least(slice_id, other_slice_id), F.greatest(slice_id, other_slice_id)
    ).alias("tile")
    tiles = members.select(tile, "start", "fingerprint").repartition("tile")
    return tiles.sortWithinPartitions("tile").mapInArrow(
        partial(_link_fingerprints, ring), "a long, b long"
    )


def _slice(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("key", "fingerprint"), n_slices)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = df.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return each document's fingerprint with its group's ``first`` document and size."""
    ring = Ring(max_distance)

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        utf8 = texts.cast(pa.large_binary())
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in utf8
        ]
        return pa.array(fingerprints, pa.int64())

    fingerprint = compute_fingerprints("text").alias("fingerprint")
    doc_fingerprints = settle(
        with_identity_columns(docs).select("doc_id", *IDENTITY_COLUMNS, fingerprint)
    )
    earliest_doc = F.min(F.struct(*IDENTITY_COLUMNS, "doc_id")).alias("first")
    unique_fingerprints = settle(
        doc_fingerprints.groupBy("fingerprint").agg(
            earliest_doc, F.count("*").alias("copies")
        )
    )
    with_roots = _with_component_root(
        unique_fingerprints, connect_fingerprints(unique_fingerprints, ring, max_bucket)
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("group_size")
    )
    group_labels = lookup_join(
        with_roots.select("fingerprint", "root"), groups, ["root"]
    )
    return doc_fingerprints.join(group_labels, "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.uint32)
    for start in range(0, len(hashes), _ROWS_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _ROWS_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _link_fingerprints(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints within each tile and emit at most one edge for each of them."""
    chain_filters = [
        (
            np.array(
                [ring.chain(start, n) for start in range(ring.segments)], np.uint64
            ),
            ring.budget(n),
        )
        for n in range(2, ring.segments)
    ]
    for batch in rebatch_by_group(batches, "tile", _ROWS_PER_BATCH):
        tiles, starts, fingerprints = (column.to_numpy() for column in batch.columns)
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        left_indices = np.arange(len(tiles))
        n_following = np.searchsorted(tiles, tiles, "right") - left_indices - 1
        for offset in range(1, n_following.max() + 1):
            left_indices = candidates = left_indices[
                n_following[left_indices] >= offset
            ]
            diff_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            ).view(np.uint64)
            for masks, budget in chain_filters:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[starts[candidates]]) <= budget
                )
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
            _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``(a, b)`` pair in place, compressing paths to the smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_signed(bits: int) -> int:
    return bits - 2**BITS if bits >= 2 ** (BITS - 1) else bits
