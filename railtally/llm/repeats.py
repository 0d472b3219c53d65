"""Co-locate candidate duplicate suffixes in one task so that a suffix index can compare them.

Shuffling every suffix with its window would move the corpus size times the window length. Instead,
each window is keyed by an *anchor*: its minimizer, the short token n-gram with the lowest hash
(Roberts et al., 2004). Equal windows have equal anchors, and adjacent windows usually share one,
so they are shuffled together as one *segment* of text. A segment whose anchor occurs only once
contains no duplicate window, so its text is not shuffled at all. This pruning is lossless.

An anchor whose segment count exceeds the group capacity is salted across several groups. Each
group keeps the first occurrence of every window, and a final pass deduplicates those across groups.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.basics import integer_divide
from railtally.llm.arrays import (
    Texts,
    split_batches,
    rebatch_by_group,
    run_starts,
    mix64,
)
from railtally.llm.corpus import (
    IDENTITY_COLUMNS,
    with_identity_columns,
    without_broadcast,
)
from railtally.llm.expressions import let, merge_spans
from railtally.llm.scratch import (
    group_capacity,
    settle,
    materialize_with_metrics,
    temporary_table,
)

_IDENTITY_SCHEMA = "doc_order long, text_hash long"
_POSITION_KEY = [*IDENTITY_COLUMNS, "start"]
_MAX_BATCH_BYTES = 2**18
_SEGMENTS_PER_BATCH = 2_500
# Segments and removed spans are aggregated per chunk of this size, regardless of text length.
_CHUNK_BYTES = 2**17

# Takes a DataFrame of each ``anchor`` with its segment ``count``, and the group capacity. Adds the
# ``group`` in which the anchor will be indexed.
Partitioner = Callable[[DataFrame, int], DataFrame]


class Segments(NamedTuple):
    """Per-segment arrays: anchor, byte range and number of tokens before the anchor."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    leads: np.ndarray


class Windows(NamedTuple):
    """Ordered per-window arrays: segment, byte range and whether it repeats an earlier window."""

    segments: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    repeated: np.ndarray


class SuffixIndex(Protocol):
    """Interface for finding duplicate windows. Byte offsets refer to the input texts' ``data``."""

    def segments(self, texts: Texts) -> Iterator[Segments]:
        """Split texts into segments so that each window belongs to exactly one."""

    def windows(self, segments: Texts, leads: np.ndarray) -> Windows:
        """Flag the duplicate windows in ``segments``, which must be in corpus order."""

    def canonical(self, window: bytes) -> bytes:
        """Normalize a window so that equal windows have identical bytes."""


def with_repeated_spans(
    docs: DataFrame, index: SuffixIndex, partitioner: Partitioner, max_group: int
) -> DataFrame:
    """Add ``removed_spans``: the byte ranges of windows that also occur earlier in the corpus."""
    docs = with_identity_columns(docs)
    texts = docs.select(*IDENTITY_COLUMNS, "text")
    candidates = _route_segments(texts, index, partitioner, max_group)
    routed = texts.dropDuplicates(IDENTITY_COLUMNS).join(
        without_broadcast(candidates), IDENTITY_COLUMNS
    )
    segment_columns = F.inline(let(F.col("text").cast("binary"), _with_content))
    # Materialize here so that the texts and the segments are never shuffled at the same time.
    with temporary_table(routed.select(*IDENTITY_COLUMNS, segment_columns)) as segments:
        partitioned = segments.repartition("route").sortWithinPartitions("route")
        schema = f"{_IDENTITY_SCHEMA}, start int, end int, window binary"
        spans = settle(
            partitioned.mapInArrow(partial(_find_repeated_windows, index), schema)
        )
    occurrence = F.rank().over(Window.partitionBy("window").orderBy(*_POSITION_KEY))
    ranked_windows = spans.filter(F.col("window").isNotNull()).withColumn(
        "occurrence", occurrence
    )
    merged_spans = merge_spans(F.collect_list("start"), F.collect_list("end")).alias(
        "removed_spans"
    )
    removals = settle(
        spans.filter(F.col("window").isNull())
        .unionByName(ranked_windows.filter(F.col("occurrence") > 1).drop("occurrence"))
        .groupBy(*IDENTITY_COLUMNS, _chunk_index())
        .agg(merged_spans)
        .select(*IDENTITY_COLUMNS, F.inline("removed_spans"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(merged_spans)
    )
    docs_with_spans = docs.join(without_broadcast(removals), IDENTITY_COLUMNS, "left")
    return docs_with_spans.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )


def anchored_runs(
    ngram_hashes: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor position of each run of windows that share an anchor.

    ``ngram_hashes`` holds the hash of the ``anchor_size`` tokens starting at each position, and
    ``offsets`` holds the start position of each text.
    """
    # Pack the position into the low bits so the minimum carries it and ties go to the leftmost.
    minimizers = mix64(ngram_hashes) >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    n_candidates = window_size - anchor_size + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    is_run_start = run_starts(minimizers)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts = np.flatnonzero(is_run_start)
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    ends = np.minimum(
        np.append(starts, len(is_run_start))[1:] - 1 + window_size, text_ends
    )
    fits_window = ends - starts >= window_size
    return (
        starts[fits_window],
        ends[fits_window],
        (minimizers[starts[fits_window]] & 0xFFFFFFFF).astype(np.int64),
    )


def duplicate_members(members: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return all ``members`` except the minimum of each group delimited by ``is_group_start``."""
    group_mins = np.minimum.reduceat(members, np.flatnonzero(is_group_start))
    return members[members != group_mins[np.cumsum(is_group_start) - 1]]


def _route_segments(
    texts: DataFrame, index: SuffixIndex, partitioner: Partitioner, max_group: int
) -> DataFrame:
    """Return each document's ``segments`` with a repeated anchor, and their ``route`` shuffle key."""
    schema = f"{_IDENTITY_SCHEMA}, anchor long, start int, length int, lead int"
    with temporary_table(
        texts.mapInArrow(partial(_extract_segments, index), schema)
    ) as segments:
        anchor_counts = segments.groupBy("anchor").count().filter(F.col("count") > 1)
        shared_anchors, metrics = materialize_with_metrics(
            anchor_counts, segments=F.sum("count")
        )
        capacity = group_capacity(
            texts.sparkSession, metrics["segments"] or 0, max_group
        )
        groups = settle(partitioner(shared_anchors, capacity))
        salt = F.pmod(F.xxhash64(*_POSITION_KEY), F.ceil(F.col("count") / capacity))
        route = F.xxhash64("group", salt).alias("route")
        is_salted = (F.col("count") > capacity).alias("salted")
        sorted_segments = F.sort_array(
            F.collect_set(F.struct("start", "length", "lead", route, is_salted))
        )
        by_chunk = segments.join(groups, "anchor").groupBy(
            *IDENTITY_COLUMNS, _chunk_index()
        )
        return settle(by_chunk.agg(sorted_segments.alias("segments")))


def _chunk_index() -> Column:
    return integer_divide("start", _CHUNK_BYTES).alias("stretch")


def _with_content(utf8: Column) -> Column:
    def add_content(segment: Column) -> Column:
        content = utf8.substr(segment["start"] + 1, segment["length"]).alias("content")
        fields = (
            segment[name].alias(name) for name in ("route", "salted", "start", "lead")
        )
        return F.struct(*fields, content)

    return F.transform("segments", add_content)


def _extract_segments(
    index: SuffixIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        texts = Texts.of(batch["text"])
        for anchors, starts, ends, leads in index.segments(texts):
            row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
            yield _batch_with_identity(
                batch,
                row_indices,
                anchor=anchors.view(np.int64),
                start=(starts - texts.offsets[row_indices]).astype(np.int32),
                length=(ends - starts).astype(np.int32),
                lead=leads.astype(np.int32),
            )


def _find_repeated_windows(
    index: SuffixIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of duplicate windows, plus digests of windows that need a cross-group check."""
    for batch in rebatch_by_group(batches, "route", _SEGMENTS_PER_BATCH):
        batch = batch.sort_by([(name, "ascending") for name in _POSITION_KEY])
        contents = Texts.of(batch["content"])
        row_indices, starts, ends, is_repeated = index.windows(
            contents, batch["lead"].to_numpy()
        )

        run_bounds = np.append(
            np.flatnonzero(run_starts(row_indices, is_repeated)), len(row_indices)
        )
        is_repeated_run = is_repeated[run_bounds[:-1]]
        unresolved = np.flatnonzero(
            np.asarray(batch["salted"])[row_indices] & ~is_repeated
        )
        first_windows = np.concatenate([run_bounds[:-1][is_repeated_run], unresolved])
        last_windows = np.concatenate([run_bounds[1:][is_repeated_run] - 1, unresolved])
        data = contents.data.tobytes()
        digests = [
            blake2b(index.canonical(data[start:end]), digest_size=16).digest()
            for start, end in zip(
                starts[unresolved].tolist(), ends[unresolved].tolist()
            )
        ]
        offset_shift = (batch["start"].to_numpy() - contents.offsets[:-1])[
            row_indices[first_windows]
        ]
        yield _batch_with_identity(
            batch,
            row_indices[first_windows],
            start=(starts[first_windows] + offset_shift).astype(np.int32),
            end=(ends[last_windows] + offset_shift).astype(np.int32),
            window=pa.array([None] * int(is_repeated_run.sum()) + digests, pa.binary()),
        )


def _batch_with_identity(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in IDENTITY_COLUMNS} | columns
    )
