"""Byte-level substring deduplication using a suffix array built by depth-limited radix sort.

Suffixes are sorted in most-significant-digit (MSD) passes that stop at the minimum match length.
Suffixes still tied at that depth share a window, so the remaining groups are exactly the duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm.arrays import (
    Texts,
    uint64_windows,
    enumerate_runs,
    rolling_hashes,
    run_starts,
    mix64,
)
from railtally.llm.corpus import PassthroughColumns
from railtally.llm.expressions import slices_outside_spans
from railtally.llm.repeats import (
    Segments,
    Windows,
    anchored_runs,
    duplicate_members,
    with_repeated_spans,
)

DIGIT_BYTES = 8

_WINDOWS_PER_BATCH = 2**16
# Match an incomplete UTF-8 character at the start or end of a piece of text.
_LEADING_PARTIAL_CHAR = r"\A[\x80-\xBF]+"
_TRAILING_PARTIAL_CHAR = (
    r"(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, max_group: int = 10_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    The earlier occurrence may be in a previous document or at a lower offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input.
    ``removed_spans`` lists the maximal UTF-8 byte ranges removed, and ``kept_bytes`` holds the
    remainder. ``text`` is that remainder without any partial characters. A task sorts at most about
    ``max_group`` segments at a time, so arbitrarily long texts are split across tasks.

    All rows and extra columns are preserved; output columns overwrite input columns of the same
    name. Null text stays null and has no bytes. Null ids sort last, and equal ids are ordered by
    text hash. Duplicate rows count as one document and are not deduplicated against each other.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    docs_with_spans = with_repeated_spans(
        passthrough.rows, RadixSuffixArray(min_bytes), _partition_by_anchor, max_group
    )
    kept_pieces = slices_outside_spans("text", "removed_spans")
    valid_text = F.array_join(F.transform(kept_pieces, _trim_partial_chars), "")
    return passthrough.deliver(
        docs_with_spans,
        "removed_spans",
        text=F.when(F.col("text").isNotNull(), valid_text),
        kept_bytes=F.array_join(kept_pieces, "").cast("binary"),
    )


def sort_to_depth(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``suffixes`` that share their first ``depth`` bytes with another suffix.

    The second array marks the start of each group with equal prefixes. Each pass reads one more
    digit and sorts only the groups that it splits. Singleton groups are dropped after each pass.
    """
    all_digits = uint64_windows(data)
    suffixes, is_group_start = suffixes.copy(), np.arange(len(suffixes)) == 0
    for offset in [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]:
        digits = all_digits[offset:][suffixes]
        group_bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        mismatches = np.flatnonzero(run_starts(digits) & ~is_group_start)
        split_groups = np.searchsorted(group_bounds, mismatches) - 1
        split_groups = split_groups[run_starts(split_groups)]
        group_ids, positions = enumerate_runs(
            group_bounds[split_groups + 1] - group_bounds[split_groups]
        )
        members = group_bounds[split_groups][group_ids] + positions
        sorted_members = members[_argsort_within_groups(group_ids, digits[members])]
        suffixes[members] = suffixes[sorted_members]
        is_group_start[members] |= run_starts(digits[sorted_members])
        is_tied = ~(is_group_start & np.append(is_group_start, True)[1:])
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes, is_group_start


@dataclass(frozen=True)
class RadixSuffixArray:
    """A :class:`~railtally.llm.repeats.SuffixIndex` for windows of ``depth`` bytes."""

    depth: int

    def __post_init__(self):
        if self.depth < DIGIT_BYTES:
            raise ValueError(f"a repeat must have at least {DIGIT_BYTES} bytes")

    def segments(self, texts: Texts) -> Iterator[Segments]:
        anchor_size = max(DIGIT_BYTES, self.depth // 3 // DIGIT_BYTES * DIGIT_BYTES)
        for batch_start in range(0, len(texts.data), _WINDOWS_PER_BATCH):
            data = texts.data[
                batch_start : batch_start + _WINDOWS_PER_BATCH + self.depth - 1
            ]
            digits = uint64_windows(data)[: 1 - DIGIT_BYTES]
            ngram_hashes = rolling_hashes(mix64(digits), anchor_size, DIGIT_BYTES)
            offsets = np.clip(texts.offsets - batch_start, 0, len(data))
            starts, ends, anchor_starts = anchored_runs(
                ngram_hashes, offsets, self.depth, anchor_size
            )
            yield Segments(
                ngram_hashes[anchor_starts],
                batch_start + starts,
                batch_start + ends,
                anchor_starts - starts,
            )

    def windows(self, segments: Texts, leads: np.ndarray) -> Windows:
        segment_ids, positions = enumerate_runs(
            np.diff(segments.offsets) - self.depth + 1
        )
        starts = segments.offsets[segment_ids] + positions
        is_repeated = np.zeros(len(segments.data), bool)
        is_repeated[
            duplicate_members(*sort_to_depth(segments.data, starts, self.depth))
        ] = True
        return Windows(segment_ids, starts, starts + self.depth, is_repeated[starts])

    def canonical(self, window: bytes) -> bytes:
        return window


def _partition_by_anchor(anchors: DataFrame, capacity: int) -> DataFrame:
    return anchors.withColumn("group", F.col("anchor"))


def _argsort_within_groups(group_ids: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Return indices that sort by group, then digit. Two plain sorts are far faster than lexsort."""
    digit_order = np.argsort(digits)
    return digit_order[
        np.sort(group_ids[digit_order] << 32 | np.arange(len(group_ids))) & 0xFFFFFFFF
    ]


def _trim_partial_chars(piece: Column) -> Column:
    latin1_text = F.decode(piece.cast("binary"), _SINGLE_BYTE_CHARSET)
    trimmed = F.regexp_replace(
        latin1_text, f"{_LEADING_PARTIAL_CHAR}|{_TRAILING_PARTIAL_CHAR}", ""
    )
    utf8_text = F.encode(trimmed, _SINGLE_BYTE_CHARSET).cast("string")
    return F.when(F.is_valid_utf8(piece), piece).otherwise(utf8_text)
