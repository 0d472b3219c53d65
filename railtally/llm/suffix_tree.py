"""Word-level substring deduplication using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never materialized. Suffixes are partitioned by the shortest
prefixes that let each group fit in memory (Mansour et al., "ERA", 2011), and tasks build the
subtree for each group. The tree is sparse: it has one leaf for the suffix at each segment's anchor.
A deep internal node represents a right-maximal repeat; extending it to the left for as long as its
leaves match gives the maximal repeats (Khan et al., 2009).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.llm.arrays import (
    Texts,
    Words,
    enumerate_runs,
    sizes_to_offsets,
    run_starts,
)
from railtally.llm.corpus import PassthroughColumns
from railtally.llm.expressions import slices_inside_spans, remove_spans
from railtally.llm.repeats import (
    Segments,
    Windows,
    anchored_runs,
    duplicate_members,
    with_repeated_spans,
)
from railtally.llm.scratch import settle

_MAX_ANCHOR_WORDS = 8
_PAD_WORD_ID = 0


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, max_group: int = 50_000
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that has an earlier occurrence.

    An occurrence is earlier if it starts in a previous document, or at a lower offset in the same
    one. Words are matched exactly against the original input, ignoring the whitespace between them.
    The remaining text keeps its formatting. ``removed_passages`` holds the removed text and
    ``removed_spans`` its UTF-8 byte offsets. Each subtree is limited to roughly ``max_group``
    leaves, so arbitrarily long texts are distributed across many subtrees.

    All rows and other columns are preserved; output columns overwrite columns of the same name.
    Null, empty and short texts are unchanged. Null ids sort last, and ties on id are broken by a
    hash of the text. Duplicate rows count as one document, not as repeats of each other.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    tree = SparseSuffixTree(min_words)
    return passthrough.deliver(
        with_repeated_spans(
            passthrough.rows, tree, partial(partition_by_prefix, tree), max_group
        ),
        "removed_spans",
        removed_passages=slices_inside_spans("text", "removed_spans"),
        text=remove_spans("text", "removed_spans"),
    )


class Subtree:
    """A compact trie over rows of word ids.

    Stored as ``leaves``, the row indices in lexicographic order, and ``forks``, the longest common
    prefix (LCP) length of each leaf and its predecessor (Abouelhoda et al., 2004).
    """

    def __init__(self, paths: np.ndarray):
        sort_keys = (
            np.ascontiguousarray(paths, ">u4").view(f"S{4 * paths.shape[1]}").ravel()
        )
        self.leaves = np.argsort(sort_keys)
        paths = paths[self.leaves]
        matches = (paths[1:] == paths[:-1]) & (paths[1:] != _PAD_WORD_ID)
        self.forks = np.append(
            0, np.logical_and.accumulate(matches, axis=1).sum(axis=1)
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each row's shallowest ancestor that is at least ``depth`` deep."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.forks < depth)
        return node_ids


@dataclass(frozen=True)
class SparseSuffixTree:
    """A :class:`~railtally.llm.repeats.SuffixIndex` for windows of ``depth`` words.

    An anchor is encoded by packing a few hash bits from each of its words, so the leading bits of
    its code represent a prefix of the suffix that starts at the anchor.
    """

    depth: int

    def __post_init__(self):
        if self.depth < 1:
            raise ValueError("a repeat must have at least one word")

    @property
    def anchor_words(self) -> int:
        return min(_MAX_ANCHOR_WORDS, (self.depth + 1) // 2)

    @property
    def word_bits(self) -> int:
        return 64 // self.anchor_words

    def segments(self, texts: Texts) -> Iterator[Segments]:
        words = Words(texts)
        codes = word_hashes = words.hashes() >> (64 - self.word_bits)
        for offset in range(1, self.anchor_words):
            codes = codes[:-1] << self.word_bits | word_hashes[offset:]
        start, end, anchors = anchored_runs(
            codes, words.offsets, self.depth, self.anchor_words
        )
        yield Segments(
            codes[anchors], words.starts[start], words.ends[end - 1], anchors - start
        )

    def windows(self, segments: Texts, leads: np.ndarray) -> Windows:
        words = Words(segments)
        word_ids = words.values().dictionary_encode().indices.to_numpy() + 1
        sizes = np.diff(words.offsets)
        anchors = words.offsets[:-1] + leads
        num_shifts = self.depth - self.anchor_words + 1
        forward = Subtree(
            _build_word_paths(word_ids, anchors, np.arange(self.depth), sizes - leads)
        )
        backward = Subtree(
            _build_word_paths(word_ids, anchors - 1, -np.arange(num_shifts), leads)
        )

        window_counts = sizes - self.depth + 1
        anchor_windows = sizes_to_offsets(window_counts)[:-1] + leads
        repeated = np.zeros(window_counts.sum(), bool)
        for shift in range(num_shifts):
            # Leaves under the same node share a window if the preceding `shift` words also match.
            leaves = np.flatnonzero((shift <= leads) & (leads - shift < window_counts))
            keys = (
                forward.nodes_at(self.depth - shift) << 32 | backward.nodes_at(shift)
            )[leaves]
            order = np.argsort(keys)
            duplicates = duplicate_members(leaves[order], run_starts(keys[order]))
            repeated[anchor_windows[duplicates] - shift] = True

        segment, offset = enumerate_runs(window_counts)
        start = words.offsets[segment] + offset
        return Windows(
            segment, words.starts[start], words.ends[start + self.depth - 1], repeated
        )

    def canonical(self, window: bytes) -> bytes:
        return b" ".join(window.split())


def partition_by_prefix(
    tree: SparseSuffixTree, anchors: DataFrame, capacity: int
) -> DataFrame:
    """Group anchors by the shortest prefix shared by at most ``capacity`` suffixes.

    Falls back to the full anchor if every shorter prefix exceeds the limit.
    """
    prefixes = [
        F.xxhash64(
            F.lit(num_dropped),
            F.shiftrightunsigned("anchor", num_dropped * tree.word_bits),
        )
        for num_dropped in range(tree.anchor_words)
    ]
    candidates = anchors.select(
        "*", F.posexplode(F.array(*prefixes)).alias("spare", "group")
    )
    sizes = (
        candidates.filter(F.col("spare") > 0)
        .groupBy("group")
        .agg(F.sum("count").alias("size"))
    )
    oversized_groups = settle(sizes.filter(F.col("size") > capacity))
    eligible = candidates.join(oversized_groups, "group", "left_anti")
    return eligible.groupBy("anchor", "count").agg(
        F.max_by("group", "spare").alias("group")
    )


def _build_word_paths(
    word_ids: np.ndarray, starts: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row per start with the word ids at ``offsets`` from it, padded past its length."""
    paths = word_ids.take(starts[:, None] + offsets, mode="clip")
    paths[np.abs(offsets) >= lengths[:, None]] = _PAD_WORD_ID
    return paths
