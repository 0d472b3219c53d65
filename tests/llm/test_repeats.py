"""Suffix tree and suffix array tests with small alphabets, short windows and oversized groups."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from railtally.llm.suffix_array import remove_repeated_bytes, sort_to_depth
from railtally.llm.suffix_tree import (
    SparseSuffixTree,
    Subtree,
    partition_by_prefix,
    remove_repeated_passages,
)
from tests.llm import plain
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text
from tests.support import frame, collect_sorted_rows, sort_rows


def repetitive_documents():
    """Build documents with a two-word vocabulary or a shared passage too short to be removed."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "é"], [5, 1], k=n)) for n in range(0, 200, 5)]
    texts += [
        f"{generate_text(n % 9, 12)} {generate_text('shared', 11)} {generate_text(n % 7, 12)}"
        for n in range(90)
    ]
    return [
        (n // 2, text, None) for n, text in enumerate(texts)
    ] + make_edge_case_documents()[:30]


@pytest.mark.parametrize(("length", "max_group"), [(20, 5), (3, 40), (1, 1000)])
def test_passage_dedup_matches_brute_force_with_oversized_groups(
    spark, as_if_large, length, max_group
):
    docs = repetitive_documents()
    deduped_df = remove_repeated_passages(
        frame(spark, DOCUMENT_SCHEMA, docs), length, max_group
    )
    actual = []
    for doc_id, text, passages in deduped_df.select(
        "doc_id", "text", "removed_passages"
    ).collect():
        kept_words = plain.words(text)
        n_removed = len(plain.words(" ".join(passages)))
        actual.append(
            (
                doc_id,
                len(kept_words) + n_removed,
                n_removed,
                plain.digest(" ".join(kept_words)),
            )
        )
    assert sort_rows(actual) == sort_rows(plain.repeated_passages(docs, length))


@pytest.mark.parametrize(("length", "max_group"), [(100, 5), (29, 40), (8, 1000)])
def test_byte_dedup_matches_brute_force_with_oversized_groups(
    spark, as_if_large, length, max_group
):
    docs = repetitive_documents()
    deduped_df = remove_repeated_bytes(
        frame(spark, DOCUMENT_SCHEMA, docs), length, max_group
    )
    actual = []
    for doc_id, kept_bytes, spans in deduped_df.select(
        "doc_id", "kept_bytes", "removed_spans"
    ).collect():
        n_removed = sum(end - start for start, end in spans)
        actual.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                plain.digest(bytes(kept_bytes)),
            )
        )
    assert sort_rows(actual) == sort_rows(plain.repeated_bytes(docs, length))


def test_long_run_of_one_word_is_removed_as_single_span(spark):
    docs_df = frame(spark, DOCUMENT_SCHEMA, [(1, "ab " * 200_000, None)])
    assert collect_sorted_rows(remove_repeated_bytes(docs_df), "removed_spans") == [
        ([(3, 600_000)],)
    ]
    assert collect_sorted_rows(remove_repeated_passages(docs_df), "removed_spans") == [
        ([(3, 599_999)],)
    ]


def test_passage_dedup_preserves_surrounding_whitespace(spark):
    docs = [(1, "a b c", None), (2, "x\n\na  b\tc\ny ", None), (3, None, None)]
    deduped_df = remove_repeated_passages(
        frame(spark, DOCUMENT_SCHEMA, docs), min_words=3
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "removed_passages", "removed_spans"
    ) == [
        (1, "a b c", [], []),
        (2, "x\n\n\ny ", ["a  b\tc"], [(3, 9)]),
        (3, None, [], []),
    ]


def test_partial_utf8_character_is_kept_in_bytes_but_dropped_from_text(spark):
    docs = [(1, "12345678é", None), (2, "<12345678è>", None), (3, None, None)]
    deduped_df = remove_repeated_bytes(frame(spark, DOCUMENT_SCHEMA, docs), min_bytes=8)
    assert collect_sorted_rows(deduped_df, "text", "kept_bytes")[1:] == [
        ("<>", b"<\xa8>"),
        (None, b""),
    ]


def test_preserves_replacement_characters_next_to_partial_utf8_character(spark):
    # Synthetic texts with replacement characters, as left by an earlier lossy decode.
    texts = ["12345678é", "12345678è�>", "😀abcdefgh", "<�\U0001d400abcdefgh"]
    docs_df = frame(spark, "doc_id long, text string", enumerate(texts))
    deduped_texts = dict(
        collect_sorted_rows(
            remove_repeated_bytes(docs_df, min_bytes=8), "doc_id", "text"
        )
    )
    assert (deduped_texts[1], deduped_texts[3]) == ("�>", "<�")


def test_prefixes_are_extended_only_for_oversized_groups(spark):
    rare, common, hot = 1 << 56, 2 << 56, 3 << 56
    anchors = [(rare + (n << 48), 2) for n in range(5)]
    anchors += [(common + (n % 4 << 48) + n, 2) for n in range(20)] + [
        (hot, 99),
        (hot + 1, 2),
    ]
    anchors_df = frame(spark, "anchor long, count long", anchors)
    groups = partition_by_prefix(SparseSuffixTree(20), anchors_df, capacity=10).groupBy(
        "group"
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            groups.agg(F.sum("count").alias("size")), "size"
        )
    ]
    assert sizes == [2, 10, 10, 10, 10, 10, 99]


def test_internal_nodes_group_leaves_by_common_prefix():
    tree = Subtree(
        np.array([[1, 2, 3], [256, 0, 0], [1, 2, 4], [1, 5, 0], [1, 2, 3], [256, 0, 0]])
    )
    assert tree.forks.tolist() == [0, 3, 2, 1, 0, 1]
    assert tree.nodes_at(1).tolist() == [1, 2, 1, 1, 1, 2]
    assert tree.nodes_at(3)[[0, 4, 2, 3]].tolist() == [1, 1, 2, 3]


@settings(database=None, deadline=None)
@given(
    strategies.lists(strategies.sampled_from([b"\0" * 7, b"\xff", b"ab"]), max_size=60)
)
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(chunks):
    data, depth = b"".join(chunks), 19
    counts = Counter(plain.windows(data, depth))
    suffixes, is_group_start = sort_to_depth(
        np.frombuffer(data, "uint8"), np.arange(counts.total()), depth
    )
    windows = [data[offset : offset + depth] for offset in suffixes]
    assert windows == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert is_group_start.tolist() == [
        prev != curr for prev, curr in zip([None, *windows], windows)
    ]
