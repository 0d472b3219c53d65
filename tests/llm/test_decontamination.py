"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import pytest

from railtally.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    make_edge_case_items,
)
from tests.support import frame, collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


@pytest.fixture(scope="module")
def tables(spark):
    padded_texts = ["red fox" + " pad" * n_words for n_words in (38, 39)]
    texts = ["Say: RED, fox! 서울", *padded_texts, "red", "fox", None]
    docs_df = frame(spark, "doc_id long, text string", enumerate(texts)).coalesce(1)
    return docs_df, frame(spark, ITEM_SCHEMA, [(1, "Red fox")])


def test_drops_documents_with_at_least_five_percent_overlap(tables):
    assert collect_sorted_rows(drop_contaminated(*tables), "doc_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_removes_spans_without_matching_across_documents(tables):
    texts = [
        text
        for _, text in collect_sorted_rows(cut_contamination(*tables), "doc_id", "text")
    ]
    assert texts == ["Say: ! 서울", " pad" * 38, " pad" * 39, "red", "fox", None]


def test_hash_collision_is_not_a_match(spark):
    rows = [(n, f"beginning{n}theending") for n in (1, 2, 3)]
    docs_df = frame(spark, "doc_id long, text string", rows)
    result_df = find_contamination(docs_df, frame(spark, ITEM_SCHEMA, rows[1:]))
    assert collect_sorted_rows(result_df, "doc_id", "item_ids") == [
        (1, []),
        (2, ["2"]),
        (3, ["3"]),
    ]


def test_result_is_unchanged_when_benchmark_exceeds_broadcast_limit(spark):
    docs_df = frame(spark, DOCUMENT_SCHEMA, make_edge_case_documents() * 2)
    input_dfs = docs_df, frame(spark, ITEM_SCHEMA, make_edge_case_items())
    sharded_df = find_contamination(*input_dfs, max_broadcast_bytes=1_500)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        find_contamination(*input_dfs)
    )
