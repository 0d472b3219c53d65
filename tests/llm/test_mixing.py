"""Tests for source mixing: target sizes, sampling rates and sampled copy counts."""

from collections import Counter

import pytest

from railtally.llm.mixing import sample_copy_counts, mix_sources
from railtally.llm.queries import query_source_mix
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["small"] * 200 + ["middle"] * 2_800 + [None] * 7_000
    return frame(
        spark, DOCUMENT_SCHEMA, [(n, "two words", s) for n, s in enumerate(sources)]
    )


def test_redistributes_excess_from_capped_source_and_meets_targets(docs):
    sampled_df = sample_copy_counts(docs, {"small": 5, "middle": 2, None: 1})
    targets = dict(
        collect_sorted_rows(sampled_df.select("source", "target").distinct())
    )
    assert targets == pytest.approx(
        {"small": 1200, "middle": 18_800 * 2 / 3, None: 18_800 / 3}
    )
    copies_by_source = dict(
        collect_sorted_rows(sampled_df.groupBy("source").sum("copies"))
    )
    assert {source: 2 * n for source, n in copies_by_source.items()} == pytest.approx(
        targets, rel=0.03
    )
    copy_counts = set(collect_sorted_rows(sampled_df, "source", "copies"))
    assert copy_counts == {
        ("small", 3),
        ("middle", 2),
        ("middle", 3),
        (None, 0),
        (None, 1),
    }


def test_mix_depends_on_seed_but_not_partitioning(docs):
    mixed_rows = collect_sorted_rows(mix_sources(docs, (5, 2, 1)), "doc_id", "copy_no")
    assert mixed_rows == collect_sorted_rows(
        mix_sources(docs.repartition(7), (5, 2, 1)), "doc_id", "copy_no"
    )
    assert mixed_rows != collect_sorted_rows(
        mix_sources(docs, (5, 2, 1), seed=1), "doc_id", "copy_no"
    )
    copy_counts = Counter(
        dict(
            collect_sorted_rows(sample_copy_counts(docs, (5, 2, 1)), "doc_id", "copies")
        )
    )
    assert mixed_rows == [
        (doc_id, n + 1) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    ]


def test_small_sources_with_skewed_document_sizes_meet_targets_within_tolerance(spark):
    rows = [(n, "", f"source {n % 10}", 10 + (n * 37 % 101) ** 2) for n in range(500)]
    skewed_df = frame(spark, f"{DOCUMENT_SCHEMA}, tokens int", rows)

    def collect_sample(**options):
        sampled_df = sample_copy_counts(skewed_df, (5, 2, 1), size="tokens", **options)
        return collect_sorted_rows(sampled_df, "source", "target", "size", "copies")

    def max_relative_error(sampled_rows):
        target_ratios = Counter()
        for source, target, size, copies in sampled_rows:
            target_ratios[source] += size * copies / target
        return max(abs(ratio - 1) for ratio in target_ratios.values())

    first_attempt = collect_sample(attempts=1)
    assert (
        max_relative_error(collect_sample()) < 0.05 < max_relative_error(first_attempt)
    )
    assert collect_sample(tolerance=10.0) == first_attempt


def test_all_sources_in_typical_corpus_meet_targets_within_tolerance(
    spark, medium_tables
):
    source_totals_df = (
        query_source_mix(spark, medium_tables)
        .groupBy("source_size", "target")
        .sum("taken")
    )
    _, targets, sampled_sizes = zip(*collect_sorted_rows(source_totals_df))
    assert sampled_sizes == pytest.approx(targets, rel=0.05)


def test_uses_size_column_and_skips_sources_without_weight_or_size(spark):
    rows = [
        (1, None, "a", 10),
        (1, None, "a", 10),
        (2, "x", "unlisted", 20),
        (3, "x", "b", None),
    ]
    docs_df = frame(spark, f"{DOCUMENT_SCHEMA}, tokens int", rows)
    sampled_df = sample_copy_counts(docs_df, {"a": 1, "b": 1}, size="tokens")
    assert collect_sorted_rows(sampled_df, "size", "copies") == [
        (0, 0),
        (10, 2),
        (10, 2),
        (20, 0),
    ]


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        sample_copy_counts(docs, (1, -1))


def test_rejects_zero_attempts(docs):
    with pytest.raises(ValueError, match="attempt"):
        sample_copy_counts(docs, (1,), attempts=0)
