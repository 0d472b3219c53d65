"""Compare document queries with reference results on typical, edge-case, all-null and empty tables."""

import duckdb
import pytest
from tokenizers import Tokenizer

from railtally.llm import queries, queries_sql
from tests.llm import plain
from tests.llm.corpora import read_corpus
from tests.support import collect_sorted_rows, run_concurrently, sort_rows

CORPORA = ["small_tables", "odd_corpus", "blank_corpus", "empty_corpus"]
REFERENCE_IMPLEMENTATIONS = {
    queries.query_quality_rules: plain.quality_measures,
    queries.query_simhash_groups: plain.simhash_groups,
    queries.query_repeated_passages: plain.repeated_passages,
    queries.query_source_mix: plain.mix_targets,
    queries.query_license_scan: plain.license_mentions,
    queries.query_language_model_scores: plain.word_count_scores,
    queries.query_repeated_bytes: plain.repeated_bytes,
}


@pytest.fixture(scope="module", params=CORPORA)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    all_queries = [
        *REFERENCE_IMPLEMENTATIONS,
        queries.query_token_counts,
        queries.query_contamination,
    ]
    return run_concurrently(
        lambda query: collect_sorted_rows(query(spark, folder)), all_queries
    )


def assert_leading_columns_match(rows, expected):
    expected = sort_rows(expected)
    assert len(rows) == len(expected)
    for row, expected_row in zip(rows, expected):
        approx_values = (
            pytest.approx(v, abs=1e-5) if isinstance(v, float) else v
            for v in expected_row
        )
        assert row[: len(expected_row)] == tuple(approx_values)


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_brute_force(results, folder, query):
    docs, _ = read_corpus(folder)
    assert_leading_columns_match(
        results[query].result(), REFERENCE_IMPLEMENTATIONS[query](docs)
    )


def test_contamination_matches_brute_force(results, folder):
    expected = plain.contamination(*read_corpus(folder))
    assert_leading_columns_match(
        results[queries.query_contamination].result(), expected
    )


def test_token_counts_match_reference_tokenizer(results, folder, tokenizer_folder):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / queries.TOKENIZER_FILE))
    expected = []
    for doc_id, text, _ in read_corpus(folder)[0]:
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024))
    assert_leading_columns_match(results[queries.query_token_counts].result(), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.query_repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.query_contamination, queries_sql.CONTAMINATION),
    ],
    ids=["passages", "contamination"],
)
def test_query_matches_reference_sql(spark, small_tables, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_tables}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        result_df = query(spark, small_tables)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())
