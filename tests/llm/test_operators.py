"""Tests for behavior shared by all corpus operators."""

import pytest

from railtally.llm.corpus import read_corpus_table
from railtally.llm.decontamination import cut_contamination
from railtally.llm.licenses import scan_licenses
from railtally.llm.mixing import mix_sources
from railtally.llm.quality import apply_quality_rules
from railtally.llm.queries import TOKENIZER_FILE
from railtally.llm.simhash import drop_near_duplicates
from railtally.llm.suffix_array import remove_repeated_bytes
from railtally.llm.suffix_tree import remove_repeated_passages
from railtally.llm.token_counts import count_tokens
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support import run_concurrently

OVERWRITTEN_COLUMNS = {
    apply_quality_rules: {"n_words", "kept"},
    drop_near_duplicates: set(),
    remove_repeated_passages: {"removed_spans"},
    remove_repeated_bytes: {"removed_spans"},
    mix_sources: {"size", "rate", "copies", "copy_no"},
    scan_licenses: {"n_words", "mentions", "score"},
    count_tokens: {"N_TOKENS"},
    cut_contamination: {"n_words", "n_hit", "contaminated"},
}


@pytest.fixture(scope="module")
def first_rows(spark, odd_corpus, tokenizer_folder):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    extra_args = {
        mix_sources: [(1,)],
        count_tokens: [tokenizer_folder / TOKENIZER_FILE],
        cut_contamination: [read_corpus_table(spark, odd_corpus, "benchmark")],
    }
    return run_concurrently(
        lambda operator: operator(docs_df, *extra_args.get(operator, [])).first(),
        OVERWRITTEN_COLUMNS,
    )


@pytest.mark.parametrize("operator", OVERWRITTEN_COLUMNS)
def test_preserves_input_columns_unless_overwritten_by_output(first_rows, operator):
    row = first_rows[operator].result()
    assert len(row.asDict()) == len(row)
    assert {
        name for name in CONFLICTING_COLUMNS if row.asDict().get(name) != name
    } == OVERWRITTEN_COLUMNS[operator]
