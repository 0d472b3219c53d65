import os
from pathlib import Path

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_edge_case_items,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_corpus(
        corpus_dir,
        make_edge_case_documents(),
        make_edge_case_items(),
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(scope="session")
def blank_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("blank-corpus"), [(None,) * 3] * 4, [(None, None)]
    )


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
