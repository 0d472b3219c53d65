"""End-to-end pipeline tests on a corpus seeded with a test case for each stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from railtally import workspace
from railtally.llm.corpus import read_corpus_table
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_items,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

FOOTER = "Follow us for more"


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 2_000 if n == 0 else 120) for n in range(12)}
    passage = " ".join(clean_texts[1].split()[:55])
    dirty_texts = {
        20: "too short",
        21: clean_texts[2],
        22: f"{clean_texts[0]} indeed",
        23: f"{generate_text(23, 150)} {passage}",
        24: f"{clean_texts[3]} {clean_texts[4]}",
        25: f"{generate_text(25, 100)} {make_edge_case_items()[0][1]}",
    }
    texts = {n: f"{text}\n{FOOTER}" for n, text in clean_texts.items()} | dirty_texts
    documents = [(n, text, "rare" if n == 23 else "usual") for n, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path, documents, make_edge_case_items(), CONFLICTING_COLUMNS
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    texts_by_stage = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, corpus_dir).write.parquet(str(Path(corpus_dir, name)))
        docs_df = spark.read.parquet(str(Path(corpus_dir, name)))
        texts_by_stage.append(dict(collect_sorted_rows(docs_df, "doc_id", "text")))

    dropped_ids = [
        sorted(texts.keys() - stage_texts) for stage_texts in texts_by_stage[:4]
    ]
    assert dropped_ids == [[20], [20, 21, 22], [20, 21, 22, 24], [20, 21, 22, 24, 25]]
    assert texts_by_stage[3] == clean_texts | {23: f"{generate_text(23, 150)} "}
    assert collect_sorted_rows(docs_df.filter("doc_id = 23"), "copy_no") == [
        (1,),
        (2,),
        (3,),
    ]
    assert docs_df.filter(
        "n_chars <> length(text) OR kept <> 'kept' OR size <> 'size'"
    ).isEmpty()
    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/mix"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{corpus_dir}/mix")
    ) == collect_sorted_rows(docs_df)


@pytest.fixture(scope="module")
def shared_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="module")
def odd_mix(spark, odd_corpus, shared_folder):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "shared_folder", lambda _: str(shared_folder))
        return corpus_pipeline.run(spark, odd_corpus)


def test_edge_case_corpus_yields_distinct_non_empty_documents(odd_mix):
    texts = [
        text for (text,) in collect_sorted_rows(odd_mix.filter("copy_no = 1"), "text")
    ]
    assert texts and len(set(texts)) == len(texts) and all(map(plain.words, texts))


def test_intermediate_tables_are_cleaned_up(odd_mix, shared_folder):
    tables = {file.parent.name for file in shared_folder.rglob("*.parquet")}
    assert tables == {Path(odd_mix.inputFiles()[0]).parent.name}


@pytest.mark.parametrize(
    ("corpus", "rows"), [("blank_corpus", [0, 1, 4, 4, 0]), ("empty_corpus", [0] * 5)]
)
def test_every_stage_handles_null_rows_and_empty_tables(spark, request, corpus, rows):
    corpus_dir = request.getfixturevalue(corpus)
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    assert [
        stage(spark, docs_df, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == rows
