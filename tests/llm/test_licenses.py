"""Tests for license notice detection. All input files are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from railtally.llm.license_notices import NOTICES, Notice
from railtally.llm.licenses import scan_licenses
from tests.llm import plain
from tests.llm.corpora import generate_text
from tests.support import get_final_plan, frame, collect_sorted_rows

# A synthetic license. Its first four words are high-frequency terms in the test data below.
LICENCE = Notice(
    "toy", "you may now and grant every otter warm pebbles", ("warm pebbles",)
)


def run_license_scan(spark, texts, **options):
    files_df = frame(spark, "text string", [(text,) for text in texts])
    return {row.text: row for row in scan_licenses(files_df, **options).collect()}


def test_detects_known_notices_and_offsets_regardless_of_formatting(spark):
    filler = generate_text("lead", 50)
    comments = [notice.text.upper().replace(" ", "\n * ") for notice in NOTICES]
    texts = [f"{filler}\n/* {comment} */ {filler}" for comment in comments]
    results = run_license_scan(spark, [*texts, filler, " ".join(texts)])
    for notice, text in zip(NOTICES, texts):
        assert (notice.label, len(plain.terms(filler)), 1.0) in results[text].notices
        assert {match.label for match in results[text].notices} == {notice.label}
    assert (results[filler].labels, results[filler].score) == ([], 0.0)
    assert results[" ".join(texts)].labels == sorted(
        {notice.label for notice in NOTICES}
    )


def test_match_requires_aligned_rare_words_and_key_phrases(spark):
    expected_scores = {
        "grant every otter warm pebbles": 1.0,
        "you may now and grant every sleepy old otter warm pebbles": 1.0,
        "you may now and grant each otter warm pebbles, every": 0.8,
        "you may now and grant every otter warm round pebbles": 0.0,
        "warm pebbles you may now and you may grant every otter": 0.0,
        "grant a b c d every a b c d otter a b c d warm pebbles": 0.0,
    }
    results = run_license_scan(
        spark, [*expected_scores, *["you may now and"] * 50], notices=[LICENCE]
    )
    assert {text: results[text].score for text in expected_scores} == pytest.approx(
        expected_scores
    )


def test_name_mention_adds_label_without_scored_notice(spark):
    [result] = run_license_scan(spark, ["no MIT license here"]).values()
    assert (result.mentions, result.labels, result.notices) == (
        [("mit", 1)],
        ["mit"],
        [],
    )


def test_preserves_null_empty_and_duplicate_files(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        *[(4, "É: ALL Rights reserved")] * 2,
        (None, "none"),
    ]
    scanned_df = scan_licenses(frame(spark, "doc_id long, text string", rows))
    assert collect_sorted_rows(scanned_df, "doc_id", "n_words", "labels") == [
        *[(doc_id, 0, []) for doc_id in (1, 2, 3)],
        *[(4, 4, ["all-rights-reserved"])] * 2,
        (None, 1, []),
    ]


def test_case_folding_avoids_per_character_translate(spark):
    files_df = spark.range(3).select(
        F.format_string("MIT License %d", "id").alias("text")
    )
    assert "translate(" not in get_final_plan(scan_licenses(files_df))


def test_detects_mentions_and_notices_in_single_pass(spark):
    text = "the MIT license or the MIT way: grant every otter warm pebbles"
    files_df = spark.range(1).select(F.format_string(f"{text} %d", "id").alias("text"))
    common_words_df = frame(spark, "text string", [("you may now and",)] * 50)
    scanned_df = scan_licenses(files_df.union(common_words_df), notices=[LICENCE])
    assert len(re.findall(r"THEN lambda \w+#\d+ END", get_final_plan(scanned_df))) == 1
    actual = collect_sorted_rows(scanned_df.filter("score > 0"), "mentions", "notices")
    assert actual == [([("mit", 1)], [("toy", 3, 1.0)])]
