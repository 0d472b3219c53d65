"""Tests for boilerplate removal and rejection of documents left too short. All pages are synthetic."""

import pytest

from railtally.llm.quality import apply_quality_rules
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import frame

MENU = "Home About Contact Imprint Privacy Terms Jobs Press Help Login Search Basket"


def run_quality_rules(spark, docs, **thresholds):
    result_df = apply_quality_rules(frame(spark, DOCUMENT_SCHEMA, docs), **thresholds)
    return {row.doc_id: row for row in result_df.collect()}


@pytest.fixture(scope="module")
def judged(spark):
    pages = [
        (n, f"Page {n}  OF 12 \n{generate_text(n, 30)}\n\n{MENU}", "shop")
        for n in range(4)
    ]
    pages += [
        (10, f"{MENU}\n{generate_text(10, 19)}", "shop"),
        (11, f"{MENU}\n{generate_text(11, 20)}", "shop"),
    ]
    pages += [
        (20 + n, f"{MENU}\n{generate_text(20 + n, 30)}", "blog") for n in range(3)
    ]
    pages += [(30 + n, generate_text("mirrored", 30), "shop") for n in range(9)]
    pages += [(40 + n, f"{MENU}\n{generate_text(40 + n, 30)}", None) for n in range(4)]
    pages += [
        (50, "chorus\n".join(f"{generate_text(n, 9)}\n" for n in range(50, 56)), "shop")
    ]
    return run_quality_rules(spark, pages, max_line_documents=3)


def test_removes_frequent_lines_ignoring_case_digits_and_whitespace(judged):
    assert judged[2].text == f"{generate_text(2, 30)}\n"
    assert (
        judged[2].n_words,
        judged[2].n_removed_lines,
        judged[2].n_removed_words,
    ) == (46, 2, 16)
    assert judged[2].kept


def test_rejects_document_too_short_after_boilerplate_removal(judged):
    assert (judged[10].base_failed, judged[10].depleted, judged[10].kept) == (
        False,
        True,
        False,
    )
    assert judged[11].kept


def test_line_frequency_is_grouped_by_host_including_null(judged):
    assert (judged[20].n_removed_lines, judged[40].n_removed_lines) == (0, 1)


def test_line_frequency_ignores_duplicate_documents_and_repeats_within_a_document(
    judged,
):
    assert judged[30].text == generate_text("mirrored", 30) and judged[30].kept
    assert (judged[50].n_dup_lines, judged[50].n_removed_lines) == (4, 0)


@pytest.mark.parametrize(
    ("share", "percent", "kept"), [(0.5, 20, 8), (0.4, 20, 4), (0.4, 30, 8)]
)
def test_applies_line_share_and_removed_percent_thresholds(spark, share, percent, kept):
    pages = [(n, f"{MENU * (n % 2)}\n{generate_text(n, 30)}", "shop") for n in range(8)]
    thresholds = {
        "max_line_documents": 3,
        "max_line_share": share,
        "max_removed_percent": percent,
    }
    assert (
        sum(row.kept for row in run_quality_rules(spark, pages, **thresholds).values())
        == kept
    )
