"""Tests for term tokenization. All text is synthetic."""

from pyspark.sql import functions as F

from railtally.llm.expressions import terms
from tests.llm import plain
from tests.support import frame, collect_sorted_rows


def test_terms_lowercases_and_splits_on_ascii_only(spark):
    texts = [
        None,
        "",
        " \n",
        "A",
        "ÉCOLE École",
        "@A[Z`a{z",
        "KEY İS ΟΔΟΣ",
        "𐐀B𐐨\U0010ffff",
    ]
    texts += [f"{chr(code)}X{chr(code)}y é{chr(code)}" for code in range(256)]
    df = frame(spark, "id int, text string", enumerate(texts))
    assert collect_sorted_rows(df.select("id", terms("text"))) == list(
        enumerate(map(plain.terms, texts))
    )


def test_invalid_utf8_bytes_do_not_split_terms(spark):
    # Synthetic input with deliberately malformed UTF-8.
    df = frame(spark, "content binary", [(b"\x80MIT Li\xffCense \xc3A B\xe2\x82",)])
    [(actual,)] = collect_sorted_rows(df.select(terms(F.col("content").cast("string"))))
    assert actual == ["�mit", "li�cense", "�a", "b�"]
