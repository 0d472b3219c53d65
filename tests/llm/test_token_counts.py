"""Test that token counts match the reference tokenizers for every lookup tier."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from railtally.llm.token_counts import count_tokens, frequent_pretokens
from tests.support import frame, collect_sorted_rows

# Synthetic fragments that combine to cover every kind of token boundary and all Unicode whitespace.
TEXT_FRAGMENTS = [
    *(
        "a",
        "Th",
        "s",
        "re",
        "ll",
        "7",
        "42",
        "'",
        "'s",
        "''",
        ".",
        "?!",
        "<|",
        "<|endoftext|>",
    ),
    *("|>", "é", "서울", "😀", "\u0663", "½", "\u0301", "\U0001e5d0"),
    *("\x00", "\x7f", "\u180e", "\u200b", "\ufeff"),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        *(chr(code) for code in range(0x3001) if chr(code).isspace()),
    ),
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(6_000)
    ]


def get_token_counts(spark, texts, file, **sizes):
    docs_df = frame(spark, "doc_id long, text string", enumerate(texts)).repartition(3)
    return [
        n
        for _, n in collect_sorted_rows(
            count_tokens(docs_df, file, **sizes), "doc_id", "n_tokens"
        )
    ]


@pytest.mark.parametrize(
    ("name", "sizes"),
    [
        ("byte_bpe_50k.json", {}),
        ("byte_bpe_50k.json", {"table_entries": 0, "cache_entries": 0}),
        ("byte_bpe_50k.json", {"table_entries": 50, "cache_entries": 50}),
        ("word_bpe_49k.json", {}),
    ],
)
def test_counts_match_huggingface_tokenizers(
    spark, tokenizer_folder, texts, name, sizes
):
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / name))
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert get_token_counts(spark, texts, tokenizer_folder / name, **sizes) == expected


def test_counts_match_sentencepiece(spark, tokenizer_folder, texts):
    model_path = tokenizer_folder / "piece_bpe_32k.model"
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    ]
    assert get_token_counts(spark, texts, model_path) == expected


@pytest.mark.parametrize("partitions", [1, 40])
def test_frequent_pretokens_are_ranked_across_all_partitions(spark, partitions):
    texts = [f" spread spread {number}" for number in range(200)]
    texts += [" burst" * 300, " less" * 100, f" {'x' * 100}" * 500, "", None]
    docs_df = frame(spark, "doc_id long, text string", enumerate(texts)).repartition(
        partitions
    )
    assert frequent_pretokens(docs_df, [], entries=3) == [
        b" spread",
        b" burst",
        b" less",
    ]
