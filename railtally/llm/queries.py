"""Queries that run each operator on a full table and return metrics to compare and store."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtally.errors import ConfigurationError
from railtally.llm.chat import rotate_perspectives
from railtally.llm.corpus import read_corpus_table
from railtally.llm.decontamination import find_contamination
from railtally.llm.expressions import (
    total_span_length,
    null_to_empty,
    word_count,
    words,
)
from railtally.llm.licenses import scan_licenses
from railtally.llm.lm_scoring import score_documents
from railtally.llm.mixing import sample_copy_counts
from railtally.llm.quality import apply_quality_rules
from railtally.llm.simhash import simhash_groups
from railtally.llm.suffix_array import remove_repeated_bytes
from railtally.llm.suffix_tree import remove_repeated_passages
from railtally.llm.token_counts import count_tokens

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS, HELD_OUT_FOLD = 7, 2
TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def query_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and filter flags."""
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_removed_lines", "n_removed_words", "depleted"),
    )


def query_chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as a loss-masked training example for each participant."""
    examples = rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return examples.select(
        *("conv_id", "part", "speaker", "text"),
        F.to_json("loss_spans").alias("loss_spans"),
        _array_length("messages").alias("n_messages"),
        _array_length("loss_spans").alias("n_trained_messages"),
        "n_trained_chars",
    )


def query_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = simhash_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def query_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of the words kept."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=20
    )
    n_removed = word_count(F.array_join("removed_passages", " ")).alias("n_removed")
    return deduplicated.select("doc_id", n_removed, words("text").alias("kept")).select(
        "doc_id",
        (_array_length("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def query_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    sampled = sample_copy_counts(
        _read_documents(spark, data_dir), SOURCE_WEIGHTS, total_share=1.0, max_repeats=3
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return sampled.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "rate", "copies"
    )


def query_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and all licenses detected for it."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_length("mentions").alias("n_base"),
        F.array_min("mentions.word").cast("long").alias("first_word"),
        F.array_max("mentions.word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def query_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return score_documents(
        _read_documents(spark, data_dir), held_out=fold == HELD_OUT_FOLD
    )


def query_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's byte counts and a hash of the bytes kept."""
    deduplicated = remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=100
    )
    return deduplicated.withColumn(
        "n_removed", total_span_length("removed_spans")
    ).select(
        "doc_id",
        (F.octet_length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        _array_length("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def query_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context."""
    tokenizer_dir = os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to where {TOKENIZER_FILE} is"
        )
    return count_tokens(
        _read_documents(spark, data_dir), str(Path(tokenizer_dir, TOKENIZER_FILE))
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def query_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=13
    ).select(
        *("doc_id", "n_words", "n_hit"),
        _array_length("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_length(array_col: str) -> Column:
    return F.size(array_col).cast("long")
