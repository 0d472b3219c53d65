"""Tests for GRU numerics and for language model training and scoring."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.llm import gru
from railtally.llm.lm_scoring import ModelSettings, score_documents
from railtally.llm.queries import query_language_model_scores
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    base_weights = gru.initial_weights(np.ones((3, 4)), hidden=5, seed=0)
    return {
        name: values + rng.normal(0, 0.5, values.shape)
        for name, values in base_weights.items()
    }


def score_sequentially(weights, document):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, log_likelihood = np.zeros(5), 0.0
    for input_id, target_id in zip([gru.EOS_ID, *document], document):
        input_proj = (
            weights["embedding"][input_id] @ weights["input"]
            + weights["gate_bias"][:, 0]
        )
        hidden_proj = state @ weights["recurrent"]
        reset_gate, update_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_id, member_id = divmod(target_id, 4)
        log_likelihood += log_softmax(
            weights["class"] @ state + weights["class_bias"][:, 0]
        )[class_id]
        logits = (
            weights["member"][class_id] @ state + weights["member_bias"][class_id, :, 0]
        )
        log_likelihood += log_softmax(logits)[member_id]
    return log_likelihood


def test_batched_log_likelihoods_match_sequential_reference(weights):
    rng = np.random.default_rng(2)
    documents = [
        [*rng.integers(1, 12, n), gru.EOS_ID] for n in (0, 3, 9_000, 40, 0, 5_000, 17)
    ]
    offsets = np.cumsum([0, *map(len, documents)])
    scores = gru.log_likelihoods(weights, np.concatenate(documents), offsets)
    assert scores == pytest.approx(
        [score_sequentially(weights, doc) for doc in documents]
    )


@pytest.mark.parametrize("scale", [10, 100])
def test_large_output_weights_do_not_overflow_float32(weights, scale):
    weights |= {layer: scale * weights[layer] for layer in ("class", "member")}
    float32_weights = {
        name: values.astype(np.float32) for name, values in weights.items()
    }
    document = [*np.random.default_rng(4).integers(1, 12, 200), gru.EOS_ID]
    scores = gru.log_likelihoods(
        float32_weights, np.array(document), np.array([0, len(document)])
    )
    assert scores == pytest.approx([score_sequentially(weights, document)], rel=1e-4)


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(3)
    token_ids = rng.integers(0, 12, (9, 6))
    state = rng.normal(0, 0.5, (6, 5))
    token_ids[4, :3] = gru.EOS_ID
    window = token_ids[:-1], token_ids[1:], state
    loss, gradients, _ = gru.window_gradients(weights, *window)
    for name, values in weights.items():
        perturbation = rng.normal(0, 1e-7, values.shape)
        loss_delta = (
            gru.window_gradients(weights | {name: values + perturbation}, *window)[0]
            - loss
        )
        assert loss_delta == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        ), name


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, medium_tables):
    scored_df = query_language_model_scores(spark, medium_tables).filter("held_out")
    baseline_score, model_score = scored_df.agg(
        F.sum("base_score"), F.sum("score")
    ).first()
    assert baseline_score < model_score < 0


def test_model_learns_word_order_across_partitions(spark):
    rng = random.Random(4)
    sentences = [
        "the train leaves at noon",
        "a bus waits by the gate",
        "we ride home at night",
    ]
    texts = [" ".join(rng.choices(sentences, k=30)) for _ in range(300)]
    shuffled_text = " ".join(sorted(texts[0].split(), key=lambda _: rng.random()))
    docs_df = frame(
        spark, "doc_id long, text string", enumerate([shuffled_text, *texts])
    ).repartition(3)
    scored_df = score_documents(docs_df, held_out=F.col("doc_id") < 2)
    shuffled_row, ordered_row = collect_sorted_rows(
        scored_df.filter("held_out"), "doc_id", "base_score", "score"
    )
    assert shuffled_row[1] == pytest.approx(ordered_row[1])
    assert shuffled_row[2] < ordered_row[1] < 3 * ordered_row[2]


def test_scores_are_independent_of_partitioning_row_order_and_batch_size(spark):
    rows = [(n, generate_text(n, 20 + 7 * n), None) for n in range(60)] + [
        (60, generate_text(60, 4_000), None)
    ] * 2
    settings = ModelSettings(averagings=2, shard_tokens=1_000)

    def compute_scores(docs_df) -> np.ndarray:
        scored_df = score_documents(docs_df, F.col("doc_id") < 5, settings)
        return np.array(collect_sorted_rows(scored_df, "doc_id", "score"))

    single_partition_scores = compute_scores(
        frame(spark, DOCUMENT_SCHEMA, rows).coalesce(1)
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    repartitioned_scores = compute_scores(
        frame(other_session, DOCUMENT_SCHEMA, rows[::-1]).repartition(7)
    )
    assert repartitioned_scores == pytest.approx(single_partition_scores, rel=1e-5)


def test_word_counts_match_between_broadcast_and_join(spark):
    docs_df = frame(
        spark, DOCUMENT_SCHEMA, [(n, generate_text(n, 300), None) for n in range(20)]
    )

    def compute_metrics(broadcast_words: int) -> np.ndarray:
        settings = ModelSettings(broadcast_words=broadcast_words)
        scored_df = score_documents(docs_df, F.col("doc_id") < 5, settings)
        return np.array(
            collect_sorted_rows(scored_df, "doc_id", "n_known", "base_score")
        )

    broadcast_metrics = pytest.approx(compute_metrics(10**6))
    assert (
        compute_metrics(0) == broadcast_metrics
        and compute_metrics(10) == broadcast_metrics
    )


def test_probabilities_of_distinct_texts_sum_to_at_most_one(spark):
    vocabulary = ["a", "b", "c", "d", "e"]
    training_rows = [
        (None, word, None)
        for n, word in enumerate(vocabulary, 1)
        for _ in range(300 * n)
    ]
    held_out_rows = [
        (n, text, None) for n, text in enumerate([*vocabulary, "unseen", ""])
    ]
    docs_df = frame(spark, DOCUMENT_SCHEMA, training_rows + held_out_rows)
    settings = ModelSettings(2, 2)
    scored_df = score_documents(docs_df, F.col("doc_id").isNotNull(), settings).filter(
        "held_out"
    )
    assert 0.9 < scored_df.agg(F.sum(10 ** F.col("score"))).first()[0] <= 1 + 1e-6
