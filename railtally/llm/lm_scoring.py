"""Document scoring with a GRU language model trained on the corpus itself.

Each frequent word has its own token ID. All other words map to ``RARE_ID`` and split its
probability by their training counts, so every word has a probability, including unseen ones.
Documents are hash-partitioned into shards. Each shard trains its own model replica, and the
replicas' weights are averaged after each training round.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil, log, log10
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.llm import gru
from railtally.llm.arrays import (
    Texts,
    Words,
    binary_array,
    split_batches,
    sizes_to_offsets,
    run_starts,
    run_sums,
)
from railtally.llm.scratch import settle, materialize_with_metrics

RARE_ID = 1

_FIRST_WORD_ID = 2
_LOWERCASE_TABLE = bytes(range(256)).lower()
# EOS is counted as the empty string, which cannot collide with a real word.
_EOS_WORD = b""
_MAX_BROADCAST_WORD_LENGTH = 64
_MAX_BATCH_BYTES = 2**22
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, symbols binary, n_tokens long, n_rare long, n_known long,"
    " log_counts double, rare_log_counts double, unlisted array<binary>"
)
_SCORED_SCHEMA = (
    "row_no long, doc_id long, held_out boolean, n_tokens long, n_rare long, n_known long,"
    " log_counts double, rare_log_counts double, network_score double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for a model with ``classes * class_size`` token IDs and ``hidden`` units.

    Training runs for one epoch, split into ``averagings`` rounds. Each round uses as many shards of
    about ``shard_tokens`` tokens as needed. Counts for up to ``broadcast_words`` words are
    broadcast; the remaining counts are looked up with a join.
    """

    classes: int = 32
    class_size: int = 32
    hidden: int = 16
    averagings: int = 4
    shard_tokens: int = 2**21
    learning_rate: float = 0.02
    broadcast_words: int = 2**18
    seed: int = 0

    def __post_init__(self):
        if not _FIRST_WORD_ID <= self.classes * self.class_size < 2**16:
            raise ValueError("the network needs from 2 to 65,535 symbols")
        if min(self.averagings, self.shard_tokens) < 1:
            raise ValueError(
                "training needs at least one share, and a token for each shard"
            )


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    A text's tokens are its ASCII-lowercased words followed by EOS. Each output row contains
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and two log10 probabilities of the full text: ``base_score`` from a unigram baseline with
    add-one smoothing, and ``score`` from the GRU, whose hidden state is carried through the text
    regardless of length.

    A null or empty text is a single EOS token. A null ``held_out`` is treated as true. Duplicate
    rows are each trained on and scored, and null IDs are preserved. Other columns are ignored.
    With no training data, ``base_score`` is 0 and the model is untrained. Apart from rounding,
    results are independent of row order, partitioning and cluster size.
    """
    sc = docs.sparkSession.sparkContext
    held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    input_df = docs.select(F.col("doc_id").cast("long"), held_out, "text")

    train_df = input_df.filter(~F.col("held_out")).select("text")
    train_df = train_df.mapInArrow(_count_words, "word binary, count long")
    counts_df, totals = materialize_with_metrics(
        train_df.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.coalesce(F.sum("count"), F.lit(0)),
        distinct=F.count("*"),
        ends=F.coalesce(
            F.sum(F.when(F.col("word") == _EOS_WORD, F.col("count"))), F.lit(0)
        ),
    )
    top_words = _most_frequent_words(counts_df, settings.broadcast_words)
    token_counts = np.zeros(settings.classes * settings.class_size, np.int64)
    vocab_counts = top_words["count"].to_numpy()[: len(token_counts) - _FIRST_WORD_ID]
    token_counts[_FIRST_WORD_ID:][: len(vocab_counts)] = vocab_counts
    token_counts[gru.EOS_ID] = totals["ends"]
    n_rare_words = totals["distinct"] - np.count_nonzero(token_counts)
    token_counts[RARE_ID] = totals["tokens"] - token_counts.sum()

    encode = partial(
        _encode, sc.broadcast(top_words), len(vocab_counts), totals["ends"]
    )
    encoded_df = input_df.mapInArrow(encode, _ENCODED_SCHEMA)
    encoded_df = settle(
        encoded_df.select(F.monotonically_increasing_id().alias("row_no"), "*")
    )
    weights = _fit(encoded_df, token_counts.reshape(settings.classes, -1), settings)
    scored_df = encoded_df.drop("unlisted")
    scored_df = scored_df.mapInArrow(
        partial(_score, sc.broadcast(weights)), _SCORED_SCHEMA
    )

    log_count = F.log10(F.col("count") + 1)
    tail_stats_df = (
        encoded_df.select("row_no", F.explode("unlisted").alias("word"))
        .join(counts_df, "word")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("more_known"),
            _deterministic_sum(log_count).alias("more"),
        )
    )
    tail_log_counts = F.coalesce("more", F.lit(0.0))
    log_total_mass = log10(totals["tokens"] + totals["distinct"] + 1)
    log_rare_mass = log10(token_counts[RARE_ID] + n_rare_words + 1)
    rare_log_prob = (
        F.col("rare_log_counts") + tail_log_counts - F.col("n_rare") * log_rare_mass
    )
    return scored_df.join(tail_stats_df, "row_no", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") + tail_log_counts - F.col("n_tokens") * log_total_mass
        ).alias("base_score"),
        (F.col("network_score") + rare_log_prob).alias("score"),
    )


def _most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words short enough to broadcast, most frequent first.

    The frequency cutoff comes from a histogram of a few hundred buckets, which avoids sorting or
    collecting the full vocabulary.
    """
    eligible_df = counts_df.filter(
        F.octet_length("word").between(1, _MAX_BROADCAST_WORD_LENGTH)
    )
    bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(
        eligible_df.groupBy(bucket.alias("band")).count().collect(), reverse=True
    )
    cutoff = np.searchsorted(
        np.cumsum([n_words for _, n_words in histogram]), limit, "right"
    )
    top_df = (
        eligible_df.filter(bucket > histogram[cutoff][0])
        if cutoff < len(histogram)
        else eligible_df
    )
    return top_df.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _fit(
    encoded_df: DataFrame, token_counts: np.ndarray, settings: ModelSettings
) -> gru.Weights:
    """Train for one epoch, collecting only the averaged weights to the driver."""
    spark = encoded_df.sparkSession
    weights = gru.initial_weights(token_counts, settings.hidden, settings.seed)
    n_shards = max(
        1, ceil(token_counts.sum() / (settings.averagings * settings.shard_tokens))
    )
    n_partitions = min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    train_df = (
        encoded_df.filter(~F.col("held_out"))
        .select("symbols", F.xxhash64("doc_id", "symbols").alias("ticket"))
        .withColumn("shard", F.pmod(F.xxhash64("ticket"), F.lit(n_shards)).cast("int"))
    )
    # Decimal sums are order-independent; the next round would amplify any floating-point drift.
    weighted = (F.col("tokens") * F.col("weight")).cast("decimal(28, 9)")
    for round_idx in range(settings.averagings):
        weights_bc = spark.sparkContext.broadcast(weights)
        train = partial(
            _train_shards,
            weights_bc,
            settings.learning_rate / (round_idx + 1),
            settings.shard_tokens,
        )
        averaged = (
            train_df.filter(F.pmod("ticket", F.lit(settings.averagings)) == round_idx)
            .repartitionById(n_partitions, F.col("shard") % n_partitions)
            .sortWithinPartitions("shard", "ticket")
            .mapInArrow(train, "tokens long, weights array<float>")
            .select("tokens", F.posexplode("weights").alias("place", "weight"))
            .groupBy("place")
            .agg((F.sum(weighted).cast("double") / F.sum("tokens")).alias("weight"))
            .toArrow()
            .sort_by("place")
        )
        weights_bc.destroy()
        if averaged.num_rows:
            flat = averaged["weight"].to_numpy().astype(np.float32)
            parts = zip(
                weights,
                np.split(flat, np.cumsum([old.size for old in weights.values()])),
            )
            weights = {name: part.reshape(weights[name].shape) for name, part in parts}
    return weights


def _deterministic_sum(values: Column) -> Column:
    """Sum values at fixed-point precision so that the result is independent of row order."""
    return F.sum(F.rint(values * 2.0**30)) / 2.0**30


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    return Words(Texts.of(batch["text"]).translated(_LOWERCASE_TABLE))


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = Texts.of(batch["symbols"])
    return data.view("<u2"), offsets // 2


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        yield pa.record_batch(
            _tokenize_batch(batch).values().value_counts().flatten(), ["word", "count"]
        )
        yield pa.record_batch({"word": [_EOS_WORD], "count": [batch.num_rows]})


def _encode(
    listed: Broadcast, own_words: int, ends: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts as token IDs and sum the log counts of words in the broadcast vocabulary.

    Long-tail words outside that vocabulary are emitted in ``unlisted`` for a later join.
    """
    vocabulary = listed.value["word"].combine_chunks()
    log_counts = np.log10(np.append(listed.value["count"].to_numpy(), 0) + 1.0)
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        words = _tokenize_batch(batch)
        values, offsets = words.values(), words.offsets
        ranks = pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()
        is_rare = ranks >= own_words
        is_tail = ranks == len(vocabulary)
        word_log_counts = log_counts[ranks]
        token_ids = np.where(is_rare, RARE_ID, ranks + _FIRST_WORD_ID).astype("<u2")
        n_words = np.diff(offsets)
        n_tail = run_sums(is_tail, offsets)
        ids_with_eos = np.insert(token_ids, offsets[1:], gru.EOS_ID)
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "symbols": binary_array(ids_with_eos, 2 * sizes_to_offsets(n_words + 1)),
            "n_tokens": n_words + 1,
            "n_rare": run_sums(is_rare, offsets),
            "n_known": n_words - n_tail + (ends > 0),
            "log_counts": run_sums(word_log_counts, offsets) + log10(ends + 1),
            "rare_log_counts": run_sums(word_log_counts * is_rare, offsets),
            "unlisted": pa.ListArray.from_arrays(
                sizes_to_offsets(n_tail), values.filter(is_tail)
            ),
        }
        yield pa.record_batch(columns)


def _train_shards(
    start: Broadcast,
    learning_rate: float,
    run_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train each shard from the ``start`` weights and yield its token count and updated weights."""
    for _, chunks in groupby(_iter_shards(batches), itemgetter(0)):
        weights, n_tokens = {
            name: values.copy() for name, values in start.value.items()
        }, 0
        for token_ids in _rechunk(map(itemgetter(1), chunks), run_length):
            gru.train(weights, token_ids, learning_rate)
            n_tokens += len(token_ids)
        flat = np.concatenate([values.ravel() for values in weights.values()])
        yield pa.record_batch({"tokens": [n_tokens], "weights": [flat]})


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        (token_ids, offsets), shard_ids = (
            _unpack_symbols(batch),
            batch["shard"].to_numpy(),
        )
        starts = np.flatnonzero(run_starts(shard_ids))
        yield from zip(
            shard_ids[starts].tolist(), np.split(token_ids, offsets[starts[1:]])
        )


def _rechunk(chunks: Iterable[np.ndarray], chunk_size: int) -> Iterator[np.ndarray]:
    """Rechunk to ``chunk_size``, merging the remainder into the last chunk to avoid a tiny one."""
    buffer = np.empty(0, "<u2")
    for chunk in chunks:
        buffer = np.concatenate([buffer, chunk])
        while len(buffer) >= 2 * chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    yield buffer


def _score(
    weights: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "symbols", 2 * _MAX_BATCH_BYTES):
        scores = gru.log_likelihoods(weights.value, *_unpack_symbols(batch)) / log(10)
        yield batch.drop_columns("symbols").append_column(
            "network_score", pa.array(scores)
        )
