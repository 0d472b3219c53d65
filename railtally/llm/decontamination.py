"""Benchmark decontamination: find and remove benchmark passages in training documents.

The benchmark's n-grams are broadcast as a hash index. Each task looks up the rolling hash of every
n-gram in its documents and verifies each hit by comparing the words, so the corpus is not shuffled.
"""

from collections import defaultdict
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from railtally.llm.arrays import Texts, Words, rolling_hashes, slice_by_bytes
from railtally.llm.corpus import (
    IDENTITY_COLUMNS,
    PassthroughColumns,
    with_identity_columns,
)
from railtally.llm.expressions import (
    total_span_length,
    let,
    merge_spans,
    terms,
    remove_spans,
)
from railtally.llm.scratch import settle, materialize_with_metrics

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_SPAN_FIELDS = ("first_words", "end_words", "first_bytes", "end_bytes")
_MATCH_TYPE = pa.struct(
    {"n_words": pa.int64(), "item_ids": pa.list_(pa.string())}
    | dict.fromkeys(_SPAN_FIELDS, pa.list_(pa.int32()))
)
_INDEX_BYTES_PER_WINDOW = 80
_MAX_BATCH_BYTES = 2**19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = 2**27,
) -> DataFrame:
    """Annotate each document with its word n-gram overlap with the benchmark.

    ``benchmark`` must have ``item_id`` and ``text``. Texts are compared word by word, ignoring
    ASCII punctuation and ASCII case. An n-gram is ``window_words`` consecutive words of an item, or
    the entire item if it is shorter. ``n_hit`` counts how many of a document's ``n_words`` are
    matched, ``item_ids`` lists the matching items as sorted strings, and ``hit_spans`` holds the
    matched UTF-8 byte ranges. A document is ``contaminated`` if ``n_hit`` is nonzero and at least
    ``min_hit_percent`` percent of ``n_words``.

    The index size is estimated first. If it exceeds ``max_broadcast_bytes``, the index is
    broadcast in shards of about that size, and the corpus is scanned once per shard.

    All input rows and columns are preserved, except that a result replaces a same-named column.
    Null and empty texts in either input have no words, and long texts are not truncated. Items
    with a null id still match but are not listed, and duplicate item ids are listed once. Each
    document is evaluated independently, so null ids and duplicate rows need no special handling.
    An empty benchmark produces no matches.
    """
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    entry_bytes = (
        F.octet_length(F.concat_ws("    ", "window", "item_ids"))
        + _INDEX_BYTES_PER_WINDOW
    )
    ngrams_df, metrics = materialize_with_metrics(
        _item_windows(benchmark, window_words), size=F.sum(entry_bytes)
    )
    num_shards = ceil((metrics["size"] or 1) / max_broadcast_bytes)

    def broadcast_shard(shard: int) -> Broadcast:
        shard_df = ngrams_df.where(
            F.pmod(F.xxhash64("window"), F.lit(num_shards)) == shard
        )
        return spark.sparkContext.broadcast(_build_hash_index(shard_df.toArrow()))

    df = with_identity_columns(passthrough.rows)
    shard_matches = []
    for shard in range(1, num_shards):
        hash_index = broadcast_shard(shard)
        scanned_df = df.select(*IDENTITY_COLUMNS, _scan(hash_index).alias("finding"))
        shard_matches.append(
            settle(scanned_df.where(F.size("finding.first_words") > 0))
        )
        hash_index.destroy()
    matches = F.array(_scan(broadcast_shard(0)))
    if shard_matches:
        matches_by_doc = reduce(DataFrame.union, shard_matches).groupBy(
            *IDENTITY_COLUMNS
        )
        df = df.join(
            matches_by_doc.agg(F.collect_set("finding").alias("earlier")),
            IDENTITY_COLUMNS,
            "left",
        )
        matches = F.concat(matches, F.coalesce("earlier", F.array()))

    word_starts, word_ends, byte_starts, byte_ends = (
        F.flatten(f"findings.{field}") for field in _SPAN_FIELDS
    )
    n_words = F.col("findings")[0]["n_words"]
    n_hit = F.col("n_hit")
    annotated_df = df.withColumn("findings", matches)
    return passthrough.deliver(
        annotated_df.withColumn(
            "n_hit", total_span_length(merge_spans(word_starts, word_ends))
        ),
        n_words=n_words,
        n_hit=n_hit,
        item_ids=F.sort_array(F.array_distinct(F.flatten("findings.item_ids"))),
        hit_spans=merge_spans(byte_starts, byte_ends),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run :func:`find_contamination` and drop contaminated rows, leaving ``text`` unchanged."""
    return find_contamination(docs, benchmark, **options).where(~F.col("contaminated"))


def cut_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run :func:`find_contamination` and remove matched spans from ``text``, keeping all rows."""
    annotated_df = find_contamination(docs, benchmark, **options)
    return annotated_df.withColumn("text", remove_spans("text", "hit_spans"))


def _item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, length), " ")
        )

    ngrams_df = benchmark.select(
        "item_id", F.explode(let(terms("text"), build_ngrams)).alias("window")
    )
    item_ids = F.collect_set(F.col("item_id").cast("string")).alias("item_ids")
    return ngrams_df.where(F.col("window") != "").groupBy("window").agg(item_ids)


def _build_hash_index(table: pa.Table) -> dict:
    """Build an index of n-grams sorted by hash, with a hash-prefix bitmap (``used``) as prefilter."""
    ngrams = table["window"].combine_chunks()
    hashes = np.zeros(len(ngrams), np.uint64)
    lengths = set()
    for rows in slice_by_bytes(ngrams, _MAX_BATCH_BYTES):
        words = Words(Texts.of(ngrams[rows]))
        word_hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        for length in np.unique(word_counts).tolist():
            indices = np.flatnonzero(word_counts == length)
            hashes[rows][indices] = rolling_hashes(word_hashes, length)[
                words.offsets[indices]
            ]
            lengths.add(length)
    prefix_bits = max(20, len(hashes).bit_length() + 5)
    prefix_bitmap = np.zeros(2**prefix_bits, bool)
    prefix_bitmap[hashes >> (64 - prefix_bits)] = True
    order = np.argsort(hashes)
    return {
        "lengths": sorted(lengths),
        "shift": 64 - prefix_bits,
        "used": prefix_bitmap,
        "hashes": hashes[order],
        "windows": ngrams.take(order).cast(pa.binary()),
        "item_ids": table["item_ids"].combine_chunks().take(order),
    }


def _scan(hash_index: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCH_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        chunks = (
            Texts.of(texts[rows]) for rows in slice_by_bytes(texts, _MAX_BATCH_BYTES)
        )
        results = [
            result
            for chunk in chunks
            for result in _find_matches(chunk, hash_index.value)
        ]
        return pa.array(results, _MATCH_TYPE)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return scan.asNondeterministic()("text")


def _find_matches(texts: Texts, hash_index: dict) -> list[dict]:
    words = Words(texts.translated(_NORMALIZATION_TABLE))
    normalized = words.data.tobytes()
    word_hashes = words.hashes()
    spans_by_row = defaultdict(list)
    entries_by_row = defaultdict(set)
    for length in hash_index["lengths"]:
        hashes = rolling_hashes(word_hashes, length)
        positions = np.flatnonzero(hash_index["used"][hashes >> hash_index["shift"]])
        low, high = (
            hash_index["hashes"].searchsorted(hashes[positions], s)
            for s in ("left", "right")
        )
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        is_candidate = (low < high) & (positions + length <= words.offsets[rows + 1])
        for row, pos, *entry_range in np.stack([rows, positions, low, high], 1)[
            is_candidate
        ].tolist():
            ngram = b" ".join(
                normalized[words.starts[pos] : words.ends[pos + length - 1]].split()
            )
            for entry in range(*entry_range):
                if hash_index["windows"][entry].as_py() == ngram:
                    entries_by_row[row].add(entry)
                    _merge_or_append_run(spans_by_row[row], pos, pos + length)

    empty_result = dict.fromkeys(("item_ids", *_SPAN_FIELDS), ())
    results = [
        empty_result | {"n_words": count} for count in np.diff(words.offsets).tolist()
    ]
    for row, entries in entries_by_row.items():
        starts, ends = np.array(spans_by_row[row]).T
        results[row] |= {
            "item_ids": hash_index["item_ids"]
            .take(sorted(entries))
            .flatten()
            .unique()
            .to_pylist(),
            "first_words": (starts - words.offsets[row]).tolist(),
            "end_words": (ends - words.offsets[row]).tolist(),
            "first_bytes": (words.starts[starts] - texts.offsets[row]).tolist(),
            "end_bytes": (words.ends[ends - 1] - texts.offsets[row]).tolist(),
        }
    return results


def _merge_or_append_run(spans: list[list[int]], start: int, end: int) -> None:
    if spans and spans[-1][0] <= start <= spans[-1][1]:
        spans[-1][1] = max(spans[-1][1], end)
    else:
        spans.append([start, end])
