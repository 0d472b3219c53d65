"""Exact token counting with a two-tier lookup in each task.

A byte-level BPE encodes each pre-token independently, so a text's token count is the sum over its
pre-tokens. Tasks look these up in a broadcast table of frequent pre-tokens, then in a worker-local
cache, and call the tokenizer only when both miss. Pre-tokens are never shuffled.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from math import ceil
from pathlib import Path
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from railtally.llm.arrays import (
    Texts,
    binary_array,
    split_batches,
    run_sums,
    slice_by_bytes,
)
from railtally.llm.corpus import PassthroughColumns
from railtally.workspace import materialize_measuring, scratch_scope

# Maps UTF-8 texts to their token counts.
Encoder = Callable[[Sequence[bytes]], list[int]]

_OTHER, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _SPACE = _KINDS = range(6)
# The second-to-last byte of every current or former non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_MAX_CACHED_PRETOKEN_BYTES = 64
_MAX_BATCH_BYTES = 2**21
_PRETOKENS_PER_BATCH = 2_000
_SUMMARY_SCHEMA = "pieces array<binary>, counts array<long>"
_SUMMARIES_PER_BATCH = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = 2**18,
    cache_entries: int = 2**19,
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` without extra tokens, padding or truncation.

    ``tokenizer_file`` is a ``.json`` file for tokenizers or a ``.model`` file for sentencepiece. It
    is read on the driver and broadcast. Special tokens in a text are counted as the tokenizer
    counts them. Tokenizers other than a plain byte-level BPE encode whole texts, with no speedup.

    The broadcast table holds up to ``table_entries`` of the corpus's most frequent pre-tokens, and
    each worker caches up to ``cache_entries`` more. Both settings affect only performance, never
    the result. Setting ``table_entries`` to 0 skips the pass that finds frequent pre-tokens.

    All rows and other columns are preserved; an existing ``n_tokens`` column is overwritten. Null
    and empty texts have zero tokens, and long texts are counted in full. Ids are ignored, and
    duplicate rows are counted independently.
    """
    passthrough = PassthroughColumns(docs, "text")
    sc = docs.sparkSession.sparkContext
    suffix = Path(tokenizer_file).suffix
    content = Path(tokenizer_file).read_bytes()
    encoder = _load_encoder(suffix, content)
    specials = _byte_bpe_special_tokens(content) if suffix == ".json" else None
    top_pretokens = []
    if specials is not None and table_entries:
        top_pretokens = frequent_pretokens(passthrough.rows, specials, table_entries)
    table = _build_hash_table(top_pretokens, encoder(top_pretokens))
    # Workers reuse broadcast values across tasks, so the cache and the encoder persist too.
    broadcast_state = sc.broadcast(
        {"file": (suffix, content), "table": table, "cache": {}}
    )

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for rows in slice_by_bytes(texts, _MAX_BATCH_BYTES):
            counts[rows] = _count_batch_tokens(
                Texts.of(texts[rows]), specials, broadcast_state.value, cache_entries
            )
        return pa.array(counts)

    return passthrough.deliver(passthrough.rows, n_tokens=n_tokens("text"))


def frequent_pretokens(
    docs: DataFrame, specials: Sequence[bytes], entries: int
) -> list[bytes]:
    """Return up to ``entries`` short pre-tokens in descending order of corpus frequency.

    Each task summarises its texts as one row of top entries, and the rows are merged by tree
    aggregation without a shuffle. Each summary drops its least frequent entries, so the selection
    is approximate near the cutoff.
    """
    summaries = docs.select("text").mapInArrow(
        partial(_summarise_pretokens, specials, entries), _SUMMARY_SCHEMA
    )
    with scratch_scope(docs.sparkSession):
        while True:
            summaries, metrics = materialize_measuring(summaries, rows=F.count("*"))
            if metrics["rows"] <= 1:
                return pc.list_flatten(
                    summaries.select("pieces").toArrow()["pieces"]
                ).to_pylist()
            coalesced = summaries.coalesce(ceil(metrics["rows"] / _SUMMARIES_PER_BATCH))
            summaries = coalesced.mapInArrow(
                partial(_merge_summaries, entries), _SUMMARY_SCHEMA
            )


def pretoken_bounds(texts: Texts, specials: Sequence[bytes]) -> np.ndarray:
    """Return the guaranteed pre-token start offsets for a byte-level BPE, plus the end offset.

    Only boundaries determined by ASCII are detected, so the result is independent of the Unicode
    version. Elsewhere, and inside special tokens, a few pre-tokens are encoded together unsplit.
    """
    class_table, boundary_table = _build_boundary_rules()
    byte_classes = texts.translated(class_table).data
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    class_pairs = byte_classes[:-1] * len(_KINDS) + byte_classes[1:]
    is_boundary[1:-1] = np.frombuffer(
        class_pairs.tobytes().translate(boundary_table), bool
    )
    ambiguous = np.flatnonzero(class_pairs == _OTHER * len(_KINDS) + _SPACE)
    is_boundary[ambiguous + 1] = (texts.data[ambiguous] > 127) & ~np.isin(
        texts.data[ambiguous - 1], _UNICODE_SPACE_BYTES
    )
    for special_token in specials:
        for match in re.finditer(re.escape(special_token), texts.data):
            is_boundary[match.start() + 1 : match.end()] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _build_boundary_rules() -> tuple[bytes, bytes]:
    """Build lookup tables from byte to character class and from class pair to boundary flag."""
    class_table = bytearray(256)
    boundary_table = bytearray(256)
    charsets = (ascii_letters, digits, punctuation, "'", whitespace)
    for char_class, characters in zip(
        (_LETTER, _DIGIT, _MARK, _APOSTROPHE, _SPACE), charsets
    ):
        for byte in characters.encode():
            class_table[byte] = char_class
    boundary_transitions = {
        _LETTER: (_DIGIT, _MARK, _APOSTROPHE, _SPACE),
        _DIGIT: (_LETTER, _MARK, _APOSTROPHE, _SPACE),
        _MARK: (_LETTER, _DIGIT, _SPACE),
        _APOSTROPHE: (_DIGIT, _SPACE),
    }
    for prev_class, next_classes in boundary_transitions.items():
        for next_class in next_classes:
            boundary_table[prev_class * len(_KINDS) + next_class] = True
    return bytes(class_table), bytes(boundary_table)


def _byte_bpe_special_tokens(content: bytes) -> list[bytes] | None:
    """Return the added tokens, or None if :func:`pretoken_bounds` does not support the tokenizer."""
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if config.get("normalizer") or any(
        pre_tokenizer.get(key) != expected[key] for key in expected
    ):
        return None
    if any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    ):
        return None
    return [token["content"].encode() for token in added_tokens]


def _load_encoder(suffix: str, content: bytes) -> Encoder:
    if suffix == ".model":
        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(processor.encode(text.decode())) for text in texts]
    if suffix != ".json":
        raise ValueError(f"a tokenizer is a .json or .model file, not {suffix}")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[bytes]) -> list[int]:
        lengths = []
        for start in range(0, len(texts), _PRETOKENS_PER_BATCH):
            batch = [
                t.decode(errors="replace")
                for t in texts[start : start + _PRETOKENS_PER_BATCH]
            ]
            tokens = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths += np.bincount(
                np.array(tokens.word_ids, int), minlength=len(batch)
            ).tolist()
        return lengths

    return encode


def _summarise_pretokens(
    specials: Sequence[bytes], entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_pretokens(batch: pa.RecordBatch) -> pa.Table:
        texts = Texts.of(batch["text"])
        value_counts = binary_array(
            texts.data, pretoken_bounds(texts, specials)
        ).value_counts()
        counts = pa.table(value_counts.flatten(), ["piece", "count"])
        return counts.filter(
            pc.less_equal(pc.binary_length(counts["piece"]), _MAX_CACHED_PRETOKEN_BYTES)
        )

    return _top_k_summary(
        map(count_pretokens, split_batches(batches, "text", _MAX_BATCH_BYTES)), entries
    )


def _merge_summaries(
    entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flatten_summaries(batch: pa.RecordBatch) -> pa.Table:
        return pa.table(
            {"piece": batch["pieces"].flatten(), "count": batch["counts"].flatten()}
        )

    return _top_k_summary(map(flatten_summaries, batches), entries)


def _top_k_summary(
    count_tables: Iterable[pa.Table], entries: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the most frequent pre-tokens overall, or nothing if there are no tables."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("piece", use_threads=False)
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.sort_by([("count", "descending")]).slice(0, entries)

    buffer = []
    for table in count_tables:
        if sum(map(len, buffer)) > 4 * entries:
            buffer = [merge_top_k(buffer)]
        buffer.append(table)
    if buffer:
        columns = (column.combine_chunks() for column in merge_top_k(buffer).columns)
        list_arrays = [
            pa.ListArray.from_arrays([0, len(column)], column) for column in columns
        ]
        yield pa.record_batch(list_arrays, ["pieces", "counts"])


def _build_hash_table(
    pretokens: Sequence[bytes], lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build an open-addressing table of 9-byte slots: a 64-bit hash and a length (0 if empty)."""
    size = 2 * len(pretokens) + 1
    keys, values = [0] * size, bytearray(size)
    for key, length in zip(map(xxh3_64_intdigest, pretokens), lengths):
        slot = key % size
        while values[slot]:
            slot = (slot + 1) % size
        keys[slot], values[slot] = key, length
    return np.array(keys, np.uint64), np.frombuffer(values, np.uint8)


def _lookup_lengths(
    table: tuple[np.ndarray, np.ndarray], pretokens: Sequence[bytes]
) -> np.ndarray:
    """Return the token count of each pre-token, or 0 if it is not in the table."""
    keys, values = table
    hashes = np.fromiter(map(xxh3_64_intdigest, pretokens), np.uint64, len(pretokens))
    lengths = np.zeros(len(pretokens), np.int64)
    pending = np.arange(len(pretokens))
    slots = hashes % len(keys)
    while len(pending):
        is_hit = keys[slots] == hashes[pending]
        lengths[pending[is_hit]] = values[slots[is_hit]]
        is_collision = ~is_hit & (values[slots] > 0)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(keys)
    return lengths


def _count_batch_tokens(
    texts: Texts,
    specials: Sequence[bytes] | None,
    worker_state: dict,
    cache_entries: int,
) -> np.ndarray:
    bounds = (
        np.unique(texts.offsets)
        if specials is None
        else pretoken_bounds(texts, specials)
    )
    pretokens = binary_array(texts.data, bounds).dictionary_encode()
    distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
    lengths = _lookup_lengths(worker_state["table"], distinct)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = _get_cached_lengths(
        distinct[misses].tolist(), worker_state, cache_entries
    )
    return run_sums(
        lengths[pretokens.indices.to_numpy()], np.searchsorted(bounds, texts.offsets)
    )


def _get_cached_lengths(
    pretokens: list[bytes], worker_state: dict, cache_entries: int
) -> list[int]:
    """Return token counts from the worker's LRU cache, encoding any cache misses."""
    if "encoder" not in worker_state:
        worker_state["encoder"] = _load_encoder(*worker_state["file"])
    cache = worker_state["cache"]
    lengths = {pretoken: cache.pop(pretoken, None) for pretoken in pretokens}
    misses = [pretoken for pretoken, length in lengths.items() if length is None]
    lengths.update(zip(misses, worker_state["encoder"](misses)))
    cache.update(
        entry
        for entry in lengths.items()
        if len(entry[0]) <= _MAX_CACHED_PRETOKEN_BYTES
    )
    for lru_key in list(islice(cache, max(0, len(cache) - cache_entries))):
        del cache[lru_key]
    return list(lengths.values())
