"""Executor-side helpers for slicing, tokenizing and hashing Arrow batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multiplicative hashing constant: the odd integer nearest to 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """Texts in a contiguous byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def translated(self, table: bytes) -> "Texts":
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )


class Words:
    """The words in a batch of texts, tokenized on ASCII whitespace.

    Word ``k`` is ``data[starts[k]:ends[k]]``. The words of text ``i`` start at index ``offsets[i]``.
    """

    def __init__(self, texts: Texts):
        self.data = texts.data
        self._inside = is_word_byte = (self.data != 32) & (
            (self.data < 9) | (self.data > 13)
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def values(self) -> pa.Array:
        return binary_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes, for fast prefiltering."""
        windows = uint64_windows(self.data)
        lengths = self.ends - self.starts
        prefix = windows[self.starts] >> (8 * np.maximum(8 - lengths, 0)).astype(
            np.uint64
        )
        suffix = np.where(lengths > 8, windows[np.maximum(self.ends - 8, 0)], 0)
        return mix64(prefix + mix64(suffix + lengths.astype(np.uint64)))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into row slices of about ``max_bytes`` each, to bound memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], max_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``batch_size`` rows, without splitting a group."""
    pending = []
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            chunk = batch.slice(start, batch_size)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The offsets must span all of ``values``."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, which preserves sort order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so any subset of the output bits can be used as a hash."""
    values = values ^ (values >> 32)
    values *= _GOLDEN_RATIO_64
    values ^= values >> 29
    values *= _GOLDEN_RATIO_64
    return values


def rolling_hashes(hashes: np.ndarray, length: int, width: int = 1) -> np.ndarray:
    """Hash each window of ``length`` symbols, given the hashes of all ``width``-symbol windows."""
    while width < length:
        step = min(width, length - width)
        hashes = hashes[:-step] * pow(_GOLDEN_RATIO_64, width, 2**64) + hashes[step:]
        width += step
    return hashes
