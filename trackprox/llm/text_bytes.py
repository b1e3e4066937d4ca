"""Words, hashes and sliding windows of whole text columns, computed on Arrow buffers.

A task gets Arrow batches from Spark. The functions here treat the texts of a batch as one byte
array, so splitting and hashing words costs a few array operations per batch instead of a Python
step per word. Word hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text handled at once; it bounds a task's memory, longer single texts go alone.
SLICE_BYTES = 1 << 21

_BYTE = np.arange(256)
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: Bytes of words between white space, and of words of letters and digits; bytes of non-ASCII
#: characters belong to words in both.
NOT_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
LETTER_OR_DIGIT = ((_BYTE >= 0x80) | ((_BYTE >= 0x30) & (_BYTE <= 0x39))
                   | ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)))

_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of a batch in order. Text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hash))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(
            zero_copy_only=False).astype(np.int64) + 1)
        at = 0
        while at < len(size):
            used = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, used + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a line feed after each, and where each text begins (one
    more entry than texts). A null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    lines = pc.binary_join_element_wise(texts, *(pa.scalar(x, texts.type) for x in ("", "\n")))
    at = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    data = lines.buffers()[2]
    if data is None or not len(lines):
        return np.zeros(0, np.uint8), np.zeros(len(lines) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xA24BAED4963EE407)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``start`` to ``end``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def words_of(column: pa.Array, members: np.ndarray) -> Words:
    """The words of a text column, A-Z lower-cased: longest runs of bytes in ``members``."""
    data, bounds = joined(column)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = members[data]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    return Words(hash_spans(data, start, end), start, end, np.searchsorted(start, bounds))


def gram_hashes(words: np.ndarray, size: int, at: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``size`` words from each index in ``at`` (default: from every index with
    that many words left in the batch; texts are not told apart)."""
    if at is None:
        at = slice(0, max(0, len(words) - size + 1))
        part = lambda j: words[j:j + at.stop]
    else:
        part = lambda j: words[at + j]
    total = part(0) * _STEP
    for j in range(1, size):
        total = (total + part(j)) * _STEP
    return mix(total + np.uint64(size))


def sliding(values: np.ndarray, width: int, take=np.minimum) -> np.ndarray:
    """The minimum (or another ``take``) of each ``width`` neighbouring values."""
    done = 1
    out = values
    while done < width:
        step = min(done, width - done)
        out = take(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out


def per_text(counts: np.ndarray, values: dict[str, pa.Array]) -> pa.Array:
    """A list column with ``counts[i]`` structs for text ``i``, taken in order from ``values``."""
    at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(at, pa.StructArray.from_arrays(
        list(values.values()), list(values)))


class Tally:
    """Sums of counts by key within a task."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        self.parts.append((keys, np.ones(len(keys), np.int64) if counts is None else counts))
        self.size += len(keys)
        if self.size > 1 << 22:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts or [(np.zeros(0, np.uint64),
                                                                      np.zeros(0, np.int64))]))
        order = np.argsort(keys)
        keys = keys[order]
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        keys, counts = keys[begin], np.add.reduceat(counts[order], begin) if len(keys) else counts
        self.parts, self.size = [(keys, counts)], 0
        return keys, counts


def with_columns(df: DataFrame, columns: str) -> str:
    """The schema of ``df`` with more ``columns``, for functions that add some to a batch."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), columns])
