"""Word hashes of many texts at once, straight from their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

TEXT_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 5


@lru_cache
def _tables(letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, the same for both cases of A-Z, and
    which bytes lie between words: white space, or all ASCII but letters and
    digits."""
    values = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    if letters_only:
        space[[i for i in range(128) if not chr(i).isalnum()]] = True
    return values, space


@lru_cache(maxsize=2)
def _powers(count: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count - 1, base, np.uint64)]))


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first powers of an odd number modulo 2**64, or of its inverse."""
    size = max(TEXT_BYTES * 2, 1 << count.bit_length())
    return _powers(size, pow(BASE, -1, 1 << 64) if inverse else BASE)[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]``."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(len(values)))])
    return mixed((sums[ends] - sums[starts]) * powers(len(values) + 1, inverse=True)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.BinaryArray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts in turn: hash, first and last byte (from the start of
    the first text), and for each text the number of words before it, with the
    total at the end. White space is ASCII; the case of A-Z doesn't matter;
    null texts are empty. With ``letters_only`` other ASCII signs part words too."""
    texts = texts.fill_null(b"") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    values, space = _tables(letters_only)
    inside = np.concatenate([[False], ~space[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return sequence_hashes(values[data], starts, ends), starts, ends, np.searchsorted(starts, offsets)


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one have about a megabyte, or are one text."""
    for batch in batches:
        sizes = np.cumsum(batch.column(column).fill_null(b"").value_lengths().to_numpy()) if hasattr(
            batch.column(column), "value_lengths") else np.cumsum([len(x.as_py() or b"") for x in batch.column(column)])
        start = 0
        while start < batch.num_rows:
            used = int(sizes[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, used + TEXT_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end
