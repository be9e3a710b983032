"""Words of Arrow text columns as spans and 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and carriage return,
i.e. ``[^\\x20\\x09-\\x0D]+``. Texts stay UTF-8 bytes; no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20)
_LETTER = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base."""
    global _powers
    if len(_powers) < n:
        factors = np.full(max(n, 4096), _BASE)
        factors[0] = 1
        _powers = np.cumprod(factors)
    return _powers[:n]


def text_blocks(column: pa.Array, block_bytes: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into slices of about ``block_bytes``; yields (first row, slice).

    Null counts as empty text. A longer text forms a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(column):
        base = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, base + block_bytes, "right")))
        yield row, column.slice(row, stop - row)
        row = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column without nulls, and where each text starts (and the end)."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    at = at.astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of non-empty, ascending, disjoint byte spans."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    letters = data[place + np.repeat(starts, lengths)]
    terms = _LETTER[letters] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


@dataclass
class Words:
    """Words of some texts: bytes, word spans, and the first word of each text (and the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, at = text_bytes(column)
        if not len(data):
            none = np.zeros(0, np.int64)
            return cls(data, none, none, np.zeros(len(column) + 1, np.int64))
        solid = ~BLANK[data]
        before = np.concatenate([[False], solid[:-1]])
        before[at[:-1][at[:-1] < len(data)]] = False
        after = np.concatenate([solid[1:], [False]])
        after[at[1:][at[1:] > 0] - 1] = False
        starts = np.flatnonzero(solid & ~before)
        return cls(data, starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, at))

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def window_hashes(words: np.ndarray, size: int, multiplier: int = 0xD1342543DE82EF95) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive word hashes, across text ends too."""
    n = max(len(words) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(size if n else 0):
        total *= np.uint64(multiplier)
        total += words[i: i + n]
    return mix(total)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie within one text; as long as ``window_hashes`` of the same words."""
    n = int(first[-1])
    inside = np.zeros(n + 1, np.int64)
    stops = np.maximum(first[1:] - size + 1, first[:-1])
    np.add.at(inside, first[:-1], 1)
    np.add.at(inside, stops, -1)
    return np.cumsum(inside[:max(n - size + 1, 0)]) > 0
