"""Counting quotient filters: compact, lossless counters of keys that consist of several 64-bit numbers.

An invertible permutation spreads keys evenly. The top bits of a permuted key, its quotient, say where it
stands and are not stored; the rest, its remainder, is stored in full, so every key can be read back.
Filters are kept sorted, which lets two of them be merged in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paddock.llm.words import mix

QUOTIENT_BITS = 16
_REMAINDER_BYTES = 6
_FOLD = np.uint64(0xD1342543DE82EF95)


def _unshift(x: np.ndarray, bits: int) -> np.ndarray:
    """Undo ``x ^ (x >> bits)``."""
    result = x
    for _ in range(64 // bits):
        result = x ^ (result >> np.uint64(bits))
    return result


def unmix(x: np.ndarray) -> np.ndarray:
    """The numbers that ``mix`` turns into ``x``."""
    x = _unshift(x, 31) * np.uint64(pow(0x94D049BB133111EB, -1, 2**64))
    x = _unshift(x, 27) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 2**64))
    return _unshift(x, 30)


def _folded(rest: list[np.ndarray]) -> np.ndarray:
    total = np.uint64(0)
    for number in rest:
        total = (total ^ number) * _FOLD
        total ^= total >> np.uint64(32)
    return total


def permuted(key: list[np.ndarray]) -> list[np.ndarray]:
    """Keys, as one array per number, with the first number turned into a hash of all of them."""
    return [mix(key[0] ^ _folded(key[1:])), *key[1:]]


def unpermuted(key: list[np.ndarray]) -> list[np.ndarray]:
    return [unmix(key[0]) ^ _folded(key[1:]), *key[1:]]


@dataclass
class QuotientFilter:
    """Distinct permuted keys in ascending order of their first number, with their counts."""

    key: list[np.ndarray]
    counts: np.ndarray

    @classmethod
    def of(cls, key: list[np.ndarray], counts: np.ndarray) -> QuotientFilter:
        """Count permuted keys that may repeat."""
        order = np.argsort(key[0], kind="stable")  # merges parts that are sorted already
        key = [k[order] for k in key]
        same_hash = key[0][1:] == key[0][:-1]
        same = np.logical_and.reduce([same_hash, *(k[1:] == k[:-1] for k in key[1:])])
        if (same != same_hash).any():  # different keys with equal hashes: sort by all numbers
            again = np.lexsort(key[::-1])
            order, key = order[again], [k[again] for k in key]
            same = np.logical_and.reduce([k[1:] == k[:-1] for k in key])
        opens = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else np.zeros(0, np.int64)
        total = np.add.reduceat(counts[order], opens) if len(opens) else np.zeros(0, np.int64)
        return cls([k[opens] for k in key], total.astype(np.int64))

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.of([np.concatenate(k) for k in zip(*(f.key for f in filters))],
                      np.concatenate([f.counts for f in filters]))

    def __len__(self) -> int:
        return len(self.counts)

    def ranges(self, bits: int) -> list[tuple[int, QuotientFilter]]:
        """The filter cut by the first ``bits`` bits of the quotient; ranges without keys are left out."""
        number = (self.key[0] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(self), np.int64)
        cuts = [*np.flatnonzero(np.diff(number, prepend=-1)), len(self)]
        return [(int(number[a]), QuotientFilter([k[a:b] for k in self.key], self.counts[a:b]))
                for a, b in zip(cuts, cuts[1:])]

    def to_bytes(self, range_bits: int) -> bytes:
        """Run length of each quotient, remainders, and counts: a byte each, large ones apart."""
        quotients = 1 << (QUOTIENT_BITS - range_bits)
        quotient = (self.key[0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64) & (quotients - 1)
        first = np.ascontiguousarray(self.key[0]).view(np.uint8).reshape(-1, 8)[:, :_REMAINDER_BYTES]
        parts = [np.array([len(self)]), np.bincount(quotient, minlength=quotients).astype(np.uint32), first, *self.key[1:],
                 np.minimum(self.counts, 255).astype(np.uint8), self.counts[self.counts >= 255]]
        return b"".join(p.tobytes() for p in parts)

    @classmethod
    def from_bytes(cls, data: bytes, range_number: int, range_bits: int, numbers: int) -> QuotientFilter:
        quotients = 1 << (QUOTIENT_BITS - range_bits)
        n, at = int(np.frombuffer(data, np.int64, 1)[0]), 8
        runs = np.frombuffer(data, np.uint32, quotients, at)
        at += 4 * quotients
        first = np.zeros((n, 8), np.uint8)
        first[:, :_REMAINDER_BYTES] = np.frombuffer(data, np.uint8, n * _REMAINDER_BYTES, at).reshape(n, -1)
        at += n * _REMAINDER_BYTES
        quotient = np.repeat(np.arange(quotients, dtype=np.uint64) + np.uint64(range_number * quotients), runs)
        key = [first.view(np.uint64).ravel() | quotient << np.uint64(64 - QUOTIENT_BITS)]
        for _ in range(numbers - 1):
            key.append(np.frombuffer(data, np.uint64, n, at))
            at += 8 * n
        counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
        counts[counts == 255] = np.frombuffer(data, np.int64, offset=at + n)
        return cls(key, counts)
