"""Counting quotient filters: compact, lossless tables of word runs and their counts.

A run of word numbers is packed into one to five 64-bit limbs and permuted so that
equal shares of all keys start with the same bits. The permutation can be undone.
A filter holds its keys in order: the first bits of a key (its quotient) only as the
number of keys that have them, the rest (its remainder) in full, and counts in one
byte where they fit. Filters of one shard merge in order, by adding equal keys' counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_ONE = np.uint64(1)


@dataclass(frozen=True)
class Runs:
    """How runs of ``length`` numbers below ``2**width`` become keys."""

    length: int
    width: int

    @property
    def per_limb(self) -> int:
        return min(64 // self.width, self.length)

    @property
    def limbs(self) -> int:
        return -(-self.length // self.per_limb)

    @property
    def bits(self) -> int:
        """Bits of a limb."""
        return self.per_limb * self.width

    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.bits) - 1)

    def _rest(self, keys: np.ndarray) -> np.ndarray:
        """A hash of all limbs but the first."""
        mixed = np.zeros(len(keys), dtype=np.uint64)
        for limb in range(1, self.limbs):
            mixed = (mixed ^ keys[:, limb]) * np.uint64(_ODD)
            mixed ^= mixed >> np.uint64(32)
        return mixed

    def pack(self, columns: list[np.ndarray]) -> np.ndarray:
        """Permuted keys, a row for each run; ``columns`` holds the runs' first numbers, second numbers and so on."""
        keys = np.zeros((len(columns[0]), self.limbs), dtype=np.uint64)
        for place, numbers in enumerate(columns):
            keys[:, place // self.per_limb] |= numbers.astype(np.uint64) << np.uint64(place % self.per_limb * self.width)
        first, half = keys[:, 0] + self._rest(keys), np.uint64((self.bits + 1) // 2)
        for _ in range(2):
            first = first * np.uint64(_ODD) & self._mask()
            first ^= first >> half
        keys[:, 0] = first
        return keys

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        """The runs behind permuted ``keys``, a row of numbers for each."""
        first, half = keys[:, 0].copy(), np.uint64((self.bits + 1) // 2)
        for _ in range(2):
            first ^= first >> half
            first = first * np.uint64(pow(_ODD, -1, 1 << 64)) & self._mask()
        limbs = keys.copy()
        limbs[:, 0] = (first - self._rest(keys)) & self._mask()
        number = np.uint64((1 << self.width) - 1)
        return np.stack([
            limbs[:, place // self.per_limb] >> np.uint64(place % self.per_limb * self.width) & number for place in range(self.length)
        ], axis=1).astype(np.int64)


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, and how often each occurs."""
    if not len(keys):
        return keys, np.zeros(0, dtype=np.int64)
    if keys.shape[1] == 1 and counts is None:
        keys = np.sort(keys, axis=0)
    else:
        order = np.argsort(keys[:, 0], kind="stable") if keys.shape[1] == 1 else np.lexsort(keys.T[::-1])
        keys = keys[order]
        counts = None if counts is None else counts[order]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    sums = np.diff(np.append(starts, len(keys))) if counts is None else np.add.reduceat(counts, starts)
    return keys[starts], sums


def _bytes_of(numbers: np.ndarray, size: int) -> bytes:
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _numbers_of(data: memoryview, count: int, size: int) -> np.ndarray:
    wide = np.zeros((count, 8), dtype=np.uint8)
    wide[:, :size] = np.frombuffer(data, dtype=np.uint8, count=count * size).reshape(count, size)
    return wide.reshape(-1).view("<u8")


def _layout(count: int, bits: int) -> tuple[int, int]:
    """Bits of the quotient and bytes of the first limb's remainder for ``count`` keys."""
    size = max(-(-(bits - count.bit_length()) // 8), 0)
    return max(bits - 8 * size, 0), size


def write(keys: np.ndarray, counts: np.ndarray, runs: Runs, shard_bits: int) -> bytes:
    """The filter of distinct keys in order, all of one shard: they agree in their first ``shard_bits`` bits."""
    bits = runs.bits - shard_bits
    quotient_bits, size = _layout(len(keys), bits)
    first = keys[:, 0] & np.uint64((1 << bits) - 1)
    held = np.bincount((first >> np.uint64(8 * size)).astype(np.int64) if size < 8 else np.zeros(len(keys), dtype=np.int64), minlength=1 << quotient_bits)
    kind = np.min_scalar_type(int(held.max()))
    large = counts >= 255
    parts = [
        np.array([len(keys), kind.itemsize, int(large.sum())], dtype="<u8").tobytes(),
        held.astype(kind).tobytes(),
        _bytes_of(first, size),
        *(_bytes_of(keys[:, limb], -(-runs.bits // 8)) for limb in range(1, runs.limbs)),
        np.where(large, 255, counts).astype(np.uint8).tobytes(),
        counts[large].astype("<u8").tobytes(),
    ]
    return b"".join(parts)


def read(data: bytes, runs: Runs, shard: int, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a written filter."""
    view, bits = memoryview(data), runs.bits - shard_bits
    count, itemsize, n_large = np.frombuffer(view, dtype="<u8", count=3).tolist()
    quotient_bits, size = _layout(count, bits)
    at = 24
    held = np.frombuffer(view[at:], dtype=f"<u{itemsize}", count=1 << quotient_bits)
    at += held.nbytes
    keys = np.empty((count, runs.limbs), dtype=np.uint64)
    quotients = np.repeat(np.arange(len(held), dtype=np.uint64), held.astype(np.int64))
    keys[:, 0] = _numbers_of(view[at:], count, size)
    if size < 8:
        keys[:, 0] |= quotients << np.uint64(8 * size)
    if shard_bits:
        keys[:, 0] |= np.uint64(shard) << np.uint64(bits)
    at += count * size
    for limb in range(1, runs.limbs):
        keys[:, limb] = _numbers_of(view[at:], count, -(-runs.bits // 8))
        at += count * -(-runs.bits // 8)
    counts = np.frombuffer(view[at:], dtype=np.uint8, count=count).astype(np.int64)
    counts[counts == 255] = np.frombuffer(view[at + count :], dtype="<u8", count=n_large).astype(np.int64)
    return keys, counts


def shard_starts(keys: np.ndarray, runs: Runs, shard_bits: int) -> np.ndarray:
    """Where each shard's keys start among ``keys`` in order, and the end."""
    if not shard_bits:
        return np.array([0, len(keys)])
    shards = keys[:, 0] >> np.uint64(runs.bits - shard_bits)
    return np.searchsorted(shards, np.arange((1 << shard_bits) + 1, dtype=np.uint64))
