"""Sorted integers in little space, with fast look-up of many at once."""

from __future__ import annotations

import numpy as np


#: For each byte, the places of its set bits, in order.
_SET_BITS = np.argsort(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") == 0, axis=1, kind="stable")
_SET_BITS = _SET_BITS.astype(np.uint8).ravel()
#: A word with the same byte eight times over.
_ONE, _TOP, _PAIRS, _FOURS, _HALVES = (np.uint64(byte * 0x0101010101010101) for byte in (0x01, 0x80, 0x55, 0x33, 0x0F))


def nth_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the set bit of each 64-bit word that has ``n`` others below it."""
    n = n.astype(np.uint64)
    sums = words - ((words >> np.uint64(1)) & _PAIRS)
    sums = (sums & _FOURS) + ((sums >> np.uint64(2)) & _FOURS)
    sums = ((sums + (sums >> np.uint64(4))) & _HALVES) * _ONE  # in each byte, the set bits up to its end
    shift = np.bitwise_count(((n * _ONE | _TOP) - sums) & _TOP).astype(np.uint64) << np.uint64(3)
    byte = (words >> shift) & np.uint64(255)
    n -= ((sums << np.uint64(8)) >> shift) & np.uint64(255)
    return (shift + _SET_BITS[(byte << np.uint64(3)) | n]).astype(np.int64)


class EliasFano:
    """A non-decreasing sequence: low bits stored as they are, high bits in unary.

    The unary part has a one for each value and a zero after each possible high
    part, so values with one high part stand together between two zeros.
    ``arrays`` can be written to files and memory-mapped again.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.size, self.shift = (int(x) for x in arrays["shape"])
        self.low, self.unary, self.before = (np.asarray(arrays[name]) for name in ("low", "unary", "before"))
        self.ones = np.arange(len(self.before)) * 64 - self.before

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        most = int(values[-1]) if len(values) else 0
        shift = max(0, (most // max(1, len(values))).bit_length() - 1)
        high = (values >> np.uint64(shift)).astype(np.int64)
        bits = np.zeros(-(-(len(values) + (most >> shift) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(len(values))] = 1
        unary = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.cumsum(64 - np.bitwise_count(unary).astype(np.int64))
        low = values & np.uint64((1 << shift) - 1)
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if shift <= 8 * np.dtype(k).itemsize)
        return cls({"shape": np.array([len(values), shift]), "low": low.astype(kind), "unary": unary, "before": np.append(0, zeros)})

    def _after_zero(self, count: np.ndarray) -> np.ndarray:
        """How many values stand before the zero of this number, counted from 1; 0 gives 0."""
        count = np.maximum(count, 0)
        real = np.maximum(count, 1)
        word = np.searchsorted(self.before, real, side="left") - 1
        place = nth_bit(~self.unary[word], real - self.before[word] - 1)
        return np.where(count > 0, word * 64 + place + 1 - count, 0)

    def _search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each value's successor, where the values with its high part end, and its low part."""
        values = np.asarray(values, np.uint64)
        last = int(self.before[-1])
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        beyond = high + 1 > last
        high = np.minimum(high, last - 1)
        low, stop = self._after_zero(high), np.minimum(self._after_zero(high + 1), self.size)
        wanted = (values & np.uint64((1 << self.shift) - 1)).astype(self.low.dtype)
        rest = np.flatnonzero(low < stop)
        start, end, part = low[rest], stop[rest], wanted[rest]
        while len(rest):  # few high parts have many values, so most searches end soon
            middle = (start + end) >> 1
            below = self.low[middle] < part
            start, end = np.where(below, middle + 1, start), np.where(below, end, middle)
            low[rest] = start
            more = np.flatnonzero(start < end)
            rest, start, end, part = rest[more], start[more], end[more], part[more]
        return np.where(beyond, self.size, np.minimum(low, self.size)), stop, wanted

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of the first element that is not below each value (its successor); the size if none is."""
        return self._search(values)[0]

    def find_equal(self, values: np.ndarray) -> np.ndarray:
        """Place of the first element that equals each value; -1 if none does."""
        if not self.size:
            return np.full(len(values), -1, np.int64)
        at, stop, wanted = self._search(values)
        return np.where((at < stop) & (self.low[np.minimum(at, self.size - 1)] == wanted), at, -1)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        word = np.searchsorted(self.ones, places, side="right") - 1
        high = word * 64 + nth_bit(self.unary[word], places - self.ones[word]) - places
        return (high.astype(np.uint64) << np.uint64(self.shift)) | self.low[places].astype(np.uint64)
