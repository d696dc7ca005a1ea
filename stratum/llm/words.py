"""Hashes of the words of whole text columns, by array operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_ODD = 0x9E3779B97F4A7C15
#: What each byte adds to its word's hash, before its place counts; nothing for white space.
_TERMS = (LOWER.astype(np.uint64) + np.uint64(0x51)) * np.uint64(0xD6E8FEB86659FD93)
_TERMS ^= _TERMS >> np.uint64(32)
_TERMS[BLANK] = 0


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the number of words of each text.

    Words are what white space separates; A-Z count as a-z.  A null text has none.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(column), np.int64)
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    blank = BLANK[text]
    first = np.ones(len(text), bool)
    first[1:] = blank[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(text))]
    first[inner] = True  # a text's first word may follow another text directly
    starts = np.flatnonzero(first & ~blank)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(column), np.int64)
    before = np.concatenate([np.zeros(starts[0], np.int64), np.repeat(starts, np.diff(starts, append=len(text)))])
    place = np.arange(len(text), dtype=np.int64) - before
    powers = np.full(int(place.max()) + 1, _ODD, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    terms = _TERMS[text]
    terms *= powers[place]
    counts = np.diff(np.searchsorted(starts, offsets))
    return mixed(np.add.reduceat(terms, starts)), counts
