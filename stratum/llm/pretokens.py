"""Token ids of whole text columns, a distinct word at a time.

Byte-level BPE tokenizers cut a text with the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and merge inside each match alone, so the ids of a match never depend on its
context.  ``WordTable`` finds the matches of a whole Arrow column with array
operations, looks each up by its 64-bit hash and asks the tokenizer only for
words it has not met before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: Characters handled at a time; keeps the work arrays small.
CHUNK_CHARS = 1 << 20


def character_classes() -> np.ndarray:
    """Class of every code point, as the split pattern sees it."""
    import regex

    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    every = "".join(map(chr, points))
    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            table[points[run.start() : run.end()]] = kind
    return table


def split_points(chars: np.ndarray, classes: np.ndarray, doc_starts: np.ndarray) -> np.ndarray:
    """Start of every match of the split pattern.

    ``chars`` are the code points of all documents in a row, ``doc_starts`` the
    first position of each document that has any.
    """
    n = len(chars)
    kind = classes[chars]
    starts = np.empty(n, bool)
    starts[0] = True
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    starts[doc_starts] = True
    first = np.zeros(n + 1, bool)
    first[doc_starts] = True
    first[n] = True

    # The last white space before a word is a match of its own, or joins the
    # word if it is a plain space.
    words = np.flatnonzero(starts[1:] & (kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:n]) + 1
    starts[words - 1] = True
    starts[words[chars[words - 1] == 0x20]] = False

    # 's 't 'm 'd and 're 've 'll where a match begins at the apostrophe.
    at = np.flatnonzero((chars == 0x27) & starts)
    at = at[~first[at + 1]]
    if len(at):
        one = chars[at + 1]
        two = np.where(first[np.minimum(at + 2, n)], 0, chars[np.minimum(at + 2, n - 1)])
        short = np.isin(one, [ord(x) for x in "stmd"])
        pair = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b))
        at, size = at[short | pair], np.where(short, 2, 3)[short | pair]
        starts[at + 1] = False
        rest = at + size
        inside = ~first[rest]
        starts[rest[inside & (kind[np.minimum(rest, n - 1)] == LETTER)]] = True
    return np.flatnonzero(starts)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordTable:
    """Ids of words met so far, in an open hash table over numpy arrays.

    ``encode_words`` maps a list of words to a list of id lists.  The table
    starts anew when it holds ``limit`` words, which bounds its memory and
    changes no result.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]], limit: int = 1 << 20):
        self.encode_words, self.limit = encode_words, limit
        self.classes = character_classes()
        self.powers = np.ones(64, np.uint64)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(4 * self.limit, np.uint64)
        self.rows = np.zeros(4 * self.limit, np.uint32)
        self.starts, self.sizes = np.zeros(self.limit, np.uint32), np.zeros(self.limit, np.uint32)
        self.pool = np.zeros(4 * self.limit, np.uint32)
        self.used = self.pool_used = 0

    def _hashes(self, chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sizes = np.diff(starts, append=len(chars))
        longest = int(sizes.max())
        if longest > len(self.powers):
            self.powers = np.full(longest * 2, 0x9E3779B97F4A7C15, np.uint64)
            self.powers[0] = 1
            self.powers = np.multiply.accumulate(self.powers)
        elif self.powers[1] == 1:
            self.powers[1:] = 0x9E3779B97F4A7C15
            self.powers = np.multiply.accumulate(self.powers)
        place = np.arange(len(chars), dtype=np.uint32) - np.repeat(starts.astype(np.uint32), sizes)
        terms = (chars + np.uint32(0x1F35)).astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
        terms ^= terms >> np.uint64(31)
        terms *= self.powers[place]
        return _mixed(np.add.reduceat(terms, starts)) | np.uint64(1)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot of each hash, and which were found."""
        mask = np.uint64(len(self.keys) - 1)
        slots = (hashes >> np.uint64(20)) & mask
        held = self.keys[slots]
        found = held == hashes
        left = np.flatnonzero(~found & (held != 0))
        while len(left):
            slots[left] = (slots[left] + np.uint64(1)) & mask
            held = self.keys[slots[left]]
            found[left] = held == hashes[left]
            left = left[(held != hashes[left]) & (held != 0)]
        return slots, found

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self.encode_words(words)
        sizes = np.fromiter(map(len, ids), np.uint32, len(ids))
        flat = np.fromiter((x for one in ids for x in one), np.uint32, int(sizes.sum()))
        if self.pool_used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(flat)), np.uint32)])
        self.pool[self.pool_used : self.pool_used + len(flat)] = flat
        rows = np.arange(self.used, self.used + len(words), dtype=np.uint32)
        self.sizes[rows] = sizes
        self.starts[rows] = self.pool_used + np.cumsum(sizes) - sizes
        self.used += len(words)
        self.pool_used += len(flat)
        left = np.arange(len(words))
        slots, _ = self._find(hashes)
        while len(left):  # of several words meant for one free slot, one gets it
            free = self.keys[slots[left]] == 0
            self.keys[slots[left[free]]] = hashes[left[free]]
            won = self.keys[slots[left]] == hashes[left]
            self.rows[slots[left[won]]] = rows[left[won]]
            left = left[~won]
            slots[left] = (slots[left] + np.uint64(1)) & np.uint64(len(self.keys) - 1)

    def encode(self, chars: np.ndarray, doc_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, and how many each document has."""
        if not len(chars):
            return np.zeros(0, np.uint32), np.zeros(len(doc_sizes), np.int64)
        ends = np.cumsum(doc_sizes)
        starts = split_points(chars, self.classes, (ends - doc_sizes)[doc_sizes > 0])
        hashes = self._hashes(chars, starts)
        slots, found = self._find(hashes)
        if not found.all():
            new = np.flatnonzero(~found)
            fresh, where = np.unique(hashes[new], return_index=True)
            if self.used + len(fresh) > self.limit:
                self._clear()
                fresh, where = np.unique(hashes, return_index=True)
                new = np.arange(len(hashes))
                if len(fresh) > self.limit:
                    self.limit = 1 << int(len(fresh)).bit_length()
                    self._clear()
            text = chars.astype("<u4", copy=False).tobytes().decode("utf-32-le", "surrogatepass")
            stops = np.append(starts[1:], len(chars))
            at = new[where]
            self._add(fresh, [text[a:b] for a, b in zip(starts[at].tolist(), stops[at].tolist(), strict=True)])
            slots, _ = self._find(hashes)
        rows = self.rows[slots]
        sizes = self.sizes[rows].astype(np.int64)
        total = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.starts[rows] - (total - sizes), sizes) + np.arange(total[-1])]
        through = np.append(0, total)[np.searchsorted(starts, ends)]
        return ids, np.diff(through, prepend=0)


def encoded_chunks(column: pa.Array, table: WordTable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of documents of about CHUNK_CHARS characters: the first one's row, all ids, ids per document.

    Null texts count as empty.
    """
    column = column.fill_null("")
    sizes = pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    chunk = np.cumsum(sizes) // CHUNK_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            text = "".join(column[a:b].to_pylist())
            chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            yield a, *table.encode(chars, sizes[a:b])
