"""Scoring texts with an n-gram language model that is kept in sharded tries.

The model is too large for one machine, so it is dealt into shards by the first
word of each n-gram, and texts into blocks.  A shard has a range of the words'
hashes, so its n-grams stand together in a block's sorted ones.  A block asks
each shard for the n-grams that it holds, together with how often its own texts
for learning have them.  The shard adds these counts up into a trie, answers
every block from it, and the blocks score their texts.

A trie has one level of sorted integers in Elias-Fano form for each length of
n-gram: words, their successors, the successors of these pairs, and so on.  A
pointer per n-gram, in the same form, says where its successors begin.  Each
successor is stored relative to its context, so all of a level form one sorted
sequence and one search finds the successor of a context.  Probabilities are
quantised to 16 bits.  The levels are memory-mapped while questions are answered.

With c for counts of learning tokens, n for the successors that a context h was
seen with, h' for h without its first word, and d for the discount:

    p(w | h) = max(c(h w) - d, 0) / c(h) + d n / c(h) p(w | h')

A context that was never seen leaves all to the shorter one; the longest at a
text's start is one end and the words after it.  ``p(w)`` gives
unknown words, together, the share that words seen once have.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.arrow import row_groups
from stratum.llm.elias_fano import EliasFano
from stratum.llm.words import word_hashes
from stratum.session import fresh_location

#: Bytes of text in a block.
BLOCK_BYTES = 12_000_000
#: Words of the longest n-grams.
ORDER = 3
DISCOUNT = 0.75
#: Steps of a power of ten in which probabilities are stored.
STEPS = 8000
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, in a row, and how many each text has."""
    found, sizes = [], []
    for part in row_groups(iter([pa.record_batch([column], names=["text"])]), "text", 1 << 22):
        words, counts = word_hashes(part["text"])
        found.append(np.insert(words, np.cumsum(counts), END))
        sizes.append(counts + 1)
    return np.concatenate(found), np.concatenate(sizes)


def quantise(p: np.ndarray) -> np.ndarray:
    """Codes of probabilities; 0 stands for 0."""
    with np.errstate(divide="ignore"):
        steps = np.where(p > 0, 65535 + np.log10(p) * STEPS, 0)
    return np.clip(np.rint(steps), 0, 65535).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    every = 10.0 ** ((np.arange(65536.0) - 65535) / STEPS)
    every[0] = 0
    return every[codes]


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and the place of each element among them.

    The elements' numbers are sorted as the lower bits of their keys, which is
    much faster than to sort numbers by key.  If the keys leave too few bits
    free, their own lowest give way; where that puts keys out of order, they are
    sorted plainly.
    """
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    bits = len(keys).bit_length()
    cut = max(0, int(keys.max()).bit_length() + bits - 64)
    numbered = (keys >> np.uint64(cut)) << np.uint64(bits)
    numbered |= np.arange(len(keys), dtype=np.uint64)
    numbered.sort()
    order = (numbered & np.uint64((1 << bits) - 1)).astype(np.int64)
    ordered = keys[order] if cut else numbered >> np.uint64(bits)
    del numbered
    if cut and (ordered[1:] < ordered[:-1]).any():
        return np.unique(keys, return_inverse=True)
    new = np.append(True, ordered[1:] != ordered[:-1])
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


class BlockGrams:
    """The distinct n-grams of a block's tokens, for each length up to ``order``.

    ``grams[k]`` says which n-gram of k + 1 words ends at each token; ends of
    texts stand before a text's first word.  Those of two words and more are in
    order of ``prefix``, the place of the n-gram without its last word, and
    ``last`` is the place of that word.  ``sizes[k]`` is their number.
    """

    def __init__(self, found: np.ndarray, sizes: np.ndarray, order: int):
        starts = np.cumsum(sizes) - sizes
        self.words, place = distinct_keys(np.append(found, END))
        bits = np.uint64(len(self.words).bit_length())
        self.grams, self.prefix, self.last, self.sizes = [place[:-1]], [None], [None], [len(self.words)]
        before = place  # its last element is the n-gram of ends alone
        for _ in range(1, order):
            context = np.roll(before[:-1], 1)
            context[starts] = before[-1]
            keys = (np.append(context, before[-1]).astype(np.uint64) << bits) | place.astype(np.uint64)
            keys, before = distinct_keys(keys)
            self.grams.append(before[:-1])
            self.prefix.append((keys >> bits).astype(np.int64))
            self.last.append((keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
            self.sizes.append(len(keys))

        self.at = np.arange(len(found)) - np.repeat(starts, sizes)

    def counts(self, learnt: np.ndarray) -> list[np.ndarray]:
        """How often the chosen tokens end each n-gram; those with more than one end before the first word don't count."""
        return [
            np.bincount(gram[learnt & (self.at >= k - 1)], minlength=size).astype("<u4")
            for k, (gram, size) in enumerate(zip(self.grams, self.sizes))
        ]

    def shards(self, number: int) -> list[list[slice]]:
        """For each shard, where its n-grams of each length stand."""
        shard = ((self.words >> np.uint64(32)) * np.uint64(number)) >> np.uint64(32)
        bounds = [np.searchsorted(shard, np.arange(number + 1, dtype=np.uint64))]
        for prefix in self.prefix[1:]:
            bounds.append(np.searchsorted(prefix, bounds[-1]))
        return [[slice(int(x[k]), int(x[k + 1])) for x in bounds] for k in range(number)]


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, one after another, with their sizes before them."""
    data = b"".join(x.tobytes() for x in arrays)
    return np.array([x.nbytes for x in arrays], "<i8").tobytes() + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: pa.Scalar, *kinds: str) -> list[np.ndarray]:
    buffer = data.as_buffer()
    sizes = np.frombuffer(buffer, "<i8", len(kinds))
    at = np.append(0, np.cumsum(sizes))
    whole = pa.decompress(buffer[8 * len(kinds) :], int(at[-1]), codec="zstd")
    return [np.frombuffer(whole[int(a) : int(b)], kind) for a, b, kind in zip(at, at[1:], kinds)]


class ShortCodes:
    """Two bytes instead of five for the commonest words, as successors in messages.

    ``words`` are their hashes, the commonest first.  A successor is 40 bits of
    its word's hash; the last code says that these follow in an array of their
    own.  Bytes of codes are kept apart, which compresses better.
    """

    KINDS = ("u1", "u1", "<u4", "u1")
    OTHER = (1 << 16) - 1

    def __init__(self, words: np.ndarray):
        self.ends = words >> np.uint64(24)
        self.order = np.argsort(words)
        self.sorted = words[self.order]

    def of(self, words: np.ndarray) -> np.ndarray:
        """The code of each word."""
        if not len(self.sorted):
            return np.full(len(words), self.OTHER, np.uint16)
        at = np.minimum(np.searchsorted(self.sorted, words), len(self.sorted) - 1)
        return np.where(self.sorted[at] == words, self.order[at], self.OTHER).astype(np.uint16)

    def arrays(self, codes: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        rare = ends[codes == self.OTHER]
        return [(codes >> 8).astype("u1"), codes.astype("u1"), rare.astype("<u4"), (rare >> np.uint64(32)).astype("u1")]

    def successors(self, high: np.ndarray, low: np.ndarray, rare: np.ndarray, rare_high: np.ndarray) -> np.ndarray:
        codes = (high.astype(np.uint16) << 8) | low
        ends = np.append(self.ends, np.uint64(0))[np.minimum(codes, len(self.ends))]
        ends[codes == self.OTHER] = rare.astype(np.uint64) | (rare_high.astype(np.uint64) << np.uint64(32))
        return ends


class Trie:
    """A shard of the model: words with their counts, and a level of successors for each further word."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, folder: str):
        self.folder = folder
        self.least = words[0] if len(words) else np.uint64(0)
        self.words = self._mapped("words", EliasFano.of((words - self.least) >> np.uint64(1)))
        self.counts = counts
        self.levels: list[tuple[EliasFano, EliasFano, np.ndarray, np.ndarray]] = []

    def _mapped(self, name: str, coded: EliasFano) -> EliasFano:
        return EliasFano({key: self._file(f"{name}-{key}", array) for key, array in coded.arrays.items()})

    def _file(self, name: str, array: np.ndarray) -> np.ndarray:
        path = os.path.join(self.folder, f"{name}.npy")
        np.save(path, array)
        return np.load(path, mmap_mode="r" if array.size else None)

    def add_level(self, contexts: int, first: np.ndarray, last: np.ndarray, seen: np.ndarray) -> None:
        """Add the successors of the level above, which has so many ``contexts``.

        ``first`` is the place of the context there, ``last`` 40 bits of the
        successor; both sorted.  ``seen`` counts the whole n-grams.
        """
        starts = np.searchsorted(first, np.arange(contexts + 1))
        total = np.bincount(first, seen, contexts)
        spare = np.where(total > 0, np.minimum(1.0, DISCOUNT * np.diff(starts) / np.maximum(total, 1)), 1.0)
        k = len(self.levels)
        self.levels.append((
            self._mapped(f"starts{k}", EliasFano.of(starts)),
            self._mapped(f"successors{k}", EliasFano.of((first.astype(np.uint64) << np.uint64(40)) | last)),
            self._file(f"spare{k}", quantise(spare)),
            self._file(f"values{k}", quantise((seen - DISCOUNT) / np.maximum(total, 1)[first])),
        ))

    def find_words(self, words: np.ndarray) -> np.ndarray:
        """Places of words that the trie holds."""
        return self.words.find((words - self.least) >> np.uint64(1))

    def find(self, level: int, contexts: np.ndarray, sizes: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Place of each successor; -1 where it, or its context, isn't there.

        ``sizes`` says how many of ``last`` are asked for after each context.
        The pointers are read once a context; one without successors needs no search.
        """
        starts, successors = self.levels[level][:2]
        known = np.flatnonzero(contexts >= 0)
        followed = np.zeros(len(contexts), bool)
        followed[known] = starts.at(contexts[known]) < starts.at(contexts[known] + 1)
        asked = np.flatnonzero(np.repeat(followed, sizes))
        context = np.repeat(contexts[followed], sizes[followed]).astype(np.uint64)
        found = np.full(len(last), -1, np.int64)
        found[asked] = successors.find_equal((context << np.uint64(40)) | last[asked])
        return found

    def spare(self, level: int, contexts: np.ndarray) -> np.ndarray:
        """Code of what each context leaves to the shorter one; all of it where the context isn't there."""
        return _at(self.levels[level][2], contexts, 65535)

    def codes(self, level: int, places: np.ndarray) -> np.ndarray:
        return _at(self.levels[level][3], places, 0)


def _at(values: np.ndarray, places: np.ndarray, otherwise: int) -> np.ndarray:
    if not len(values):
        return np.full(len(places), otherwise, np.uint16)
    return np.where(places >= 0, values[np.maximum(places, 0)], otherwise).astype(np.uint16)


def distinct_grams(parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted contexts and successors that were seen, each once, with the sum of their counts.

    Each part has contexts, successors and counts.  Both of the former go into
    one integer at once, as a shard's n-grams take most of a task's memory.
    """
    keys, seen = [], []
    for first, last, counts in parts:
        keep = np.flatnonzero((counts > 0) & (first >= 0))
        keys.append((first[keep].astype(np.uint64) << np.uint64(40)) | last[keep])
        seen.append(counts[keep])
    keys, seen = np.concatenate(keys), np.concatenate(seen)
    order = np.argsort(keys)
    keys, seen = keys[order], seen[order]
    del order
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sums = np.add.reduceat(seen, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    keys = keys[starts]
    return (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1), sums


def score_texts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text: ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``texts`` has ``id``, ``text`` and ``learn``, which says whether the model
    learns from the row (null: no).  Tokens are words, A-Z as a-z, and one end
    per text; a null text has only that.  ``base_score`` is that of single
    words with one added to each count.  Repeated rows count each.  ``order``, 2
    or more, is the number of words in the longest n-grams.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    size = int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    blocks = size // BLOCK_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in row_groups(batches, "text", 1 << 22):
            held.append(tokens(batch["text"])[0])
            if sum(map(len, held)) > 1 << 22:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    counts = texts.where("learn").select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    path = fresh_location(texts.sparkSession, "word-counts")
    counts.write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    total, distinct, once = (int(x or 0) for x in counts.agg(F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first())
    # 65,535 words at most, half a megabyte.
    common = counts.orderBy(F.desc("n"), "word").limit(ShortCodes.OTHER).select("word").toArrow()["word"].to_numpy().view(np.uint64)

    dealt = texts.select(
        F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks)).cast("int").alias("block"), "id", "text",
        F.coalesce("learn", F.lit(False)).alias("learn"),
    )

    def ask(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found, sizes = tokens(table["text"].combine_chunks())
        block = BlockGrams(found, sizes, order)
        counts = block.counts(np.repeat(table["learn"].to_numpy(), sizes))
        short = ShortCodes(common)
        last, codes = block.words >> np.uint64(24), short.of(block.words)
        successors = [np.bincount(prefix, minlength=above).astype("<u4") for prefix, above in zip(block.prefix[1:], block.sizes)]
        rows = []
        for mine in block.shards(blocks):
            parts = [block.words[mine[0]], counts[0][mine[0]]]
            for level in range(1, order):
                ends = block.last[level][mine[level]]
                parts += [successors[level - 1][mine[level - 1]], *short.arrays(codes[ends], last[ends]), counts[level][mine[level]]]
            rows.append(packed(*parts))
        number = table["block"][0].as_py()
        return pa.table({"shard": pa.array(range(blocks), pa.int32()), "block": pa.array([number] * blocks, pa.int32()), "asked": pa.array(rows, pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        short = ShortCodes(common)
        asked = [unpacked(x, "<u8", "<u4", *["<u4", *short.KINDS, "<u4"] * (order - 1)) for x in table["asked"]]
        words, place = distinct_keys(np.concatenate([x[0] for x in asked]))
        counts = np.bincount(place, np.concatenate([x[1] for x in asked]), len(words)).astype(np.int64)
        replies = [[] for _ in asked]
        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(words, counts, folder)
            places = [trie.find_words(x[0]) for x in asked]
            for reply, at in zip(replies, places):
                reply.append(trie.counts[at])
            size = len(words)
            for level in range(order - 1):
                parts = [x[2 + 6 * level : 8 + 6 * level] for x in asked]
                last = [short.successors(*part[1:5]) for part in parts]
                grams = distinct_grams((np.repeat(at, part[0]), ends, part[5]) for at, ends, part in zip(places, last, parts))
                trie.add_level(size, *grams)
                size = len(grams[0])
                del grams
                for k, reply in enumerate(replies):
                    reply.append(trie.spare(level, places[k]))
                    places[k] = trie.find(level, places[k], parts[k][0], last[k])
                    reply.append(trie.codes(level, places[k]))
            del trie
        replies = [packed(*reply) for reply in replies]
        return pa.table({"block": table["block"], "shard": table["shard"], "answered": pa.array(replies, pa.binary())})

    known_share = 1 - once / total if total else 0.0

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        found, sizes = tokens(texts["text"].combine_chunks())
        block = BlockGrams(found, sizes, order)
        shards = block.shards(blocks)
        counts = np.zeros(len(block.words), np.int64)
        spare = [np.zeros(size, np.uint16) for size in block.sizes[:-1]]
        codes = [np.zeros(size, np.uint16) for size in block.sizes[1:]]
        for k, data in zip(answers["shard"].to_pylist(), answers["answered"]):
            parts = unpacked(data, "<i8", *["<u2", "<u2"] * (order - 1))
            mine = shards[k]
            counts[mine[0]] = parts[0]
            for level in range(order - 1):
                spare[level][mine[level]], codes[level][mine[level + 1]] = parts[1 + 2 * level], parts[2 + 2 * level]
        base = np.log10((counts + 1) / (total + distinct + 1))
        chance = np.where(counts > 0, counts / max(1, total) * known_share, max(once, 1) / max(1, total))[block.grams[0]]
        for level in range(order - 1):
            gram = block.grams[level + 1]
            chance = restore(codes[level])[gram] + restore(spare[level])[block.prefix[level + 1]][gram] * chance
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "id": texts["id"], "n_tokens": pa.array(sizes), "n_known": np.add.reduceat((counts > 0)[block.grams[0]].astype(np.int64), starts),
            "train_tokens": pa.array(np.full(len(sizes), total)), "base_score": np.add.reduceat(base[block.grams[0]], starts),
            "score": np.add.reduceat(np.log10(chance), starts),
        })

    answers = (
        dealt.groupBy("block").applyInArrow(ask, "shard int, block int, asked binary")
        .groupBy("shard").applyInArrow(answer, "block int, shard int, answered binary")
    )
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, columns)


def held_out(ids: Column) -> Column:
    """Whether a document is kept from learning: the checksum of its id leaves 2 when divided by 7."""
    return F.crc32(ids.cast("string").cast("binary")) % 7 == 2


def document_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model learnt from those that aren't held out."""
    told = docs.select(F.col("doc_id").alias("id"), "text", (~held_out(F.col("doc_id"))).alias("learn"))
    return score_texts(told).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
