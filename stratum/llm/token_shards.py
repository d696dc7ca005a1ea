"""Token ids in grammar-compressed shard files.

Documents are sorted by id, tokenized and written as shards of a few million
ids.  In each shard, frequent pairs of neighbouring ids are replaced by new
symbols, again and again (Re-Pair).  A shard holds the rules, how many ids each
rule expands to, and the remaining symbols, so a range of ids can be decoded
without expanding what comes before it.

File layout, integers big-endian in the header and little-endian after it:

    8 bytes  magic "TOKGRAM1"
    8 x 8    order, documents, ids, symbols, rules, first rule's symbol, bytes per symbol, unused
    arrays   document ids (int64), a byte for each that is null, ids per document (int64),
             rules' left and right symbols and expansion lengths (uint32), symbols
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.arrow import binary_column
from stratum.llm.files import read_files, write_bytes
from stratum.llm.pretokens import encoded_chunks
from stratum.llm.tokenizer import tokenizer_json, word_table
from stratum.session import fresh_location

MAGIC = b"TOKGRAM1"
HEADER = ">8s8q"
#: Symbols that fit into two bytes.
NARROW = 1 << 16
#: A pair must occur this often to be replaced; the smallest result of all rounds is kept.
#: A rule takes 12 bytes, so it pays from 7 symbols of two bytes, or 4 of four.
THRESHOLDS = (2048, 400, 64, 20, 12, 7, 7, 7, 7, 4, 4, 4, 4, 4)


def frequent_pairs(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs that occur ``least`` times, where they stand, and which pair stands there."""
    slots = pairs * np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(43)
    often = np.bincount(slots.view(np.int64), minlength=1 << 21) >= least  # a slot may count several pairs
    at = np.flatnonzero(often[slots])
    del slots  # as large as the pairs
    distinct, which, counts = np.unique(pairs[at], return_inverse=True, return_counts=True)
    kept = counts >= least
    number = np.cumsum(kept) - 1
    chosen = kept[which]
    return distinct[kept], at[chosen], number[which[chosen]]


def symbol_width(rules: np.ndarray, first: int) -> int:
    """Bytes that a symbol takes."""
    return 2 if first + len(rules) <= NARROW else 4


def stored_bytes(symbols: np.ndarray, rules: np.ndarray, first: int) -> int:
    return len(symbols) * symbol_width(rules, first) + 12 * len(rules)


def lasting_symbols(symbols: np.ndarray, pairs: np.ndarray) -> int:
    """How many symbols stand in no pair that can still be replaced; later rounds can't remove them either."""
    _, at, _ = frequent_pairs(pairs, THRESHOLDS[-1])
    replaceable = np.zeros(len(symbols), bool)
    replaceable[at] = replaceable[at + 1] = True
    return len(symbols) - int(replaceable.sum())


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Replace frequent pairs by new symbols: the symbols left, the rules, and the first new symbol.

    New symbols that fit into two bytes go to the most frequent pairs.  When none
    are left, wider ones are only tried if the result could still get smaller.
    """
    symbols = ids.astype(np.uint32)
    first = int(symbols.max()) + 1 if len(symbols) else 0
    rules = np.zeros((0, 2), np.uint32)
    smallest = symbols, rules
    for least in THRESHOLDS:
        if len(symbols) < 2:
            break
        pairs = symbols[:-1].astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= symbols[1:]
        room = NARROW - first - len(rules)
        if room == 0 and 4 * lasting_symbols(symbols, pairs) + 12 * len(rules) >= stored_bytes(*smallest, first):
            break
        found, at, which = frequent_pairs(pairs, least)
        if not len(found):
            continue
        # Of pairs that overlap, every second one counted from the left is replaced.
        begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))
        at, which = at[place % 2 == 0], which[place % 2 == 0]
        times = np.bincount(which, minlength=len(found))
        paid = times >= min(least, 7)  # others were taken by their neighbours
        if 0 < room < paid.sum():
            paid[np.argsort(-times, kind="stable")[room:]] = False
        at, which, found = at[paid[which]], (np.cumsum(paid) - 1)[which[paid[which]]], found[paid]
        symbols = symbols.copy()
        symbols[at] = first + len(rules) + which
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate([rules, np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)])
        if stored_bytes(symbols, rules, first) < stored_bytes(*smallest, first):
            smallest = symbols, rules  # not so where new symbols need more bytes each
    return *smallest, first


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule stands for; a rule refers to earlier rules only."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        parts = np.where(rules >= first, lengths[np.maximum(rules, first) - first] if len(rules) else 1, 1)
        new = parts.sum(1)
        if (new == lengths).all():
            return lengths.astype(np.uint32)
        lengths = new


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that a run of symbols stands for."""
    while len(rules):
        nested = symbols >= first
        if not nested.any():
            break
        ends = np.cumsum(nested + 1)
        out = np.empty(int(ends[-1]), np.uint32)
        out[ends - 1 - nested] = np.where(nested, rules[np.where(nested, symbols - first, 0), 0], symbols)
        out[ends[nested] - 1] = rules[symbols[nested] - first, 1]
        symbols = out
    return symbols


class Shard:
    """One shard file's content; ``decode`` reads any range of its ids."""

    def __init__(self, content: bytes):
        magic, self.order, docs, self.ids, symbols, rules, self.first, width, _ = struct.unpack_from(HEADER, content)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = struct.calcsize(HEADER)

        def array(kind: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, count, at)
            at += found.nbytes
            return found

        self.doc_ids, self.null_ids, self.sizes = array("<i8", docs), array("u1", docs), array("<i8", docs)
        self.rules = array("<u4", 2 * rules).reshape(-1, 2)
        self.lengths = array("<u4", rules)
        self.symbols = array(f"<u{width}", symbols).astype(np.uint32)
        each = np.ones(symbols, np.int64)
        nested = self.symbols >= self.first
        if rules:
            each[nested] = self.lengths[self.symbols[nested] - self.first]
        self.ends = np.cumsum(each)

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (not included) of the shard."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[a - 1]) if a else 0
        return expand(self.symbols[a : b + 1], self.rules, self.first)[start - before : stop - before]


def shard_bytes(order: int, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """A shard file of these documents; ``ids`` are those of all in a row."""
    symbols, rules, first = compress(ids)
    width = symbol_width(rules, first)
    header = struct.pack(HEADER, MAGIC, order, len(sizes), len(ids), len(symbols), len(rules), first, width, 0)
    arrays = (
        doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False).astype("u1"),
        sizes.astype("<i8"), rules.astype("<u4"), expansion_lengths(rules, first).astype("<u4"), symbols.astype(f"<u{width}"),
    )
    return header + b"".join(x.tobytes() for x in arrays)


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, shard_ids: int = 1 << 22,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Tokenize documents, end each with ``end_id`` and write them as shard files in order of their ids.

    Ids are integers; null ones come first, equal ones in any order.  A null
    text counts as empty.  A shard holds about ``shard_ids`` ids and no part of
    a document.  Other columns are ignored.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        order = TaskContext.get().partitionId() << 32
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def written() -> pa.RecordBatch:
            nonlocal order
            keys, counts, ids = (list(x) for x in zip(*held, strict=True))
            held.clear()
            joined = np.concatenate(ids)
            ids.clear()
            blob = shard_bytes(order, pa.concat_arrays(keys), np.concatenate(counts), joined)
            order += 1
            return pa.record_batch([pa.array([blob], pa.binary())], names=["shard"])

        for batch in batches:
            for row, ids, counts in encoded_chunks(batch["text"], table):
                held.append((batch["id"].slice(row, len(counts)), counts + 1, np.insert(ids, np.cumsum(counts), end_id)))
                if sum(len(i) for _, _, i in held) >= shard_ids:
                    yield written()
        if held:
            yield written()

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id")
    write_bytes(ordered.mapInArrow(shards, "shard binary"), "shard", path, per_file=1)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shard files below ``path``: ``doc_id``, its ``shard``, ``shard_start`` there and ``ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = Shard(content.as_buffer())
                ends = np.cumsum(shard.sizes)
                cuts = np.flatnonzero(np.diff(ends >> 20, prepend=-1))  # about a million ids at a time
                for a, b in zip(cuts, np.append(cuts[1:], len(ends))):
                    sizes, starts = shard.sizes[a:b], (ends - shard.sizes)[a:b]
                    ids = shard.decode(int(starts[0]), int(ends[b - 1]))
                    keys = pa.array(shard.doc_ids[a:b], mask=shard.null_ids[a:b].astype(bool))
                    yield pa.record_batch(
                        [keys, pa.array(np.full(b - a, shard.order)), pa.array(starts), binary_column(ids, sizes)],
                        names=["doc_id", "shard", "shard_start", "ids"],
                    )

    columns = "doc_id long, shard long, shard_start long, ids binary"
    return read_files(spark, path).select("content").mapInArrow(documents, columns)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """For each ``shard``, the ids in all shards before it; one small row per file, read from the headers."""

    def number(k: int):
        return F.conv(F.hex(F.substring("content", 9 + 8 * k, 8)), 16, 10).cast("long")

    sizes = read_files(spark, path).select(number(0).alias("shard"), number(2).alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))


def token_shard_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token shards, read them back and describe each document's ids."""
    spark = docs.sparkSession
    path = fresh_location(spark, "token-shards")
    write_token_shards(docs, path, tokenizer_json(tokenizer_path))
    found = read_token_shards(spark, path).select(
        "doc_id", "shard", "shard_start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return found.join(shard_starts(spark, path), "shard").select(
        "doc_id", (F.col("ids_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )
