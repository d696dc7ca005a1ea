"""Documents that share most of their five-word shingles, by signature trees.

Documents with equal shingle sets form one class, and one of each class goes on.
Two classes meet in a bucket when they agree on one of ``SEEDS`` minimum hashes.
Sets of Jaccard similarity 0.75 agree on each with probability 0.75.  They agree
on fewer than ``LEAST_SHARED`` of 20 with a probability of 3e-8, so a set that
meets others under fewer seeds is left alone.

In each bucket the sets are leaves of a signature tree.  A node has the union of
its sets' bitmaps and their range of sizes.  Two nodes are compared at once: no
pair below them can overlap by more than the bits that both bitmaps share allow,
so most node pairs are dropped whole, as are those already connected.  Pairs of
leaves that are left are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.arrow import binary_column, row_groups
from stratum.llm.words import mixed, word_hashes
from stratum.operators.components import connected_components
from stratum.session import fresh_location

SHINGLE = 5
SEEDS = 20
#: Least similarity, in percent.
PERCENT = 75
#: Stored bytes of a shingle's hash.  Two texts of 20,000 words have equal hashes of
#: different shingles with a probability of 1e-6.
SET_BYTES = 6
#: Seeds under which a set must meet others to be compared at all.
LEAST_SHARED = 4
#: Bits of a bitmap.
BITS = 2048
#: Sets below a leaf, which are compared all at once.
LEAF = 32
#: Sets of one part of a bucket; a larger bucket is cut into parts, and each two parts are compared.
BLOCK = 2000
#: Seeds whose buckets are looked at first.
FIRST_SEEDS = 3


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, all in a row, and how many each text has.

    A text of under five words has one shingle, the whole; one without words none.
    """
    words, counts = word_hashes(column)
    ends = np.cumsum(counts)
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), sizes)
    at = np.repeat((ends - counts) - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    stop = np.repeat(ends, sizes)
    padded = np.append(words, np.zeros(SHINGLE, np.uint64))
    found = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        found = mixed(found + np.where(at + k < stop, padded[at + k], np.uint64(k)) + np.uint64(0x9E3779B97F4A7C15))
    order = np.lexsort((found, doc)) if len(found) else np.zeros(0, np.int64)
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.bincount(doc[new], minlength=len(counts)).astype(np.int64)


def signatures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (equal for equal sets) and ``buckets`` (one per seed) of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches, "text", 1 << 22):
            found, sizes = shingle_sets(batch["text"])
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            least = np.zeros((len(sizes), SEEDS), np.uint64)
            same = np.zeros((len(sizes), 2), np.uint64)
            if len(full):
                for k in range(SEEDS):
                    turned = (found ^ np.uint64(0xA0761D6478BD642F * (k + 1) & (2**64 - 1))) * np.uint64(0xE7037ED1A0B428DB)
                    least[full, k] = mixed(np.minimum.reduceat(turned ^ (turned >> np.uint64(29)), starts) + np.uint64(k))
                same[full, 0] = np.add.reduceat(found, starts)
                same[full, 1] = np.add.reduceat(mixed(found), starts)
            buckets = pa.ListArray.from_arrays(
                np.arange(0, (len(sizes) + 1) * SEEDS, SEEDS, dtype=np.int32), pa.array(least.ravel().view(np.int64))
            )
            yield pa.record_batch(
                [batch["id"], pa.array(sizes), binary_column(same.ravel(), np.full(len(sizes), 2)), buckets],
                names=["id", "n_shingles", "same", "buckets"],
            )

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return source.mapInArrow(sign, "id long, n_shingles long, same binary, buckets array<long>")


def with_sets(docs: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` (hashes of ``SET_BYTES`` bytes each) of texts in columns ``id`` and ``text``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_groups(batches, "text", 1 << 22):
            found, sizes = shingle_sets(batch["text"])
            short = found.view(np.uint8).reshape(-1, 8)[:, :SET_BYTES]
            yield pa.record_batch([batch["id"], binary_column(short.ravel(), sizes * SET_BYTES)], names=["id", "shingles"])

    return docs.mapInArrow(collect, "id long, shingles binary")


def read_set(value: pa.Scalar) -> np.ndarray:
    """The hashes that ``with_sets`` stored for one text."""
    short = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, SET_BYTES)
    return np.pad(short, ((0, 0), (0, 8 - SET_BYTES))).view(np.uint64).ravel()


class SignatureTree:
    """A binary tree over sets in order of size; ``links`` connects all that are similar, as a forest.

    A node has the union of its sets' bitmaps, their range of sizes, and the most
    elements of a set beyond the bits it sets.  The bits that two nodes share, and
    those elements, bound the overlap of any two sets below them.
    """

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray):
        self.sets, self.groups = sets, groups.copy()
        self.links: list[tuple[int, int]] = []
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        flags = np.zeros((len(sets), BITS), bool)
        flags[np.repeat(np.arange(len(sets)), self.sizes), (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)] = True
        self.bits = np.packbits(flags, axis=1).view(np.uint64)
        self.beyond = self.sizes - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        top = self._node(0, len(sets))
        self._compare(top, top)

    def _node(self, low: int, high: int) -> tuple:
        """Range of sets, bitmap, smallest and largest size, most elements beyond the bits, halves."""
        if high - low <= LEAF:
            part = slice(low, high)
            sizes = self.sizes[part]
            return low, high, np.bitwise_or.reduce(self.bits[part]), sizes.min(), sizes.max(), self.beyond[part].max(), ()
        middle = (low + high) // 2
        a, b = self._node(low, middle), self._node(middle, high)
        return low, high, a[2] | b[2], min(a[3], b[3]), max(a[4], b[4]), max(a[5], b[5]), (a, b)

    def _compare(self, a: tuple, b: tuple) -> None:
        if 100 * min(a[4], b[4]) < PERCENT * max(a[3], b[3]):
            return
        overlap = int(np.bitwise_count(a[2] & b[2]).sum()) + min(a[5], b[5])
        if (100 + PERCENT) * overlap < PERCENT * (a[3] + b[3]):
            return
        group = self.groups[a[0]]
        if (self.groups[a[0] : a[1]] == group).all() and (self.groups[b[0] : b[1]] == group).all():
            return
        if not a[6] and not b[6]:
            self._leaves(a, b)
        elif a is b:
            left, right = a[6]
            self._compare(left, left)
            self._compare(right, right)
            self._compare(left, right)
        elif a[6] and a[1] - a[0] >= b[1] - b[0]:
            for half in a[6]:
                self._compare(half, b)
        else:
            for half in b[6]:
                self._compare(a, half)

    def _leaves(self, a: tuple, b: tuple) -> None:
        one, two = slice(a[0], a[1]), slice(b[0], b[1])
        overlap = np.bitwise_count(self.bits[one, None] & self.bits[None, two]).sum(2, dtype=np.int64)
        overlap += np.minimum(self.beyond[one, None], self.beyond[None, two])
        likely = (100 + PERCENT) * overlap >= PERCENT * (self.sizes[one, None] + self.sizes[None, two])
        likely &= self.groups[one, None] != self.groups[None, two]
        for i, j in zip(*np.nonzero(likely)):
            i, j = int(i) + a[0], int(j) + b[0]
            if self.groups[i] == self.groups[j]:
                continue
            total = int(self.sizes[i] + self.sizes[j])
            common = total - len(np.unique(np.concatenate([self.sets[i], self.sets[j]])))
            if 100 * common >= PERCENT * (total - common):
                self.groups[self.groups == self.groups[i]] = self.groups[j]
                self.links.append((i, j))


def link_buckets(members: DataFrame) -> DataFrame:
    """Links between similar sets that share a bucket, as ``a`` and ``b``; enough to connect all that are.

    ``members`` has ``bucket``, ``block``, ``id``, ``component`` (equal for sets
    known to be connected) and ``shingles``.  Each bucket and block is one tree.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def linked(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            bucket, block = table["bucket"].to_numpy(), table["block"].to_numpy()
            cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1
            every = [read_set(x) for x in table["shingles"]]
            sizes = np.fromiter(map(len, every), np.int64, len(every))
            ids, groups, found = table["id"].to_numpy(), table["component"].to_numpy(), []
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
                order = low + np.lexsort((ids[low:high], sizes[low:high]))
                tree = SignatureTree([every[i] for i in order], groups[order])
                found += [(ids[order[i]], ids[order[j]]) for i, j in tree.links]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in row_groups(batches, "shingles", 1 << 24):
            # The last bucket of a batch may go on in the next one.
            last = (batch["bucket"][-1], batch["block"][-1])
            bucket, block = batch["bucket"].to_numpy(), batch["block"].to_numpy()
            ends = np.flatnonzero((bucket != last[0].as_py()) | (block != last[1].as_py()))
            cut = int(ends[-1]) + 1 if len(ends) else 0
            if held and (held[-1]["bucket"][-1], held[-1]["block"][-1]) != last and not cut:
                yield linked(held)
                held = []
            if cut:
                yield linked([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        if held:
            yield linked(held)

    ordered = members.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    return ordered.select("bucket", "block", "id", "component", "shingles").mapInArrow(link, "a long, b long")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written to the session's checkpoint folder and read back."""
    path = fresh_location(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document ``n_shingles`` and ``component_id``, the smallest id reachable by similar documents.

    Documents of equal sets are linked, whatever their texts.  A text without
    words, or null, is linked with nothing.  Rows that repeat an id are one
    document if their sets are equal, and are connected otherwise.  A document
    with a null id is linked with nothing and has no component.
    """
    signed = stored(signatures(docs, id_column, text_column), "signatures")
    full = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = full.groupBy("same").agg(
        F.min("id").alias("representative"), F.first("buckets").alias("buckets"), F.first("n_shingles").alias("size")
    )
    met = stored(meetings(classes.select(F.col("representative").alias("id"), "size", "buckets")), "meetings")
    met = stored(met.drop("size").join(buckets_to_compare(met), "bucket"), "buckets")

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # Ids may be many, so texts and sets always go to them by a shuffle; the lists are what tasks hash.
    wanted = met.select("id").distinct().hint("shuffle_hash")
    sets = stored(with_sets(texts.join(wanted, "id", "left_semi").distinct()), "shingle-sets")

    # Most similar sets meet under the first seeds; under the others, only
    # buckets whose sets aren't connected yet are looked at.
    known = None
    for first, last in ((0, FIRST_SEEDS), (FIRST_SEEDS, SEEDS)):
        now = met.where(F.col("seed").between(first, last - 1))
        if known is None:
            now = now.withColumn("component", F.col("id"))
        else:
            now = now.join(connected_components(known), "id", "left").withColumn("component", F.coalesce("component", "id"))
            open_buckets = now.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
            now = now.join(open_buckets.select("bucket"), "bucket", "left_semi")
        members = in_blocks(now).hint("shuffle_hash")
        found = stored(link_buckets(sets.join(members, "id")), "links")
        known = found if known is None else known.unionByName(found)
    same = full.join(classes.select("same", "representative"), "same").select(F.col("id").alias("a"), F.col("representative").alias("b"))
    components = connected_components(known.unionByName(same.where("a != b")))
    return (
        signed.select("id", "n_shingles")
        .join(components, "id", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def meetings(classes: DataFrame) -> DataFrame:
    """``id``, ``size``, ``seed`` and ``bucket`` wherever a set isn't alone, of sets that meet others often enough."""
    rows = classes.select("id", F.col("size").cast("int").alias("size"), F.posexplode("buckets").alias("seed", "bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    found = rows.join(shared, "bucket")
    often = found.groupBy("id").agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= LEAST_SHARED)
    return found.join(often.select("id"), "id", "left_semi")


def buckets_to_compare(rows: DataFrame) -> DataFrame:
    """``bucket`` and its number of sets, ``n``, of the buckets that can link anything new.

    A bucket with a single set links nothing, nor do two sets of too different
    sizes.  Sets often meet under several seeds; of the buckets that hold exactly
    the same sets, the one of the first seed is enough.
    """
    buckets = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.min("seed").alias("seed"),
        F.bit_xor(F.xxhash64("id")).alias("x"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
    )
    useful = buckets.where((F.col("n") > 2) | ((F.col("n") == 2) & (100 * F.col("least") >= PERCENT * F.col("most"))))
    first = useful.groupBy("n", "x", "y").agg(F.min(F.struct("seed", "bucket")).alias("first"))
    return first.select("first.bucket", "n")


def in_blocks(members: DataFrame) -> DataFrame:
    """Add ``block``: a bucket of more than ``BLOCK`` sets is cut into parts, and each two parts make a block.

    So a bucket of any size is compared whole, by many tasks.
    """
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(part, other) * parts + F.greatest(part, other))
    return members.withColumn("block", F.explode(pairs)).select("bucket", "block", "id", "component")
