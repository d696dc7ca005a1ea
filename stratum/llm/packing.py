"""Packing documents into training sequences of balanced attention cost.

Each group of about a million tokens gets as many sequences as its tokens fill
exactly: full ones, and for the rest shorter ones whose lengths are powers of
two, which need no padding either.  Documents are then dealt in descending
order, each to the sequence of lowest cost that still has room for it.  A piece
of n tokens costs ``linear * n + quadratic * n * n``, as attention does.  A
document that fits nowhere whole is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.arrow import binary_column
from stratum.llm.pretokens import encoded_chunks
from stratum.llm.tokenizer import tokenizer_json, word_table


def assign_pieces(
    sizes: np.ndarray, length: int, linear: float = 1.0, quadratic: float = 1 / 2048
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of these sizes into pieces and place each in a sequence.

    Returns document, start in it, size, sequence and offset there, per piece.
    Sequence sizes are ``length`` or powers of two below it, filled exactly.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    whole = sizes // length
    sequence = 0
    for doc in np.flatnonzero(whole).tolist():  # a full sequence each
        for k in range(int(whole[doc])):
            pieces.append((doc, k * length, length, sequence, 0))
            sequence += 1
    rest = sizes - whole * length
    full, tail = divmod(int(rest.sum()), length)
    tails = [1 << b for b in range(length.bit_length(), -1, -1) if tail >> b & 1]
    room = np.array([length] * full + tails, np.int64)
    taken = np.zeros(len(room), np.int64)
    cost = np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable").tolist():
        left, at = int(rest[doc]), int(whole[doc]) * length
        while left:
            into = int(np.where(room >= left, cost, np.inf).argmin())
            if room[into] < left:  # fits nowhere whole
                into = int(room.argmax())
            size = min(left, int(room[into]))
            pieces.append((doc, at, size, sequence + into, int(taken[into])))
            room[into] -= size
            taken[into] += size
            cost[into] += linear * size + quadratic * size * size
            left -= size
            at += size
    columns = np.array(pieces, np.int64).reshape(-1, 5)
    return tuple(columns.T)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    group_tokens: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them; one row per piece.

    Columns: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  A null text counts as empty and has its end id
    only.  Repeated rows are packed each.  Other columns are ignored.
    Documents are packed where they are read, so nothing is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer)
        sequences = TaskContext.get().partitionId() << 40
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequences
            keys = pa.concat_arrays([k for k, _, _ in held])
            ids = np.concatenate([i for _, i, _ in held])
            sizes = np.concatenate([c for _, _, c in held])
            doc, start, size, sequence, offset = assign_pieces(sizes, length)
            begins = (np.cumsum(sizes) - sizes)[doc] + start
            place = np.repeat(begins - (np.cumsum(size) - size), size) + np.arange(size.sum())
            batch = pa.record_batch(
                [keys.take(pa.array(doc)), pa.array(start), pa.array(size), binary_column(ids[place], size),
                 pa.array(sizes[doc]), pa.array(sequence + sequences), pa.array(offset)],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequences += int(sequence.max()) + 1
            held.clear()
            return batch

        for batch in batches:
            for row, ids, counts in encoded_chunks(batch["text"], table):
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((batch["id"].slice(row, len(counts)), ids, counts + 1))
                if sum(len(i) for _, i, _ in held) >= group_tokens:
                    yield packed()
        if held:
            yield packed()

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    columns = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return source.mapInArrow(pack, f"id {kind}, {columns}").withColumnRenamed("id", id_column)


def packed_piece_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens, with a checksum in place of the ids."""
    pieces = pack_documents(docs, tokenizer_json(tokenizer_path))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
