"""Byte-level BPE encoding and decoding of text columns.

A word's merges are reproduced without running them: tokens are tried longest
first, and a token may follow another only if merging the two texts together
would have left exactly these two tokens.  A sequence whose neighbours all pass
that test is the one that the merges produce, so each position is settled once
and a word takes time in proportion to its length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.arrow import binary_column, row_groups
from stratum.llm.pretokens import WordTable, encoded_chunks
from stratum.llm.worker import per_process


def read_ranks(path: str) -> bytes:
    """Content of a rank file: one line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


class ByteBpe:
    """Encoder for one word (a match of the split pattern) by merge ranks."""

    def __init__(self, rank_file: bytes):
        import ahocorasick

        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(text): int(rank) for text, rank in pairs}
        self.texts = {rank: text for text, rank in self.ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        for text, rank in self.ranks.items():
            if len(text) > 1:
                merged = self._merge(text, rank)
                if len(merged) != 2:
                    continue  # no merges lead to it; it stands only for a word of its own
                self.parts[rank] = (merged[0], merged[1])
            self.automaton.add_word(text.decode("latin-1"), (rank, len(text)))
        self.automaton.make_automaton()
        self.shorter = {
            rank: next(
                (r for n in range(len(text) - 1, 0, -1) if (r := self.ranks.get(text[:n])) in self.parts or n == 1), None
            )
            for rank, text in self.texts.items()
        }
        self.fits = lru_cache(1 << 18)(self._fits)

    def _merge(self, text: bytes, below: int) -> list[int]:
        """Merge ``text`` step by step, by tokens ranked under ``below``."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[x] for x in parts]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge while ``token`` was built, and the rank that ended each."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until, token = token, self.parts[token][side]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging both texts together leaves exactly these two tokens."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                across = self.ranks.get(self.texts[a] + self.texts[b])
                # On equal ranks the leftmost merge comes first.
                if across is not None and across < a_until and across <= b_until:
                    return False
        return True

    def encode(self, word: bytes) -> list[int]:
        if not word:
            return []
        if word in self.ranks:
            return [self.ranks[word]]
        longest = [0] * len(word)
        for end, (token, size) in self.automaton.iter(word.decode("latin-1")):
            longest[end + 1 - size] = token
        found: list[int] = []
        closed: set[int] = set()
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None:
                end = at + len(self.texts[token])
                if end not in closed and (not found or self.fits(found[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:  # nothing can start here: take the last token back
                closed.add(at)
                token = found.pop()
                at -= len(self.texts[token])
            else:
                found.append(token)
                at = end
                token = longest[at] if at < len(word) else None
        return found


def _encoder(rank_file: bytes) -> ByteBpe:
    key = ("byte bpe", hashlib.sha1(rank_file).digest())
    return per_process(key, lambda: ByteBpe(rank_file))


def encode_texts(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of every whole text, as ``(id, ids)``; ids are little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Rows with equal or null ids are encoded
    each; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(rank_file)
        key = ("byte bpe words", hashlib.sha1(rank_file).digest())
        table = per_process(key, lambda: WordTable(lambda words: [bpe.encode(w.encode("utf-8")) for w in words]))
        for batch in batches:
            for row, ids, counts in encoded_chunks(batch["text"], table):
                yield pa.record_batch([batch["id"].slice(row, len(counts)), binary_column(ids, counts)], names=["id", "ids"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, rank_file: bytes, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that each row's ids stand for (null ids: none)."""
    kept = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _encoder(rank_file).texts
        sizes = np.zeros(max(texts) + 1, np.int64)
        for token, text in texts.items():
            sizes[token] = len(text)
        starts = np.cumsum(sizes) - sizes
        every = np.frombuffer(b"".join(texts[t] for t in sorted(texts)), np.uint8)
        for batch in row_groups(batches, ids_column, 1 << 22):
            column = batch[ids_column].fill_null(b"")
            counts = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]) // 4
            first = np.frombuffer(column.buffers()[1], np.int32)[column.offset] if len(column) else 0
            data = column.buffers()[2]
            ids = np.frombuffer(data or b"", np.uint8)[first : first + 4 * int(counts.sum())].view("<u4")
            width = sizes[ids]
            total = np.cumsum(width)
            place = np.repeat(starts[ids] - (total - width), width) + np.arange(total[-1] if len(total) else 0)
            through = np.append(0, total)[np.cumsum(counts)]
            found = binary_column(every[place], np.diff(through, prepend=0))
            yield pa.record_batch([*batch.columns, found], names=[*kept, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, f"{fields}, decoded binary")


def byte_bpe_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Per document: how many ids it has, and digests of the ids and of the bytes they decode to."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
