import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stratum.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks
from stratum.llm.packing import assign_pieces, pack_documents
from stratum.llm.pretokens import encoded_chunks
from stratum.llm.token_shards import Shard, read_token_shards, shard_bytes, shard_starts, write_token_shards
from stratum.llm.tokenizer import tokenizer_json, word_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["", None, "it's  a 'test'\n\n we'll", "é漢字😀 12٣", "a" * 5000, " \t\n ", "<|endoftext|> x", "it's  a 'test'\n\n we'll"]


def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(tokenizer_json())
    found.encode_special_tokens = True
    return found


def ids_of(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def test_word_table_equals_the_tokenizer():
    random.seed(1)
    parts = ["'s", "'re", "'", "\n", " ", "  ", "a", "Z", "é", "1", '"', "-", "ll", "漢", "😀", "\t", "\r\n", "t"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(5000)]
    found = []
    for _, ids, counts in encoded_chunks(pa.array(texts), word_table(tokenizer_json())):
        found += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [x.ids for x in tokenizer().encode_batch(texts, add_special_tokens=False)]


def test_byte_bpe_equals_tiktoken(spark):
    import tiktoken

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ByteBpe(ranks).ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    for row in decode_ids(encode_texts(docs, ranks), ranks).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert row["decoded"].decode() == text


def test_pieces_fill_sequences_exactly():
    sizes = np.random.default_rng(1).integers(1, 5000, 300)
    doc, start, size, sequence, offset = assign_pieces(sizes, 2048)
    assert (np.bincount(doc, size) == sizes).all()
    for key, at in ((doc, start), (sequence, offset)):
        for k in np.unique(key):
            order = np.argsort(at[key == k])
            assert (np.cumsum(size[key == k][order]) - size[key == k][order] == at[key == k][order]).all()
    totals = np.bincount(sequence, size).astype(int)
    assert all(t == 2048 or t & (t - 1) == 0 for t in totals)


@pytest.mark.parametrize("texts", [TEXTS, []])
def test_packed_ids_are_those_of_the_documents(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = pack_documents(docs, tokenizer_json()).collect()
    for i, text in enumerate(texts):
        mine = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == i)
        assert np.frombuffer(b"".join(x for _, x in mine), "<u4").tolist() == [*ids_of(text), 1]


def test_any_range_of_a_shard_can_be_decoded():
    ids = np.tile(np.random.default_rng(2).integers(0, 50, 40), 900).astype(np.uint32)
    shard = Shard(shard_bytes(0, pa.array([1, 2]), np.array([len(ids) - 5, 5]), ids))
    assert len(shard.symbols) < len(ids) / 4
    for start, stop in ((0, len(ids)), (17, 18), (1234, 8000), (5, 5)):
        assert (shard.decode(start, stop) == ids[start:stop]).all()


def test_shards_keep_the_order_of_ids(spark, scratch):
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    write_token_shards(docs, f"{scratch}/shards", tokenizer_json())
    rows = read_token_shards(spark, f"{scratch}/shards").join(shard_starts(spark, f"{scratch}/shards"), "shard").collect()
    at = 0
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        ids = np.array([*ids_of(TEXTS[100 - row["doc_id"]]), 2], "<u4")
        assert row["ids_before"] + row["shard_start"] == at
        assert zlib.crc32(row["ids"]) == zlib.crc32(ids.tobytes())
        at += len(ids)
