import tracemalloc

import numpy as np
import pytest

from stratum.llm.elias_fano import EliasFano
from stratum.llm.language_model import BlockGrams, Trie, distinct_grams, distinct_keys, score_texts


def test_distinct_grams():
    first = [np.array([2, 0, -1, 2]), np.array([0, 2, 1])]
    last = [np.array([7, 5, 5, 7], np.uint64), np.array([5, 3, 9], np.uint64)]
    seen = [np.array([1, 2, 4, 3], np.uint32), np.array([1, 6, 0], np.uint32)]
    assert [x.tolist() for x in distinct_grams(zip(first, last, seen))] == [[0, 2, 2], [5, 3, 7], [3, 6, 4]]
    assert [len(x) for x in distinct_grams(zip(first[:1], last[:1], [np.zeros(4, np.uint32)]))] == [0, 0, 0]


def test_distinct_grams_take_little_memory():
    rows = 1 << 16
    draw = np.random.default_rng(3)
    parts = [(draw.integers(0, 1 << 20, rows), draw.integers(0, 1 << 40, rows, np.uint64), np.ones(rows, np.uint32)) for _ in range(8)]
    tracemalloc.start()
    distinct_grams(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * rows * len(parts)


@pytest.mark.parametrize("top", [0, 1 << 63])
def test_distinct_keys(top):
    keys = np.array([top + 5, top + 4, top + 5, top + 9, 3], np.uint64)  # with the top bit, the lowest differ only
    for size in (0, 1, 5):
        found, places = distinct_keys(keys[:size])
        assert found.tolist() == sorted(set(keys[:size].tolist()))
        assert found[places].tolist() == keys[:size].tolist()


def test_equal_values_are_found_in_crowded_and_empty_ranges():
    draw = np.random.default_rng(5)
    values = np.unique(np.concatenate([draw.integers(0, 1 << 60, 500), (1 << 59) + draw.integers(0, 5000, 2000)]).astype(np.uint64))
    asked = np.sort(np.concatenate([values, values + np.uint64(1), np.array([0, 1 << 63], np.uint64)]))
    place = {value: k for k, value in enumerate(values.tolist())}
    assert EliasFano.of(values).find_equal(asked).tolist() == [place.get(x, -1) for x in asked.tolist()]
    assert EliasFano.of(values[:0]).find_equal(asked[:2]).tolist() == [-1, -1]


def test_pointers_are_read_once_a_context(tmp_path, monkeypatch):
    trie = Trie(np.array([3, 8, 12], np.uint64), np.array([1000, 1, 1]), str(tmp_path))
    last = np.arange(1000, dtype=np.uint64) * np.uint64(7)
    trie.add_level(3, np.zeros(1000, np.int64), last, np.ones(1000, np.int64))
    read = []
    plain = EliasFano.at
    monkeypatch.setattr(EliasFano, "at", lambda self, places: read.append(len(places)) or plain(self, places))
    asked = np.append(last, last[:3])
    found = trie.find(0, np.array([0, 1, -1]), np.array([1000, 2, 1]), asked)
    assert found.tolist() == [*range(1000), -1, -1, -1]
    assert sum(read) == 4  # two ends of a range for both contexts that are there


def test_shards_cut_a_block_into_whole_ranges():
    draw = np.random.default_rng(7)
    found = draw.choice(draw.integers(0, 1 << 63, 40, np.uint64) * np.uint64(2), 600)
    block = BlockGrams(found, np.array([200, 1, 399]), 3)
    parts = block.shards(7)
    for length, size in enumerate(block.sizes):
        assert [k for part in parts for k in range(size)[part[length]]] == list(range(size))
    for _, pairs, triples in parts:
        assert set(block.prefix[2][triples].tolist()) <= set(range(pairs.start, pairs.stop))


def test_shards_without_words(spark, monkeypatch):
    monkeypatch.setattr("stratum.llm.language_model.BLOCK_BYTES", 20)
    rows = [(k, "so so so", k % 3 > 0) for k in range(30)]
    found = score_texts(spark.createDataFrame(rows, "id long, text string, learn boolean")).collect()
    assert {(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found} == {(4, 4, 80)}
    assert len(found) == 30 and len({r["score"] for r in found}) == 1
