import hashlib
from collections import defaultdict

import pytest

from stratum.llm import line_copies
from stratum.llm.line_copies import remove_shared_lines, shared_line_digests
from tests.conftest import data_dir

BLANKS = " \t\n\x0b\x0c\r"
CAPITALS = {k: k + 32 for k in range(65, 91)}


def brute_force(docs):
    """Lines before, lines lost and the text left, for (id, text) pairs."""
    holders = defaultdict(set)
    split = [[(line, line.strip(BLANKS).translate(CAPITALS)) for line in (text or "").split("\n")] for _, text in docs]
    for (number, _), lines in zip(docs, split):
        for _, key in lines:
            holders[key].add(number)
    found = []
    for (number, _), lines in zip(docs, split):
        kept = [line for line, key in lines if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == number]
        found.append((number, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return found


def digests(found):
    return sorted((number, n, dropped, hashlib.sha256(text.encode()).hexdigest()) for number, n, dropped, text in found)


@pytest.mark.parametrize("size", [4096, 3])
def test_shared_lines_stay_in_one_document(spark, monkeypatch, size):
    monkeypatch.setattr(line_copies, "SLICE", size)  # slices of three ids cut every shared line's documents apart
    shared = ["All rights reserved by the owners of this site, É.", "Short line", "é" * 40, "x" * 39, "Four documents have this line, which are too few."]
    docs = [(0, None), (1, ""), (2, "\n\n"), (-9, shared[0])]
    for i in range(3, 30):
        own = f"Line {i} of its own, which no other document of them all has."
        docs.append((i, "\n".join([shared[0].upper().replace("É", "É") + "\t\r", own, " " + shared[0], shared[2], shared[2], shared[1], shared[3], own, *shared[4:][: i < 7], shared[2].upper()])))
    docs += [(7, docs[8][1]), (8, docs[9][1] + "\n" + shared[0]), (12, None)]  # repeated rows and ids
    rows = spark.createDataFrame([(i, t, "r", [1]) for i, t in docs], "doc_id long, text string, row string, runs array<int>")
    found = remove_shared_lines(rows)
    assert digests((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"] or "") for r in found.collect()) == digests(brute_force(docs))
    assert {(r["row"], *r["runs"]) for r in found.collect()} == {("r", 1)} and found.where("text IS NULL").count() == 2
    assert remove_shared_lines(rows.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_lines_of_a_whole_table(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    wanted = digests(brute_force([(r["doc_id"], r["text"]) for r in rows.collect()]))
    assert sorted(tuple(r) for r in shared_line_digests(rows).collect()) == wanted
