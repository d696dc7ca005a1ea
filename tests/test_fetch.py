import json
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stratum.plans.fetch import (
    IncompleteFetchError,
    fetch_page_range,
    fetch_page_ranges,
    fetch_run,
    read_responses,
)
from stratum.plans.layers import extract


def write_pages(folder, pages):
    # Page bodies made up for this test; the last page is empty.
    for n, body in pages.items():
        with open(os.path.join(folder, f"p{n}"), "w", encoding="utf-8") as fh:
            fh.write(body)


def test_fetch_run_appends_responses_and_extract_uses_them(spark, scratch):
    pages = {1: json.dumps([{"id": "a", "country": "X"}, {"id": "b"}]), 2: "[]"}
    write_pages(scratch, pages)
    urls = spark.createDataFrame(
        [(f"file://{scratch}/p{n}", n, 2) for n in (1, 2, 3)], "url string, page int, per_page int"
    )
    run = fetch_run(spark, urls, f"{scratch}/responses", "breweries", partitions=2)
    table = spark.read.parquet(f"{scratch}/responses")
    rows = {r["page"]: r for r in table.collect()}
    assert set(rows) == {1, 2, 3} and {r["run_id"] for r in rows.values()} == {run}
    assert rows[1]["status"] == 200 and rows[3]["status"] is None and rows[3]["error"]
    assert table.select("request_id").distinct().count() == 3
    got = extract(spark, table, f"{scratch}/bronze", "breweries")
    assert got.run_id == run and got.count == 2


def test_fetch_page_range_stops_at_empty_page(spark, scratch):
    pages = {1: json.dumps([{"id": "1"}]), 2: json.dumps([{"id": "2"}]), 3: "[]"}
    write_pages(scratch, pages)
    # Stand-in pages for a file URL: each page file is linked under a name
    # that carries the query string the fetch appends.
    for n in range(1, 8):
        src = os.path.join(scratch, f"p{n}")
        target = os.path.join(scratch, f"api?page={n}&per_page=1")
        if os.path.exists(src):
            os.link(src, target)
    run = fetch_page_range(
        spark, f"file://{scratch}/api", f"{scratch}/responses", "breweries",
        per_page=1, pages_per_round=2, max_pages=20,
    )
    table = spark.read.parquet(f"{scratch}/responses").where(F.col("run_id") == run)
    assert sorted(r["page"] for r in table.collect()) == [1, 2, 3, 4]


def test_fetch_page_ranges_stops_each_api_after_its_empty_page(spark, scratch):
    # Two made-up APIs: "short" answers [] on page 2, "long" on page 5.
    bodies = {
        "short": {1: json.dumps([{"id": "s1"}]), 2: "[]"},
        "long": {n: json.dumps([{"id": f"l{n}"}]) for n in range(1, 5)} | {5: "[]"},
    }
    for api, pages in bodies.items():
        folder = os.path.join(scratch, api)
        os.makedirs(folder)
        for n, body in pages.items():
            with open(os.path.join(folder, f"api?page={n}&per_page=3"), "w", encoding="utf-8") as fh:
                fh.write(body)
    apis = [(api, f"file://{scratch}/{api}/api", 3) for api in bodies]
    runs = fetch_page_ranges(
        spark, apis, f"{scratch}/responses", pages_per_round=2, run_ids={"short": 7}
    )
    assert runs["short"] == 7 and runs["long"] != 7
    table = spark.read.parquet(f"{scratch}/responses").collect()
    pages = {(r["dataset"], r["page"]) for r in table}
    # "short" ends with the first round; "long" with the round of pages 5-6.
    assert pages == {("short", 1), ("short", 2)} | {("long", n) for n in range(1, 7)}
    assert {(r["dataset"], r["run_id"]) for r in table} == {
        ("short", 7), ("long", runs["long"])
    }
    assert len({r["request_id"] for r in table}) == len(table)
    by_page = {(r["dataset"], r["page"]): r for r in table}
    assert by_page[("long", 4)]["body"] == bodies["long"][4]
    assert by_page[("long", 6)]["status"] is None and by_page[("long", 6)]["error"]


def test_round_urls_cover_every_api_and_page(spark):
    from stratum.plans.fetch import _round_urls

    apis = [("a", 1, "https://api.example.test/v1/a", 20),
            ("b", 2, "https://api.example.test/v1/b?key=k", 50)]
    got = {tuple(r) for r in _round_urls(spark, apis, 9, 11).collect()}
    assert got == {
        (ds, run, f"{url}{'&' if '?' in url else '?'}page={p}&per_page={pp}", p, pp)
        for ds, run, url, pp in apis
        for p in (9, 10, 11)
    }


def test_fetch_page_ranges_rounds_grow_up_to_the_cap(spark, scratch):
    # A made-up API whose data ends at page 6.
    os.makedirs(f"{scratch}/api")
    for n in range(1, 13):
        body = json.dumps([{"id": str(n)}]) if n < 6 else "[]"
        with open(f"{scratch}/api/api?page={n}&per_page=2", "w", encoding="utf-8") as fh:
            fh.write(body)
    fetch_page_ranges(
        spark, [("grow", f"file://{scratch}/api/api", 2)], f"{scratch}/responses",
        pages_per_round=1, max_pages_per_round=4,
    )
    pages = sorted(r["page"] for r in spark.read.parquet(f"{scratch}/responses").collect())
    # Rounds 1, 2-3, 4-7: the round holding page 6 is the last one.
    assert pages == list(range(1, 8))


def serve(folder, pages, per_page=2):
    # Made-up pages of a stand-in API, one file each.
    os.makedirs(folder, exist_ok=True)
    for n, body in pages.items():
        with open(f"{folder}/api?page={n}&per_page={per_page}", "w", encoding="utf-8") as fh:
            fh.write(body)


def test_api_that_never_answers_fails_the_fetch_after_the_others(spark, scratch):
    serve(f"{scratch}/up", {1: '[{"id":"u1"}]', 2: '[{"id":"u2"}]', 3: "[]\n"})
    apis = [(ds, f"file://{scratch}/{ds}/api", 2) for ds in ("down", "up")]
    with pytest.raises(IncompleteFetchError) as error:
        fetch_page_ranges(spark, apis, f"{scratch}/responses", pages_per_round=2, repeats=1, pause=0)
    assert set(error.value.datasets) == {"down"}
    got = spark.read.parquet(f"{scratch}/responses").collect()
    assert {r["page"] for r in got if r["dataset"] == "up" and r["status"] == 200} == {1, 2, 3}


def test_failed_pages_are_asked_for_again(spark, scratch, monkeypatch):
    from stratum.plans import fetch

    serve(f"{scratch}/a", {1: '[{"id":"1"}]', 3: '[{"id":"3"}]', 4: "[]"})
    # Page 2 is back when the fetch asks for it again.
    back = SimpleNamespace(sleep=lambda s: serve(f"{scratch}/a", {2: '[{"id":"2"}]'}))
    monkeypatch.setattr(fetch, "time", back)
    run = fetch_page_range(spark, f"file://{scratch}/a/api", f"{scratch}/r", "a", per_page=2, pages_per_round=1)
    table = read_responses(spark, f"{scratch}/r")
    assert table.count() == table.select("request_id").distinct().count() == 5
    assert extract(spark, table, f"{scratch}/bronze", "a").count == 3
    assert {r["run_id"] for r in table.collect()} == {run}


def test_page_limit_without_an_empty_page_fails_the_fetch(spark, scratch):
    serve(f"{scratch}/a", {n: f'[{{"id":"{n}"}}]' for n in range(1, 5)})
    with pytest.raises(IncompleteFetchError, match="no empty page up to page 3"):
        fetch_page_range(spark, f"file://{scratch}/a/api", f"{scratch}/r", "a", per_page=2,
                         pages_per_round=2, max_pages=3)


def test_fetch_page_ranges_needs_one_api_per_dataset(spark, scratch):
    apis = [("same", "https://api.example.test/a", 5), ("same", "https://api.example.test/b", 5)]
    with pytest.raises(ValueError):
        fetch_page_ranges(spark, apis, f"{scratch}/responses")
    assert not os.path.exists(f"{scratch}/responses")
