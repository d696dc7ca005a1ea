import json
import os

from stratum.sources.rest import RestDataSource, fetch_pages


def test_fetch_pages_reads_files_and_reports_failures(spark, scratch):
    # Page bodies made up for this test.
    bodies = {1: '[{"id":"1"}]', 2: "", 3: '{"id":"Ö"}'}
    for rid, body in bodies.items():
        with open(os.path.join(scratch, f"{rid}.json"), "wb") as fh:
            fh.write(body.encode("utf-8"))
    rows = [(rid, f"file://{scratch}/{rid}.json") for rid in bodies]
    rows.append((4, f"file://{scratch}/missing.json"))
    urls = spark.createDataFrame(rows, "request_id long, url string")
    got = {r["request_id"]: r for r in fetch_pages(urls, partitions=3).collect()}
    assert set(got) == {1, 2, 3, 4}
    for rid, body in bodies.items():
        assert got[rid]["status"] == 200 and got[rid]["body"] == body and got[rid]["error"] is None
    assert got[4]["status"] is None and got[4]["body"] is None and got[4]["error"]


def test_result_does_not_depend_on_split(spark, scratch):
    rows = []
    for rid in range(20):
        with open(os.path.join(scratch, f"{rid}.json"), "w") as fh:
            fh.write(json.dumps([{"id": str(rid)}]))
        rows.append((rid, f"file://{scratch}/{rid}.json"))
    urls = spark.createDataFrame(rows, "request_id long, url string")
    cols = ["request_id", "url", "status", "body", "error"]
    one = sorted(tuple(r) for r in fetch_pages(urls, partitions=1).select(cols).collect())
    many = sorted(
        tuple(r) for r in fetch_pages(urls, partitions=7, threads=2).select(cols).collect()
    )
    assert one == many and len(one) == 20


def test_rest_data_source(spark, scratch):
    path = os.path.join(scratch, "p.json")
    with open(path, "w") as fh:
        fh.write("[]")
    spark.dataSource.register(RestDataSource)
    df = (
        spark.read.format("rest")
        .option("urls", json.dumps([f"file://{path}", f"file://{scratch}/none"]))
        .option("partitions", 2)
        .load()
    )
    got = {r["url"]: (r["status"], r["body"]) for r in df.collect()}
    assert got[f"file://{path}"] == (200, "[]")
    assert got[f"file://{scratch}/none"] == (None, None)


def test_retries_follow_retry_after(monkeypatch):
    from stratum.sources import rest

    # Answers of a made-up API: rate limited twice, then a page.
    answers = [
        (429, '{"message":"Too Many Requests"}', "HTTPError: 429", 3.0),
        (503, "busy", "HTTPError: 503", None),
        (200, "[]", None, None),
    ]
    waits = []
    monkeypatch.setattr(rest, "_fetch_once", lambda url, timeout: answers.pop(0))
    monkeypatch.setattr(rest.time, "sleep", waits.append)
    assert rest.fetch("https://api.example.test/p", retries=3, backoff=0.5) == (200, "[]", None)
    assert waits == [3.0, 1.0]


def test_no_retry_for_client_errors(monkeypatch):
    from stratum.sources import rest

    calls = []

    def answer(url, timeout):
        calls.append(url)
        return 404, "not found", "HTTPError: 404", None

    monkeypatch.setattr(rest, "_fetch_once", answer)
    assert rest.fetch("https://api.example.test/p", retries=5)[0] == 404
    assert len(calls) == 1
