import collections

from stratum.cli import main
from tests import brute
from tests.conftest import data_dir


def test_step_jobs_chain(spark, scratch):
    pages = f"{data_dir('odd')}/api_pages.parquet"
    assert main(["extract", "--responses", pages, "--dataset", "breweries",
                 "--bronze", f"{scratch}/b"], spark) == 0
    assert main(["convert", "--bronze", f"{scratch}/b", "--silver", f"{scratch}/s"], spark) == 0
    assert main(["aggregate", "--silver", f"{scratch}/s", "--gold", f"{scratch}/g"], spark) == 0
    assert main(["publish", "--gold", f"{scratch}/g", "--database", "dbcli", "--table", "v"], spark) == 0
    got = collections.Counter(
        {(r[0], r[1]): r[2] for r in spark.table("dbcli.v").collect()}
    )
    rows = brute.table(data_dir("odd"), "api_pages")
    run = brute.latest_run(rows, "breweries")
    records = [rec for p in rows if p["run_id"] == run and brute.usable(p)
               for rec in brute.parse_body(p["body"])]
    assert got == brute.gold_of_records(records)


def test_fetch_all_fetches_every_configured_dataset(spark, scratch):
    import json
    import os

    # Made-up settings and API pages: "a" has two pages of records, "b" one.
    pages = {"a": [[{"id": "a1"}], [{"id": "a2"}]], "b": [[{"id": "b1"}]]}
    for ds, bodies in pages.items():
        os.makedirs(f"{scratch}/{ds}")
        for n, body in enumerate(bodies + [[]], start=1):
            with open(f"{scratch}/{ds}/api?page={n}&per_page=5", "w", encoding="utf-8") as fh:
                fh.write(json.dumps(body))
    spark.createDataFrame(
        [(ds, f"file://{scratch}/{ds}/api") for ds in pages], "dataset string, api_url string"
    ).write.parquet(f"{scratch}/settings")
    assert main(["fetch-all", "--settings", f"{scratch}/settings", "--responses",
                 f"{scratch}/r", "--per-page", "5", "--pages-per-round", "2"], spark) == 0
    got = spark.read.parquet(f"{scratch}/r").collect()
    ok = {(r["dataset"], r["page"]): json.loads(r["body"]) for r in got if r["status"] == 200}
    assert ok == {("a", 1): pages["a"][0], ("a", 2): pages["a"][1], ("a", 3): [],
                  ("b", 1): pages["b"][0], ("b", 2): []}
    assert {r["dataset"] for r in got if r["status"] is None} == {"a"}
