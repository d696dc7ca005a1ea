import collections
import json
import os

import pytest

from stratum.plans import jobs
from stratum.plans.layers import RAISE, UnusableResponseError, extract
from stratum.plans.workflow import DatasetLayout, StepLog, refresh
from stratum.sources.json_files import land_json
from tests import brute
from tests.conftest import data_dir


def expected_gold(folder, dataset):
    pages = brute.table(data_dir(folder), "api_pages")
    run = brute.latest_run(pages, dataset)
    if run is None:
        return collections.Counter()
    records = []
    for p in pages:
        if p["run_id"] == run and p["dataset"] == dataset and brute.usable(p):
            records.extend(brute.parse_body(p["body"]))
    return collections.Counter(
        (brute.as_text(r.get("brewery_type")), brute.as_text(r.get("country")) or None) for r in records
    )


def as_counter(df):
    return collections.Counter({(r["brewery_type"], r["country"]): r["record_count"] for r in df.collect()})


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_refresh_matches_python(spark, folder):
    gold = jobs.refresh_dataset(spark, data_dir(folder))
    assert as_counter(gold) == expected_gold(folder, "breweries")


def test_extract_lands_latest_usable_run(spark, scratch):
    folder = data_dir("sf0.01")
    pages = brute.table(folder, "api_pages")
    responses = spark.read.parquet(f"{folder}/api_pages.parquet")
    got = extract(spark, responses, f"{scratch}/bronze", "breweries")
    run = brute.latest_run(pages, "breweries")
    assert got.run_id == run
    expected = brute.decoded([p for p in pages if p["run_id"] == run])
    rows = [
        (r["request_id"], r["element_index"], r["id"], r["name"], r["brewery_type"], r["country"],
         json.dumps(json.loads(r["record"]), sort_keys=True))
        for r in got.records.collect()
    ]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    landed = spark.read.json(f"{scratch}/bronze")
    assert landed.count() == len(expected)


def test_extract_raise_mode_leaves_bronze(spark, scratch):
    # Responses made up for this test: one run with a good page and a 500.
    import datetime as dt

    t = dt.datetime(2026, 5, 1)
    responses = spark.createDataFrame(
        [
            (1, 7, "breweries", t, 200, '[{"id":"1","country":"A"}]', None),
            (2, 7, "breweries", t, 500, "<html>error</html>", "HTTPError: 500"),
        ],
        "request_id long, run_id long, dataset string, fetched_at timestamp_ntz, status int, "
        "body string, error string",
    )
    with pytest.raises(UnusableResponseError):
        extract(spark, responses, f"{scratch}/bronze", "breweries", on_error=RAISE)
    assert not os.path.exists(f"{scratch}/bronze")
    got = extract(spark, responses, f"{scratch}/bronze", "breweries")
    assert got.run_id == 7 and got.records.count() == 1


def test_dataset_without_usable_run_keeps_layers(spark, scratch):
    responses = spark.read.parquet(f"{data_dir('sf0.01')}/api_pages.parquet")
    got = extract(spark, responses, f"{scratch}/bronze", "no_such_dataset")
    assert not got.landed and got.records.count() == 0
    assert not os.path.exists(f"{scratch}/bronze")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_dataset_gets_its_own_gold(spark, folder):
    out = jobs.refresh_every_dataset(spark, data_dir(folder))
    got = collections.defaultdict(collections.Counter)
    for r in out.collect():
        got[r["dataset"]][(r["brewery_type"], r["country"])] = r["record_count"]
    for ds in {s["dataset"] for s in brute.table(data_dir(folder), "run_settings")}:
        assert got.get(ds, collections.Counter()) == expected_gold(folder, ds)


def test_rerun_replaces_layers(spark):
    gold = jobs.rerun_with_new_input(spark, data_dir("odd"))
    rows = brute.table(data_dir("odd"), "brewery_records")
    expected = brute.gold_of_records([r for r in rows if r["brewery_type"] == "micro"])
    assert as_counter(gold) == expected


def test_resume_after_failed_step(spark, scratch):
    records = spark.read.parquet(f"{data_dir('odd')}/brewery_records.parquet")
    layout = DatasetLayout.under(scratch, "breweries", database="dbtest", table="resumed")
    land_json(records, layout.bronze)
    log = StepLog(spark, f"{scratch}/log")
    log.append(run_id=5, dataset="breweries", step="extract", attempt=1, state="SUCCEEDED",
               started_at=None, ended_at=None, records_out=records.count())
    broken = DatasetLayout(**{**layout.__dict__, "partition_column": "no_such_column"})
    with pytest.raises(ValueError):
        refresh(spark, records, broken, step_log=log, run_id=5)
    assert not os.path.exists(layout.silver) and not os.path.exists(layout.gold)
    gold = refresh(spark, records, layout, step_log=log, run_id=5)
    assert as_counter(gold) == brute.gold_of_records(brute.table(data_dir("odd"), "brewery_records"))
    steps = {(r["step"], r["attempt"], r["state"]) for r in log.read().collect()}
    assert ("convert", 1, "FAILED") in steps and ("convert", 2, "SUCCEEDED") in steps
    before = log.read().count()
    refresh(spark, records, layout, step_log=log, run_id=5)
    assert log.read().count() == before


def test_reconciliation_raises_when_gold_is_off(spark):
    from stratum.plans.reconcile import reconcile

    silver = spark.createDataFrame([("a", "x"), ("a", "x"), (None, None)], "brewery_type string, country string")
    good = spark.createDataFrame([("a", "x", 2), (None, None, 1)], "brewery_type string, country string, record_count bigint")
    assert tuple(reconcile(silver, good).first()) == (3, 3, 2, 0)
    bad = good.union(spark.createDataFrame([(None, None, 1)], good.schema))
    for read in (lambda df: df.collect(), lambda df: df.select("gold_total").collect(), lambda df: df.count()):
        with pytest.raises(Exception, match="does not reconcile"):
            read(reconcile(silver, bad))


def test_run_choice_falls_back_past_unusable_candidates(spark):
    # Responses made up for this test: the five newest runs only sent
    # truncated JSON, an older run sent a usable page.
    import datetime as dt

    from stratum.operators.responses import latest_usable_run

    rows = []
    for i in range(6):
        body = '[{"id":"1"}]' if i == 0 else '[{"id"'
        rows.append((i, 100 + i, "breweries", dt.datetime(2026, 5, 1 + i), 200, body, None))
    rows.append((50, 200, "breweries", dt.datetime(2026, 9, 1), 500, "oops", "HTTPError: 500"))
    responses = spark.createDataFrame(
        rows,
        "request_id long, run_id long, dataset string, fetched_at timestamp_ntz, status int, "
        "body string, error string",
    )
    assert latest_usable_run(responses, "breweries") == 100
    assert latest_usable_run(responses, "other") is None


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_run_choice_matches_python(spark, folder):
    from stratum.operators.responses import latest_usable_run

    pages = brute.table(data_dir(folder), "api_pages")
    responses = spark.read.parquet(f"{data_dir(folder)}/api_pages.parquet")
    for ds in {p["dataset"] for p in pages}:
        assert latest_usable_run(responses, ds) == brute.latest_run(pages, ds)


def test_second_refresh_changes_nothing(spark, scratch):
    responses = spark.read.parquet(f"{data_dir('sf0.01')}/api_pages.parquet")
    layout = DatasetLayout.under(scratch, "breweries", database="dbtest", table="twice")
    log = StepLog(spark, f"{scratch}/log")
    first = as_counter(refresh(spark, responses, layout, step_log=log))
    second = as_counter(refresh(spark, responses, layout, step_log=log))
    assert first == second == expected_gold("sf0.01", "breweries")
    counts = {r["step"]: r["records_out"] for r in log.read().collect()}
    assert counts["convert"] == sum(first.values())
    assert counts["aggregate"] == len(first)


def test_convert_and_aggregate_run_without_python(spark, scratch):
    from stratum.operators.aggregates import count_by

    records = spark.read.parquet(f"{data_dir('odd')}/brewery_records.parquet")
    land_json(records, f"{scratch}/b")
    from stratum.sources.json_files import read_json

    for df in (read_json(spark, f"{scratch}/b"), count_by(records, ["brewery_type", "country"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


@pytest.mark.parametrize("per_page", [1, 7, 50, 100000])
def test_split_into_pages_does_not_change_gold(spark, per_page):
    import datetime as dt

    from stratum.operators.aggregates import count_by
    from stratum.operators.responses import decode_records

    records = brute.table(data_dir("odd"), "brewery_records")
    texts = [json.dumps(r, default=str) for r in records]
    pages = []
    for n, start in enumerate(range(0, len(texts), per_page)):
        body = "[" + ",".join(texts[start : start + per_page]) + "]"
        pages.append((n, 1, "breweries", dt.datetime(2026, 6, 1), 200, body, None))
    responses = spark.createDataFrame(
        pages,
        "request_id long, run_id long, dataset string, fetched_at timestamp_ntz, status int, "
        "body string, error string",
    )
    decoded = decode_records(responses)
    got = {(r[0], r[1]): r[2] for r in count_by(decoded, ["brewery_type", "country"]).collect()}
    expected = collections.Counter((r["brewery_type"], r["country"]) for r in records)
    assert got == expected


def test_run_of_empty_pages_publishes_an_empty_table(spark, scratch):
    # Responses made up for this test: the latest run only has empty pages.
    import datetime as dt

    responses = spark.createDataFrame(
        [
            (1, 1, "breweries", dt.datetime(2026, 5, 1), 200, '[{"id":"1","brewery_type":"micro","country":"A"}]', None),
            (2, 2, "breweries", dt.datetime(2026, 6, 1), 200, "[]", None),
            (3, 2, "breweries", dt.datetime(2026, 6, 1), 200, " [ ] ", None),
        ],
        "request_id long, run_id long, dataset string, fetched_at timestamp_ntz, status int, "
        "body string, error string",
    )
    layout = DatasetLayout.under(scratch, "breweries", database="dbtest", table="empty_run")
    gold = refresh(spark, responses, layout, step_log=StepLog(spark, f"{scratch}/log"))
    assert gold.columns == ["brewery_type", "country", "record_count"]
    assert gold.count() == 0
    assert spark.read.text(layout.bronze).count() == 0


def test_resume_of_a_run_that_landed_nothing_does_nothing(spark, scratch):
    responses = spark.read.parquet(f"{data_dir('sf0.01')}/api_pages.parquet")
    layout = DatasetLayout.under(scratch, "no_such_dataset", database="dbtest", table="nothing")
    log = StepLog(spark, f"{scratch}/log")
    assert refresh(spark, responses, layout, step_log=log, run_id=None).count() == 0
    run = log.read().first()
    assert run["step"] == "extract" and run["records_out"] is None
    assert refresh(spark, responses, layout, step_log=log, run_id=run["run_id"]).count() == 0
    assert log.read().count() == 1
    assert not os.path.exists(layout.silver)


def test_cancelled_run_resumes_without_partial_layers(spark, scratch):
    import threading
    import time as _time

    from pyspark.sql import functions as F

    # Records made up for this test, enough for the write to take a while.
    records = spark.range(0, 400_000, 1, 16).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("micro")).otherwise(F.lit("brewpub")).alias("brewery_type"),
        F.concat(F.lit("C"), (F.col("id") % 40).cast("string")).alias("country"),
        F.sha2(F.col("id").cast("string"), 512).alias("payload"),
    )
    layout = DatasetLayout.under(scratch, "breweries", database="dbtest", table="cancelled")
    land_json(records, layout.bronze)
    log = StepLog(spark, f"{scratch}/log")
    log.append(run_id=9, dataset="breweries", step="extract", attempt=1, state="SUCCEEDED",
               started_at=None, ended_at=None, records_out=400_000)
    sc = spark.sparkContext
    outcome = {}

    def run():
        sc.setJobGroup("stoppable", "refresh to be cancelled")
        try:
            refresh(spark, records, layout, step_log=log, run_id=9)
            outcome["finished"] = True
        except Exception as e:
            outcome["error"] = e

    worker = threading.Thread(target=run)
    worker.start()
    # Stop the run while silver is being written.
    deadline = _time.monotonic() + 120
    while not os.path.exists(f"{layout.silver}/_temporary") and _time.monotonic() < deadline:
        if not worker.is_alive():
            break
        _time.sleep(0.01)
    # Cancelling only reaches jobs running at that instant; keep cancelling
    # until the run has died, as a killed application would.
    while worker.is_alive():
        sc.cancelJobGroup("stoppable")
        worker.join(0.02)
    assert "error" in outcome
    if os.path.exists(layout.silver):
        try:
            visible = spark.read.parquet(layout.silver).count()
        except Exception:
            visible = 0
        assert visible in (0, 400_000)
    gold = refresh(spark, records, layout, step_log=log, run_id=9)
    got = as_counter(gold)
    assert sum(got.values()) == 400_000
    assert len(got) == 80 and {("micro", f"C{c}") for c in range(40)} <= set(got)
    states = {(r["step"], r["state"]) for r in log.read().collect()}
    assert ("convert", "SUCCEEDED") in states and ("publish", "SUCCEEDED") in states


def test_versioned_gold_moves_the_table_in_one_step(spark, scratch):
    records = spark.read.parquet(f"{data_dir('odd')}/brewery_records.parquet")
    layout = DatasetLayout.under(scratch, "breweries", database="dbtest", table="versioned",
                                 versioned_gold=True)
    log = StepLog(spark, f"{scratch}/log")
    land_json(records, layout.bronze)
    for run in (21, 22):
        log.append(run_id=run, dataset="breweries", step="extract", attempt=1, state="SUCCEEDED",
                   started_at=None, ended_at=None, records_out=1)
    first = refresh(spark, records, layout, step_log=log, run_id=21)
    before = as_counter(first)
    land_json(records.where("brewery_type = 'micro'"), layout.bronze)
    refresh(spark, records, layout, step_log=log, run_id=22, stop_after="aggregate")
    # Gold of run 22 is written but not published: the table still shows run 21.
    assert as_counter(spark.table("dbtest.versioned")) == before
    after = as_counter(refresh(spark, records, layout, step_log=log, run_id=22))
    micro = [r for r in brute.table(data_dir("odd"), "brewery_records") if r["brewery_type"] == "micro"]
    assert after == brute.gold_of_records(micro)
    assert os.path.exists(layout.gold_of_run(21)) and os.path.exists(layout.gold_of_run(22))


def test_run_ranking_does_not_read_bodies(spark):
    from stratum.operators.responses import ranked_runs

    responses = spark.read.parquet(f"{data_dir('sf0.01')}/api_pages.parquet")
    plan = ranked_runs(responses, "breweries")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "body" not in scan.split("ReadSchema")[1]
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,breweries)]" in scan


RESPONSE_SCHEMA = (
    "request_id long, run_id long, dataset string, fetched_at timestamp_ntz, status int, "
    "body string, error string"
)


def test_older_runs_are_not_read_when_the_newest_is_usable(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from stratum.operators.responses import latest_usable_run

    # Responses made up for this test; reading the body of run 1 fails.
    rows = [(n, n, "d", dt.datetime(2026, 5, n), 200, '[{"id":"1"}]', None) for n in (1, 2)]
    old = F.when(F.col("run_id") == 1, F.raise_error(F.lit("read")).cast("string"))
    responses = spark.createDataFrame(rows, RESPONSE_SCHEMA).withColumn("body", old.otherwise(F.col("body")))
    assert latest_usable_run(responses, "d") == 2


@pytest.mark.parametrize("body, expected", [
    ('{\n "id": "1",\n "country": "A",\n "brewery_type": "micro"\n}', {("micro", "A"): 1}),
    ('[{"id":"1","brewery_type":"micro"}]', {("micro", None): 1}),
    ('[{"id":"1","country":"A"}]', {(None, "A"): 1}),
    ('[{"id":"1","country":5,"brewery_type":7}]', {("7", "5"): 1}),
])
def test_refresh_of_unusual_records(spark, scratch, body, expected):
    import datetime as dt

    responses = spark.createDataFrame([(1, 1, "d", dt.datetime(2026, 5, 1), 200, body, None)], RESPONSE_SCHEMA)
    layout = DatasetLayout.under(scratch, "d", database="dbtest", table=f"unusual_{os.path.basename(scratch)[-1]}")
    gold = refresh(spark, responses, layout, step_log=StepLog(spark, f"{scratch}/log"))
    assert gold.dtypes == [("brewery_type", "string"), ("country", "string"), ("record_count", "bigint")]
    assert as_counter(gold) == expected


def test_many_writers_append_to_one_step_log(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    def write(n):
        StepLog(spark, f"{scratch}/log").append(
            run_id=n, dataset="d", step="extract", attempt=1, state="SUCCEEDED", started_at=None)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, range(24)))
    assert {r["run_id"] for r in StepLog(spark, f"{scratch}/log").read().collect()} == set(range(24))


def test_table_names_are_legal_and_distinct():
    from stratum.plans.workflow import table_name

    names = ["breweries", "my-data", "my_data", "My_data", "my data"]
    found = [table_name(n) for n in names]
    assert found[0] == "breweries_views" and len(set(found)) == len(names)
    assert all(n.isidentifier() and n == n.lower() for n in found)


def test_from_api_address_to_table(spark, scratch):
    from stratum.plans.fetch import IncompleteFetchError
    from stratum.plans.workflow import refresh_from_api
    from tests.test_fetch import serve

    serve(f"{scratch}/d", {1: '[{"country":"A"}]', 3: "[]"})
    layout = DatasetLayout.under(scratch, "d", database="dbtest", table="from_api")
    log = StepLog(spark, f"{scratch}/log")

    def call():
        return refresh_from_api(spark, f"file://{scratch}/d/api", f"{scratch}/r", layout, step_log=log,
                                run_id=3, per_page=2, pages_per_round=4, repeats=1, pause=0)

    with pytest.raises(IncompleteFetchError):
        call()
    assert not os.path.exists(layout.bronze)
    serve(f"{scratch}/d", {2: '[{"country":"A"},{"country":"B"}]'})
    assert as_counter(call()) == {(None, "A"): 2, (None, "B"): 1}
    steps = [(r["step"], r["attempt"], r["state"]) for r in log.read().orderBy("started_at").collect()]
    assert steps[:3] == [("fetch", 1, "FAILED"), ("fetch", 2, "SUCCEEDED"), ("extract", 1, "SUCCEEDED")]
