"""Tables that are kept up to date from run to run: gold, its changes, and the history of breweries."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratum.plans.gold_updates import UpdatedGold
from stratum.plans.history import BreweryHistory
from tests import brute
from tests.conftest import data_dir


def snapshots(folder):
    """Per dataset, in order: run, its earliest request, and its records in order."""
    runs = defaultdict(list)
    for row in brute.table(folder, "api_pages"):
        runs[row["dataset"], row["run_id"]].append(row)
    found = defaultdict(list)
    for (dataset, run), rows in runs.items():
        usable = sorted((r for r in rows if brute.usable(r)), key=lambda r: (r["fetched_at"], r["request_id"]))
        if usable:
            found[dataset].append((min(r["fetched_at"] for r in rows), run, [x for r in usable for x in brute.parse_body(r["body"])]))
    return {dataset: sorted(runs, key=lambda r: r[:2]) for dataset, runs in found.items()}


def expected_changes(folder):
    for dataset, runs in snapshots(folder).items():
        before = Counter()
        for _, run, records in runs:
            now = Counter((brute.as_text(r.get("brewery_type")), brute.as_text(r.get("country")) or None) for r in records)
            for key in before.keys() | now.keys():
                if now[key] != before[key]:
                    yield dataset, run, *key, now[key] - before[key], now[key]
            before = now


def expected_history(folder):
    for dataset, runs in snapshots(folder).items():
        versions = defaultdict(list)
        for at, run, records in runs:
            last = {brute.as_text(r["id"]): tuple(brute.as_text(r.get(x)) for x in ("name", "brewery_type", "country")) for r in records if r.get("id") is not None}
            for key, values in last.items():
                if not versions[key] or versions[key][-1][0] != values:
                    versions[key].append([values, run, at, run, at, 0])
                versions[key][-1][3:5] = run, at
                versions[key][-1][5] += 1
        for key, found in versions.items():
            yield from ((dataset, key, k, *v[0], *v[1:]) for k, v in enumerate(found, 1))


def parts(pages, one_by_one):
    """The responses with each run added in turn, the last one twice; or all at once."""
    if not one_by_one:
        return [pages]
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("at")).orderBy("at", "run_id").collect()
    cuts = [runs[len(runs) // 5 * k]["at"] for k in range(1, 5)]
    first = pages.groupBy("dataset", "run_id").agg(F.min("fetched_at").alias("at"))
    return [pages.join(first.where(F.col("at") <= F.lit(cut)), ["dataset", "run_id"], "left_semi") for cut in cuts] + [pages, pages]


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("folder, one_by_one", [("sf0.001", True), ("sf0.01", False), ("odd", True)])
def test_gold_and_its_changes(spark, scratch, folder, one_by_one):
    gold = UpdatedGold(spark, f"{scratch}/gold")
    pages = spark.read.parquet(f"{data_dir(folder)}/api_pages.parquet")
    taken = [gold.take_in(part) for part in parts(pages, one_by_one)]
    assert sum(taken) == sum(map(len, snapshots(data_dir(folder)).values())) and (not one_by_one or taken[-1] == 0)
    assert rows(gold.changes()) == sorted(map(repr, expected_changes(data_dir(folder))))
    recount = Counter()
    for dataset, runs in snapshots(data_dir(folder)).items():
        recount.update((dataset, *key) for key in ((brute.as_text(r.get("brewery_type")), brute.as_text(r.get("country")) or None) for r in runs[-1][2]))
    assert {tuple(r)[:3]: r["record_count"] for r in gold.read().collect()} == recount


@pytest.mark.parametrize("folder, one_by_one", [("sf0.001", True), ("sf0.01", False), ("odd", True)])
def test_history_of_breweries(spark, scratch, folder, one_by_one):
    history = BreweryHistory(spark, f"{scratch}/history")
    for part in parts(spark.read.parquet(f"{data_dir(folder)}/api_pages.parquet"), one_by_one):
        history.take_in(part)
    assert rows(history.read()) == sorted(map(repr, expected_history(data_dir(folder))))


@pytest.mark.parametrize("kind", [UpdatedGold, BreweryHistory])
def test_a_failed_run_changes_nothing(spark, scratch, kind):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/api_pages.parquet")
    early, *_ = parts(pages, True)
    table = kind(spark, f"{scratch}/table")
    assert table.read() is None
    table.take_in(early.limit(0))
    assert table.read().count() == 0
    table.take_in(early)
    before = rows(table.read())
    write = table.table.write

    def broken(found, name):
        if name == "runs":
            raise OSError("no space left")
        return write(found, name)

    table.table.write = broken
    with pytest.raises(OSError):
        table.take_in(pages)
    assert rows(table.read()) == before
