"""Current rows, changes between runs and the event archive."""

import datetime as dt
import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from stratum.plans.current import CurrentTable
from stratum.plans.jobs import changes_between_runs
from stratum.plans.snapshots import snapshot_changes
from stratum.streaming import archive_new_events, read_events
from tests import brute
from tests.conftest import data_dir

ROWS = "id string, name string, n double, updated_at string, tags array<string>"


def values(df):
    return sorted(map(repr, df.collect()))


def test_merging_in_parts_and_twice_gives_the_same_rows(spark, scratch):
    rows = [
        ("a", "old", 1.0, "2026-03-01T10:00:00.000Z", None),
        ("a", "new", 1.0, "2026-03-01 10:00:01", None),
        ("a", "no date", 1.0, "2026-13-01 10:00:01", None),
        ("b", None, 1.0, "soon", ["x"]),
        ("b", None, 1.0, None, ["x"]),
        ("b", None, 1.0, "soon", ["x", "a"]),
        ("c", "é", None, None, None),
        ("c", "z", 5.0, None, None),
    ]
    expected = sorted(repr(r) for r in spark.createDataFrame([rows[1], rows[5], rows[6]], ROWS).collect())
    random.seed(3)
    for k in range(2):
        table = CurrentTable(spark, f"{scratch}/current-{k}")
        assert table.read() is None
        random.shuffle(rows)
        for part in (rows[:4], rows[4:], rows[:4]):
            table.merge(spark.createDataFrame(part, ROWS))
        assert values(table.read()) == expected


def test_a_failed_merge_leaves_the_table(spark, scratch):
    table = CurrentTable(spark, f"{scratch}/current")
    table.merge(spark.createDataFrame([("a", "x", 1.0, None, None)], ROWS))
    before = values(table.read())
    broken = spark.createDataFrame([("b", "x", 1.0, None, None)], ROWS).selectExpr(
        "id", "raise_error('broken landing') AS name", "n", "updated_at", "tags"
    )
    with pytest.raises(Exception, match="broken landing"):
        table.merge(broken)
    assert values(table.read()) == before


def response(run, minute, records, dataset="d", status=200):
    body = records if isinstance(records, str) else json.dumps(records)
    return (dataset, run, dt.datetime(2026, 3, 1, 0, minute), status, None, body)


PAGES = "dataset string, run_id long, fetched_at timestamp_ntz, status int, error string, body string"


def test_changes_between_snapshots(spark):
    a, b, b2, c = ({"id": i, "name": n} for i, n in (("a", "A"), ("b", "B"), ("b", "B2"), ("c", None)))
    pages = [
        response(1, 0, [a, b, b]),
        response(5, 1, "not JSON"),  # a run without a snapshot
        response(2, 2, [a, b2, {"name": "no id"}]),
        response(2, 3, [b, c]),
        response(3, 4, []),
        response(4, 5, [c]),
        response(4, 6, "", status=500),
        response(9, 0, [a], dataset="other"),
    ]
    found = {tuple(r) for r in snapshot_changes(spark.createDataFrame(pages, PAGES)).collect()}
    assert found == {
        ("d", 2, "b", 1, "changed", False), ("d", 2, "c", 1, "added", False),
        ("d", 3, "a", 2, "removed", False), ("d", 3, "b", 2, "removed", False), ("d", 3, "c", 2, "removed", False),
        ("d", 4, "c", 3, "added", True),
    }
    assert snapshot_changes(spark.createDataFrame([], PAGES)).count() == 0


def expected_changes(folder):
    runs = defaultdict(list)
    for row in pq.read_table(f"{folder}/api_pages.parquet").to_pylist():
        runs[row["dataset"], row["run_id"]].append(row)
    snapshots = defaultdict(list)
    for (dataset, run), rows in runs.items():
        usable = [r for r in rows if brute.usable(r)]
        versions = defaultdict(set)
        for record in (x for r in usable for x in brute.parse_body(r["body"])):
            if record.get("id") is not None:
                versions[record["id"]].add(tuple(brute.as_text(record.get(k)) for k in ("name", "brewery_type", "country")))
        if usable:
            snapshots[dataset].append((min(r["fetched_at"] for r in rows), run, len(usable) < len(rows), versions))
    for dataset, ordered in snapshots.items():
        ordered.sort(key=lambda s: s[:2])
        for (_, run, gap, old), (_, later, later_gap, new) in zip(ordered, ordered[1:]):
            for key in old.keys() | new.keys():
                if old.get(key) != new.get(key):
                    change = "added" if key not in old else "removed" if key not in new else "changed"
                    yield dataset, later, key, run, change, gap or later_gap


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_changes_equal_brute_force(spark, folder):
    found = [tuple(r) for r in changes_between_runs(spark, data_dir(folder)).collect()]
    assert len(found) == len(set(found)) and set(found) == set(expected_changes(data_dir(folder)))


def test_events_are_archived_once_over_deliveries_and_restarts(spark, scratch):
    states = ["FAILED", "SUCCEEDED", None, "TIMEOUT", "STOPPED", "failed"]
    events = spark.createDataFrame([(i, states[i % 6]) for i in range(60)], "step_run_id long, state string")
    source, archive, failures = f"{scratch}/source", f"{scratch}/archive", f"{scratch}/failures"

    def deliver(rows):
        rows.write.mode("append").parquet(source)
        for _ in range(2):  # the second call finds nothing new
            archive_new_events(spark, source, archive, failures, f"{scratch}/checkpoint", events.schema, max_files_per_batch=2)

    deliver(events.where("step_run_id >= 20").unionByName(events.where("step_run_id = 30")))
    deliver(events.where("step_run_id < 40"))
    assert values(read_events(spark, archive, events.schema)) == values(events)
    failed = events.where("state IN ('FAILED', 'TIMEOUT', 'STOPPED')")
    assert values(read_events(spark, failures, events.schema)) == values(failed)
