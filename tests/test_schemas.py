import datetime as dt
import json
from collections import defaultdict

import pytest

from stratum.plans.schemas import schema_history
from tests.conftest import data_dir
from tests.test_run_tables import snapshots

KINDS = {bool: "boolean", int: "integer", float: "number", str: "string", list: "array", dict: "object"}


def fields(value, path, found):
    if path:
        found[path].add(KINDS.get(type(value)))
    if isinstance(value, dict):
        for name, inner in value.items():
            fields(inner, f"{path}.{name}" if path else name, found)
    elif isinstance(value, list):
        for inner in value:
            fields(inner, f"{path}[]", found)
    return found


def expected(folder):
    for dataset, runs in snapshots(folder).items():
        before = defaultdict(set)
        for _, run, records in runs:
            holders, types = defaultdict(int), defaultdict(set)
            for record in records:
                for path, kinds in fields(record, "", defaultdict(set)).items():
                    holders[path] += 1
                    types[path] |= kinds - {None}
            for path, n in holders.items():
                listed = types[path] - ({"integer"} if "number" in types[path] else set())
                before[path] |= listed
                yield dataset, run, path, sorted(listed), n, len(before[path]) > 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_fields_and_types_of_each_run(spark, folder):
    found = schema_history(spark.read.parquet(f"{data_dir(folder)}/api_pages.parquet"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected(data_dir(folder))))


def test_types_that_change_between_runs(spark):
    runs = [
        [{"a": 1, "b": None, "c": {"d.e": [1, "x", [True]]}}, {"a": 2.0}], [{"a": 3, "b": "t"}], "not JSON", [], [{"a": "4", "b": "t", "c": 10**30}],
    ]
    start = dt.datetime(2026, 3, 1)
    pages = [("d", k, start + dt.timedelta(hours=k), 200, None, r if isinstance(r, str) else json.dumps(r)) for k, r in enumerate(runs)]
    rows = spark.createDataFrame(pages, "dataset string, run_id long, fetched_at timestamp_ntz, status int, error string, body string")
    found = {(r["run_id"], r["field"]): (r["types"], r["records"], r["conflict"]) for r in schema_history(rows).collect()}
    assert found == {
        (0, "a"): (["number"], 2, False), (0, "b"): ([], 1, False), (0, "c"): (["object"], 1, False), (0, "c.d.e"): (["array"], 1, False),
        (0, "c.d.e[]"): (["array", "integer", "string"], 1, True), (0, "c.d.e[][]"): (["boolean"], 1, False),
        (1, "a"): (["integer"], 1, True), (1, "b"): (["string"], 1, False),
        (4, "a"): (["string"], 1, True), (4, "b"): (["string"], 1, False), (4, "c"): (["integer"], 1, True),
    }
    assert schema_history(rows.limit(0)).collect() == []
