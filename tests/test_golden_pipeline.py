"""A small hand-written snapshot through convert, aggregate and publish."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from stratum.plans.layers import aggregate, convert, read_silver
from stratum.sources.parquet_files import write_parquet

# Records made up for this test: a duplicate, keys differing in case, NULL,
# missing and empty keys, non-ASCII text, a path separator in a partition
# value, nested fields and a column that is always null.
RECORDS = [
    '{"id":"1","name":"Alder","brewery_type":"micro","country":"United States","note":null}',
    '{"id":"1","name":"Alder","brewery_type":"micro","country":"United States","note":null}',
    '{"id":"2","name":"Birch","brewery_type":"Micro","country":"United States"}',
    '{"id":"3","name":"Cedar","brewery_type":"large","country":"Österreich","geo":{"lat":48.2,"lon":16}}',
    '{"id":"4","name":"Elm","brewery_type":null,"country":"A/B=C","tags":["x","y"]}',
    '{"id":"5","name":"Fir","brewery_type":"micro","country":null}',
    '{"id":"6","name":"Hazel","brewery_type":"micro","country":""}',
    '{"id":"7","name":"Larch","brewery_type":"micro"}',
]

GOLD = {
    ("micro", "United States"): 2,
    ("Micro", "United States"): 1,
    ("large", "Österreich"): 1,
    (None, "A/B=C"): 1,
    ("micro", None): 3,
}


def land(folder, lines, one_array=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        if one_array:
            fh.write("[" + ",".join(lines) + "]")
        else:
            fh.write("\n".join(lines) + "\n")


def gold_of(df):
    return {(r["brewery_type"], r["country"]): r["record_count"] for r in df.collect()}


def test_second_runs(spark, scratch):
    land(f"{scratch}/b1", RECORDS)
    land(f"{scratch}/b2", RECORDS[:3])
    convert(spark, f"{scratch}/b1", f"{scratch}/silver")
    first = gold_of(aggregate(spark, f"{scratch}/silver", f"{scratch}/gold"))
    convert(spark, f"{scratch}/b1", f"{scratch}/silver")
    assert gold_of(aggregate(spark, f"{scratch}/silver", f"{scratch}/gold")) == first
    convert(spark, f"{scratch}/b2", f"{scratch}/silver")
    gold = gold_of(aggregate(spark, f"{scratch}/silver", f"{scratch}/gold"))
    assert gold == {("micro", "United States"): 2, ("Micro", "United States"): 1}
    assert [d for d in os.listdir(f"{scratch}/silver") if d.startswith("country=")] == [
        "country=United States"
    ]


def test_error_if_exists_and_missing_silver(spark, scratch):
    land(f"{scratch}/b", RECORDS)
    silver = convert(spark, f"{scratch}/b", f"{scratch}/s")
    with pytest.raises(AnalysisException):
        write_parquet(silver, f"{scratch}/s", partition_by=["country"], mode="errorifexists")
    assert read_silver(spark, f"{scratch}/s").count() == 8
    with pytest.raises(AnalysisException):
        aggregate(spark, f"{scratch}/missing", f"{scratch}/g")
    assert not os.path.exists(f"{scratch}/g")


def test_values_survive_unchanged(spark, scratch):
    land(f"{scratch}/b", RECORDS)
    silver = convert(spark, f"{scratch}/b", f"{scratch}/s")
    rows = {r["id"]: r for r in silver.collect() if r["id"] in ("3", "4", "6")}
    assert rows["3"]["country"] == "Österreich" and rows["3"]["geo"]["lat"] == 48.2
    assert rows["4"]["country"] == "A/B=C" and list(rows["4"]["tags"]) == ["x", "y"]
    assert rows["6"]["country"] is None
    assert all(r["note"] is None for r in silver.collect())
    assert json.loads(json.dumps(rows["3"]["geo"].asDict())) == {"lat": 48.2, "lon": 16}
