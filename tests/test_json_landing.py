import os

import pytest
from pyspark.sql import functions as F

from stratum.plans.layers import convert
from stratum.sources.json_files import ARRAY, inferred_columns, land_json, read_json
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def records(spark):
    return spark.read.parquet(f"{data_dir('odd')}/brewery_records.parquet")


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_replaces_previous_snapshot(spark, records, scratch):
    path = f"{scratch}/bronze"
    land_json(records.where(F.col("country") == "Canada"), path)
    land_json(records, path)
    back = read_json(spark, path).select(*records.columns)
    assert back.count() == records.count()
    assert same_rows(back, records)


def test_array_and_lines_layouts_scan_alike(spark, records, scratch):
    land_json(records, f"{scratch}/arr", layout=ARRAY, max_array_records=1000)
    land_json(records, f"{scratch}/lines")
    arr = read_json(spark, f"{scratch}/arr").select(*records.columns)
    lines = read_json(spark, f"{scratch}/lines").select(*records.columns)
    files = [f for f in os.listdir(f"{scratch}/arr") if f.startswith("part-")]
    assert len(files) >= records.count() // 1000
    for f in files:
        with open(f"{scratch}/arr/{f}", encoding="utf-8") as fh:
            text = fh.read().rstrip("\n")
        assert "\n" not in text and text.startswith("[") and text.endswith("]")
    assert same_rows(arr, records) and same_rows(lines, records)


def test_all_null_column_survives_inference(spark, scratch):
    df = spark.createDataFrame([("1", None), ("2", None)], "id string, note string")
    land_json(df, f"{scratch}/b")
    cols = dict(inferred_columns(spark, f"{scratch}/b").collect())
    assert cols == {"id": "string", "note": "string"}


def test_declared_schema_ignores_other_fields(spark, records, scratch):
    land_json(records, f"{scratch}/b")
    typed = read_json(spark, f"{scratch}/b", schema="id string, country string, missing double")
    assert typed.columns == ["id", "country", "missing"]
    assert typed.where(F.col("missing").isNotNull()).count() == 0
    assert same_rows(typed.select("id", "country"), records.select("id", "country"))


def test_convert_refuses_input_without_partition_column(spark, scratch):
    df = spark.createDataFrame([("1", "micro")], "id string, brewery_type string")
    land_json(df, f"{scratch}/b")
    with pytest.raises(ValueError, match="partition column"):
        convert(spark, f"{scratch}/b", f"{scratch}/s")
    assert not os.path.exists(f"{scratch}/s")


def test_convert_refuses_empty_snapshot_without_schema(spark, scratch):
    empty = spark.createDataFrame([], "id string, country string")
    land_json(empty, f"{scratch}/b")
    with pytest.raises(ValueError, match="no records"):
        convert(spark, f"{scratch}/b", f"{scratch}/s")
    assert not os.path.exists(f"{scratch}/s")
    silver = convert(spark, f"{scratch}/b", f"{scratch}/s2", empty_schema="id string, country string")
    assert silver.count() == 0


def test_one_line_array_snapshot_reads_like_lines(spark, scratch):
    # A response body made up for this test, landed as it came: one JSON
    # array on one line.
    os.makedirs(f"{scratch}/one")
    with open(f"{scratch}/one/breweries.json", "w", encoding="utf-8") as fh:
        fh.write('[{"id":"1","country":"A"},{"id":"2","country":null},{"id":"3"}]')
    rows = read_json(spark, f"{scratch}/one").orderBy("id").collect()
    assert [(r["id"], r["country"]) for r in rows] == [("1", "A"), ("2", None), ("3", None)]


def test_timestamps_and_embedded_json_survive_landing(spark, scratch):
    events = spark.read.parquet(f"{data_dir('sf0.01')}/events.parquet")
    land_json(events, f"{scratch}/events")
    back = read_json(spark, f"{scratch}/events", schema=events.schema)
    assert back.count() == events.count()
    assert same_rows(back, events)
    land_json(events, f"{scratch}/events_arr", layout=ARRAY, max_array_records=3000)
    assert same_rows(read_json(spark, f"{scratch}/events_arr", schema=events.schema), events)
