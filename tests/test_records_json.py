import json

import pytest
from pyspark.sql import functions as F

from stratum.functions.records import record_json
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trip_gives_back_every_row(spark, folder):
    records = spark.read.parquet(f"{data_dir(folder)}/brewery_records.parquet")
    encoded = records.select(record_json(records).alias("record"))
    decoded = encoded.select(F.from_json("record", records.schema).alias("r")).select("r.*")
    assert decoded.count() == records.count()
    assert decoded.exceptAll(records).count() == 0
    assert records.exceptAll(decoded).count() == 0


def test_nulls_are_written_out(spark):
    df = spark.createDataFrame([("1", None, None, [])], "id string, a string, b double, t array<string>")
    text = df.select(record_json(df).alias("r")).first()["r"]
    assert json.loads(text) == {"id": "1", "a": None, "b": None, "t": []}
