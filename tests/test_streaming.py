from pyspark.sql import functions as F

from stratum.plans.layers import read_silver
from stratum.sources.json_files import land_json
from stratum.streaming import convert_new_files
from tests.conftest import data_dir


def test_new_files_are_converted_once(spark, scratch):
    records = spark.read.parquet(f"{data_dir('odd')}/brewery_records.parquet")
    landing, silver, cp = f"{scratch}/landing", f"{scratch}/silver", f"{scratch}/cp"
    first = records.where(F.col("brewery_type") == "micro")
    rest = records.where(~F.coalesce(F.col("brewery_type") == "micro", F.lit(False)))
    land_json(first, f"{landing}/a")
    convert_new_files(spark, f"{landing}/*", silver, cp, records.schema)
    assert read_silver(spark, silver, records.schema).count() == first.count()
    land_json(rest, f"{landing}/b")
    convert_new_files(spark, f"{landing}/*", silver, cp, records.schema)
    convert_new_files(spark, f"{landing}/*", silver, cp, records.schema)
    back = read_silver(spark, silver, records.schema)
    expected = records.withColumn("country", F.when(F.col("country") != "", F.col("country")))
    assert back.count() == records.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
