import collections

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stratum.operators.aggregates import count_by, rename_columns
from stratum.plans.layers import aggregate, read_silver
from stratum.sources.parquet_files import read_partitions, write_parquet
from tests import brute
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def records(spark):
    return spark.read.parquet(f"{data_dir('odd')}/brewery_records.parquet")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioned_round_trip_keeps_values(spark, records, scratch):
    path = f"{scratch}/silver"
    write_parquet(records, path, partition_by=["country"], mode="errorifexists")
    back = read_silver(spark, path, records.schema)
    assert back.columns == records.columns
    expected = records.withColumn("country", F.when(F.col("country") != "", F.col("country")))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_error_if_exists_leaves_first_data(spark, records, scratch):
    path = f"{scratch}/silver"
    small = records.limit(10)
    write_parquet(small, path, partition_by=["country"], mode="errorifexists")
    with pytest.raises(AnalysisException):
        write_parquet(records, path, partition_by=["country"], mode="errorifexists")
    assert read_silver(spark, path, records.schema).count() == 10


def test_partition_values_stay_text(spark, scratch):
    df = spark.createDataFrame(
        [("1", "007"), ("2", "7"), ("3", "A/B=C"), ("4", "United States "), ("5", ""), ("6", None)],
        "id string, country string",
    )
    write_parquet(df, f"{scratch}/s", partition_by=["country"])
    back = read_silver(spark, f"{scratch}/s")
    got = dict(back.select("id", "country").collect())
    assert got == {"1": "007", "2": "7", "3": "A/B=C", "4": "United States ", "5": None, "6": None}


def test_partition_scan_prunes(spark, records, scratch):
    path = f"{scratch}/silver"
    write_parquet(records, path, partition_by=["country"])
    scan = read_partitions(spark, path, "country", ["United States", "Canada"])
    assert "PartitionFilters: [isnotnull(country" in plan_of(scan) or "PartitionFilters: [country" in plan_of(scan)
    expected = records.where(F.col("country").isin("United States", "Canada")).count()
    assert scan.count() == expected


def test_overwrite_replaces_stale_partitions(spark, records, scratch):
    path = f"{scratch}/silver"
    write_parquet(records, path, partition_by=["country"])
    micro = records.where(F.col("brewery_type") == "micro")
    write_parquet(micro, path, partition_by=["country"])
    back = read_silver(spark, path, records.schema)
    assert back.count() == micro.count()
    assert back.where(F.col("brewery_type") != "micro").count() == 0


def test_count_by_matches_python(spark):
    folder = data_dir("odd")
    rows = brute.table(folder, "brewery_records")
    df = spark.read.parquet(f"{folder}/brewery_records.parquet")
    got = {(r[0], r[1]): r[2] for r in count_by(df, ["brewery_type", "country"]).collect()}
    assert got == collections.Counter((r["brewery_type"], r["country"]) for r in rows)
    assert sum(got.values()) == len(rows)


def test_count_by_has_one_exchange_and_partial_aggregate(spark, records):
    plan = plan_of(count_by(records, ["brewery_type", "country"]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_gold_reads_only_the_key_column(spark, records, scratch):
    write_parquet(records, f"{scratch}/silver", partition_by=["country"])
    silver = read_silver(spark, f"{scratch}/silver")
    gold = count_by(silver, ["brewery_type", "country"])
    plan = plan_of(gold)
    assert "ReadSchema: struct<brewery_type:string>" in plan


def test_aggregate_raises_on_missing_silver(spark, scratch):
    with pytest.raises(AnalysisException):
        aggregate(spark, f"{scratch}/nothing", f"{scratch}/gold")


def test_rename_absent_column_raises(spark, records):
    gold = count_by(records, ["brewery_type", "country"])
    assert rename_columns(gold, {"record_count": "n"}).columns == ["brewery_type", "country", "n"]
    with pytest.raises(ValueError):
        rename_columns(gold, {"nope": "n"})


def test_hot_partition_value_is_written_by_many_tasks(spark, scratch):
    import os

    # One country holds a third of the rows.
    rows = spark.range(0, 300_000, 1, 32).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("Hot")).otherwise(
            F.concat(F.lit("C"), (F.col("id") % 50).cast("string"))
        ).alias("country"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        write_parquet(rows, f"{scratch}/s", partition_by=["country"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    hot = [f for f in os.listdir(f"{scratch}/s/country=Hot") if f.endswith(".parquet")]
    assert len(hot) > 8
    assert read_silver(spark, f"{scratch}/s").count() == 300_000
