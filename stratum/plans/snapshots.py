"""What each extract run changed against the snapshot before it.

Bronze, silver and gold are overwritten by every run, so they can't tell which
breweries came, went or changed.  The responses of past runs can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.responses import with_records
from stratum.session import fresh_location

#: A record counts as changed when one of these fields differs.
COMPARED = ("name", "brewery_type", "country")


def snapshot_changes(responses: DataFrame) -> DataFrame:
    """One row per brewery that differs between a dataset's run and the run before it.

    A snapshot is all records of one run's usable responses; a run without a
    usable response has none, one that got only ``[]`` an empty one.  Runs are
    ordered by their earliest ``fetched_at``, then ``run_id``.  ``change`` is
    ``added``, ``removed`` or ``changed``; ``partial`` marks comparisons in which
    a response of either run was unusable, so that a page may be missing.
    Records without an id are left out, and repeated records count once.

    Every body is parsed once: the distinct records of each run are stored in
    the session's checkpoint folder and compared from there.
    """
    spark = responses.sparkSession
    parsed = with_records(responses, keep=("dataset", "run_id", "fetched_at"))
    # An unusable or empty response still gives one row, for its run's sake.
    rows = parsed.select(
        "dataset", "run_id", "fetched_at", F.col("_records").isNotNull().alias("usable"), F.explode_outer("_records").alias("r")
    )
    fields = ("id", *COMPARED)
    path = fresh_location(spark, "snapshots")
    (
        rows.select("dataset", "run_id", "fetched_at", "usable", *[F.col("r")[name].alias(name) for name in fields])
        .groupBy("dataset", "run_id", *fields)
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("usable").alias("any_usable"),
            F.min("usable").alias("all_usable"),
        )
        .write.parquet(path)
    )
    records = spark.read.parquet(path)
    differing = (
        records.where("id IS NOT NULL")
        .join(_comparisons(records), ["dataset", "run_id"])
        .groupBy("dataset", "later_run_id", "earlier_run_id", "partial", *fields)
        .agg(F.max("is_later").alias("later"), F.min("is_later").alias("only_later"))
        .groupBy("dataset", "later_run_id", "earlier_run_id", "partial", "id")
        .agg(
            F.max("later").alias("in_later"),
            F.min("only_later").alias("not_in_earlier"),
            # A version of the record that only one of the two runs has.
            F.max(F.col("later") == F.col("only_later")).alias("differs"),
        )
        .where("differs")
    )
    change = F.when(F.col("not_in_earlier"), "added").when(~F.col("in_later"), "removed").otherwise("changed")
    return differing.select(
        "dataset",
        F.col("later_run_id").alias("run_id"),
        "id",
        F.col("earlier_run_id").alias("previous_run_id"),
        change.alias("change"),
        "partial",
    )


def _comparisons(records: DataFrame) -> DataFrame:
    """The comparisons that each run takes part in: one as the later run, one as the earlier."""
    runs = (
        records.groupBy("dataset", "run_id")
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("any_usable").alias("any_usable"),
            F.min("all_usable").alias("complete"),
        )
        .where("any_usable")
    )
    order = Window.partitionBy("dataset").orderBy("first_fetched_at", "run_id")
    pairs = runs.select(
        "dataset",
        F.col("run_id").alias("later_run_id"),
        F.lag("run_id").over(order).alias("earlier_run_id"),
        (~F.col("complete") | ~F.lag("complete").over(order)).alias("partial"),
    ).where("earlier_run_id IS NOT NULL")
    sides = F.array(
        F.struct(F.col("later_run_id").alias("run_id"), F.lit(True).alias("is_later")),
        F.struct(F.col("earlier_run_id").alias("run_id"), F.lit(False).alias("is_later")),
    )
    return pairs.select("*", F.inline(sides))
