"""Connected components of links between rows, found by Spark joins and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import fresh_location


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: ``id`` and ``component``.

    ``links`` has two columns ``a`` and ``b`` of integers or text; order, repeats and links
    of an id to itself don't matter, links with a null end are ignored.  Ids
    without a link have no row.

    Each round points every id to the smallest id around it: first larger
    neighbours, then the smaller ones of each id are hung below its smallest.
    Rounds end when links form stars, after a number that grows with the
    logarithm of the longest chain.  Links are stored between rounds.  Stored
    links are far smaller than in memory, so joins are told not to broadcast
    them by the size of their files.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame) -> tuple[DataFrame, tuple]:
        """The rows, written and read back, and a checksum of them."""
        path = fresh_location(spark, "components")
        rows.write.parquet(path)
        found = spark.read.parquet(path)
        return found, tuple(found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, mark = stored(ends.where("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct())
    while True:
        # The larger neighbours of each id move to the smallest id around it.
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then each id and its smaller neighbours move to the smallest of these.
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = F.array(F.col("a"), F.col("b"))
        small = large.join(smallest.hint("merge"), "a").select(F.explode(moved).alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        now, new = stored(small)
        if new == mark:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        mark = new
