"""Reconciliation of gold against silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.aggregates import MEASURE


def reconcile(
    silver: DataFrame,
    gold: DataFrame,
    keys: tuple[str, ...] = ("brewery_type", "country"),
    measure: str = MEASURE,
) -> DataFrame:
    """One row: silver_rows, gold_total, gold_groups, repeated_keys.

    gold_total must equal silver_rows and repeated_keys (key combinations,
    NULLs compared as equal, found in more than one gold row) must be 0;
    otherwise evaluating the result raises.  Silver and gold are reduced to
    one row each and combined by a union, so no join is planned.
    """
    silver_side = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    per_key = gold.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(measure).alias("total")
    )
    gold_side = per_key.agg(
        F.sum("total").cast("bigint").alias("gold_total"),
        F.sum("n").cast("bigint").alias("gold_groups"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )
    both = silver_side.unionByName(gold_side, allowMissingColumns=True).agg(
        F.coalesce(F.max("silver_rows"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce(F.max("gold_total"), F.lit(0)).cast("bigint").alias("gold_total"),
        F.coalesce(F.max("gold_groups"), F.lit(0)).cast("bigint").alias("gold_groups"),
        F.coalesce(F.max("repeated_keys"), F.lit(0)).cast("bigint").alias("repeated_keys"),
    )
    ok = (F.col("gold_total") == F.col("silver_rows")) & (F.col("repeated_keys") == 0)
    # A filter, so that the check runs whichever columns are read.
    failure = F.raise_error(F.lit("gold does not reconcile with silver")).cast("boolean")
    return both.where(F.when(ok, F.lit(True)).otherwise(failure))
