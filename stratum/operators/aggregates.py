"""Grouped counts and measure renaming (the gold layer's operators)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURE = "record_count"


def count_by(df: DataFrame, keys: Sequence[str], alias: str = MEASURE) -> DataFrame:
    """Rows per distinct combination of ``keys``.

    Every row counts, repeats included; NULL is a group of its own and differs
    from ``''``; keys compare exactly (case, spaces, Unicode form).  Spark
    plans a partial count per task before the shuffle, so a hot key costs one
    row per task in the exchange, not its whole volume.
    """
    keys = list(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"grouping key(s) {missing} not in {df.columns}")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)).select(*keys, alias)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns without touching values; renaming an absent column raises."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename absent column(s) {missing}; columns are {df.columns}")
    return df.withColumnsRenamed(dict(mapping))
