"""Silver and gold layers as Parquet.

Partitioned writes are rebalanced on the partition columns first: without it
every task writes one file per value it meets, which at scale gives tasks x
values small files.  The rebalance is one shuffle whose partitions adaptive
execution splits when a value is hot, so a value holding a third of all rows
is still written by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    max_records_per_file: int | None = None,
    counter: Observation | None = None,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``partition_by`` each distinct value gets a ``col=value`` directory;
    NULL and ``''`` share the default partition and read back as NULL.
    ``mode="overwrite"`` replaces the whole dataset, dropping partitions that
    the new data lacks; ``"errorifexists"`` raises on an existing target and
    leaves it unchanged.  With ``counter`` the written rows are counted while
    writing (``counter.get["rows"]`` afterwards), without another pass.
    """
    cols = list(partition_by)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"partition column(s) {missing} not in {df.columns}")
    if counter is not None:
        df = df.observe(counter, F.count(F.lit(1)).alias("rows"))
    out = df.hint("rebalance", *cols) if cols else df
    writer = out.write.mode(mode)
    # Static overwrite: a snapshot replaces every partition, stale ones included.
    writer = writer.option("partitionOverwriteMode", "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def read_parquet(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str | None = None,
    string_partitions: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet dataset, restoring partition columns from directory names.

    Partition values are typed by inference unless told otherwise: pass the
    schema the data was written with, or name the partition columns in
    ``string_partitions`` to keep them as text (``"007"`` stays ``"007"``
    instead of becoming 7).
    """
    if schema is None and string_partitions:
        inferred = spark.read.parquet(path).schema
        names = set(string_partitions)
        schema = StructType(
            [
                StructField(f.name, StringType(), True) if f.name in names else f
                for f in inferred.fields
            ]
        )
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    column: str,
    values: Sequence[str],
    *,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read only the partitions whose ``column`` equals one of ``values`` exactly.

    The predicate is on the partition column, so the scan prunes the other
    directories instead of filtering their rows.
    """
    cond: Column = F.col(column).isin(list(values))
    data = read_parquet(
        spark, path, schema=schema, string_partitions=() if schema is not None else (column,)
    )
    return data.where(cond)
