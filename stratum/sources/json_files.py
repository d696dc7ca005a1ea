"""Bronze snapshots: landing records as raw JSON and scanning them back.

Two layouts are written:

* ``"lines"`` (default) - JSON Lines, one record per line.  Files are split by
  the scan, so a large snapshot is read by many tasks.
* ``"array"`` - each file holds one JSON array on a single line, the layout a
  single API response has.  A line cannot be split, so arrays are cut into
  chunks of bounded size, one chunk per file.

Both layouts are read by the same scan: Spark's line-mode JSON reader turns a
top-level array into one row per element.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.functions.records import JSON_WRITE_OPTIONS, record_json

LINES = "lines"
ARRAY = "array"

# Upper bounds of one array chunk in the "array" layout.
ARRAY_CHUNK_RECORDS = 50_000
ARRAY_CHUNK_BYTES = 64 * 1024 * 1024


def _array_chunks(max_records: int, max_bytes: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[str] = []
        size = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                pending.append(text)
                size += len(text) + 1
                if len(pending) >= max_records or size >= max_bytes:
                    yield pa.RecordBatch.from_pydict({"value": ["[" + ",".join(pending) + "]"]})
                    pending, size = [], 0
        if pending:
            yield pa.RecordBatch.from_pydict({"value": ["[" + ",".join(pending) + "]"]})

    return join


def land_json(
    df: DataFrame,
    path: str,
    *,
    layout: str = LINES,
    mode: str = "overwrite",
    max_array_records: int = ARRAY_CHUNK_RECORDS,
    max_array_bytes: int = ARRAY_CHUNK_BYTES,
) -> None:
    """Write ``df`` as a UTF-8 JSON snapshot at ``path``, null fields kept.

    ``mode="overwrite"`` replaces the previous snapshot as a whole; nothing of
    it is left behind.
    """
    if layout == LINES:
        df.write.mode(mode).options(**JSON_WRITE_OPTIONS).json(path)
        return
    if layout != ARRAY:
        raise ValueError(f"unknown layout {layout!r}; use {LINES!r} or {ARRAY!r}")
    texts = df.select(record_json(df).alias("value"))
    arrays = texts.mapInArrow(_array_chunks(max_array_records, max_array_bytes), "value string")
    # One array line per file, so every file is a single JSON array.
    arrays.write.mode(mode).option("maxRecordsPerFile", 1).text(path)


def land_json_texts(texts: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write one already encoded JSON text per line (column ``record``)."""
    texts.select(F.col("record").alias("value")).write.mode(mode).text(path)


def read_json(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str | None = None,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Scan a JSON snapshot in either layout.

    Without ``schema`` the schema is inferred from all records (one extra pass
    over the files); with it, no inference pass runs and undeclared fields are
    ignored.  Malformed records raise by default (``FAILFAST``) instead of
    being turned into NULL rows.
    """
    reader = spark.read.option("mode", mode).options(
        timestampFormat=JSON_WRITE_OPTIONS["timestampFormat"],
        timestampNTZFormat=JSON_WRITE_OPTIONS["timestampNTZFormat"],
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def inferred_columns(spark: SparkSession, path: str) -> DataFrame:
    """Column names and lower-case type names that inference gives a snapshot."""
    schema = read_json(spark, path).schema
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
        for f in schema.fields
    ]
    if not rows:
        return spark.range(0).select(
            F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("data_type"),
        )
    return spark.range(1).select(F.inline(F.array(*rows)))
