"""Writing rows' bytes as files, and reading such files back, by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bytes(rows: DataFrame, column: str, path: str, ending: str = "\n", per_file: int = 0, compression: str = "none") -> None:
    """Write ``column`` (binary) as files below ``path``: each row's bytes, then ``ending``.

    Spark's text writer copies a value's bytes as they are, on any storage, and
    its commit keeps the files of finished tasks only.  ``per_file`` bounds the
    rows of one file.
    """
    writer = rows.select(F.col(column).cast("string").alias("value")).write.option("lineSep", ending)
    writer.option("maxRecordsPerFile", per_file).option("compression", compression).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file below ``path`` as one row: its path and its ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
