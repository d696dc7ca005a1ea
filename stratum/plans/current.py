"""A table with one current row per brewery, kept up to date by merging landings."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPDATE_TIME = r"^\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d\.\d{3}Z|\x20\d\d:\d\d:\d\d)\z"


def update_time(column: str = "updated_at") -> Column:
    """The source's update time, in UTC; NULL for text in neither of its two forms."""
    text = F.col(column)
    plain = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z", "")
    return F.when(text.rlike(UPDATE_TIME), plain.try_cast("timestamp_ntz"))


def newest_rows(records: DataFrame, key: str = "id") -> DataFrame:
    """The newest row of each ``key``, whole.

    Rows without a readable update time rank lowest.  Of several newest rows the
    greatest is taken, column by column with nulls lowest, so the result doesn't
    depend on row order, and rows that were merged before change nothing.
    """
    ranked = F.struct(update_time().alias("_updated"), F.struct(*records.columns).alias("row"))
    return records.groupBy(F.col(key).alias("_key")).agg(F.max(ranked).alias("newest")).select("newest.row.*")


class CurrentTable:
    """The current rows below ``path``, replaced as a whole by every merge.

    A merge writes a new version into a folder of its own and then notes it in
    the list of versions, so a merge that fails leaves the table as it was, and
    a query that is reading the old version can finish.  Run one merge at a
    time.  Old versions stay until the deployment expires them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _latest(self) -> tuple[int, str] | None:
        try:
            versions = self.spark.read.schema("version long, folder string").parquet(f"{self.path}/versions")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        newest = versions.agg(F.max(F.struct("version", "folder")).alias("v")).first()["v"]
        return tuple(newest) if newest else None

    def read(self) -> DataFrame | None:
        """The table after the last merge; None before the first."""
        latest = self._latest()
        return self.spark.read.parquet(f"{self.path}/{latest[1]}") if latest else None

    def merge(self, landing: DataFrame) -> DataFrame:
        """Merge a landing with the table's columns into it; the new table."""
        latest = self._latest()
        rows = landing
        if latest:
            rows = self.spark.read.parquet(f"{self.path}/{latest[1]}").unionByName(landing)
        folder = f"data-{uuid.uuid4().hex}"
        newest_rows(rows).write.parquet(f"{self.path}/{folder}")
        version = self.spark.range(1).select(
            F.lit(latest[0] + 1 if latest else 1).cast("long").alias("version"), F.lit(folder).alias("folder")
        )
        version.write.mode("append").parquet(f"{self.path}/versions")
        return self.spark.read.parquet(f"{self.path}/{folder}")
