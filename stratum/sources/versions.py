"""Tables made of several folders that readers see change all at once.

Below a table's path, ``versions`` lists which folders make up each version.  A
writer adds folders of its own and then one row there, so a writer that fails
leaves the table as it was, and a query that reads an older version can finish.
Run one writer at a time; folders that no version names any more stay until the
deployment expires them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedFolders:
    """Named parts of a table; each part is a Parquet folder below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> tuple[int, dict[str, str]]:
        """Number of the newest version and its parts; 0 and none before the first."""
        try:
            versions = self.spark.read.schema("version long, parts map<string,string>").parquet(f"{self.path}/versions")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        newest = versions.agg(F.max("version").alias("version"), F.max_by("parts", "version").alias("parts")).first()
        return newest["version"] or 0, newest["parts"] or {}

    def read(self, *names: str) -> DataFrame | None:
        """The rows of the named parts, of all parts whose name starts with a name that ends in ``*``."""
        parts = self.latest()[1]
        folders = [
            f"{self.path}/{folder}" for part, folder in sorted(parts.items())
            if any(part == name or name.endswith("*") and part.startswith(name[:-1]) for name in names)
        ]
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, rows: DataFrame, name: str) -> str:
        """Write a folder for a part; it counts from the next ``commit`` on."""
        folder = f"{name}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        return folder

    def commit(self, changed: dict[str, str]) -> int:
        """Make a new version in which the parts ``changed`` are the given folders and all others stay."""
        version, parts = self.latest()
        pairs = [F.lit(text) for pair in (parts | changed).items() for text in pair]
        row = self.spark.range(1).select(F.lit(version + 1).cast("long").alias("version"), F.create_map(*pairs).alias("parts"))
        row.write.mode("append").parquet(f"{self.path}/versions")
        return version + 1
