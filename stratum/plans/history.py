"""Every version of each brewery, with the runs that showed it.

Bronze, silver and gold only hold what the last run showed.  The history keeps
what earlier runs showed: a version is a brewery's name, type and country, and
lasts until a later snapshot shows the brewery with other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.operators.responses import with_records
from stratum.operators.runs import later_responses, numbered_runs
from stratum.session import fresh_location
from stratum.sources.versions import VersionedFolders

VALUES = ("name", "brewery_type", "country")
COLUMNS = ("dataset", "id", "version", *VALUES, "first_run_id", "first_run_at", "last_run_id", "last_run_at", "snapshots")


class BreweryHistory:
    """The history below ``path``, extended by later runs.

    Versions that were followed by another one never change again and are only
    added to.  The newest version of each brewery is kept apart and replaced by
    every call, all at once; a call that fails leaves the history as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedFolders(spark, path)

    def read(self) -> DataFrame | None:
        """One row per dataset, brewery and version; None before the first run."""
        return self.table.read("newest", "past-*")

    def take_in(self, responses: DataFrame) -> int:
        """Extend the history by the runs that follow those taken in before; the number of snapshots.

        Of several records with one id in a snapshot the last counts, by
        ``fetched_at``, ``request_id`` and place in the response; records without
        an id are left out.  A snapshot that doesn't show a brewery doesn't end
        its version.  Runs taken in already change nothing.
        """
        later = later_responses(responses, self.table.read("runs-*"))
        parsed = with_records(later, keep=("dataset", "run_id", "run_at", "fetched_at", "request_id"))
        records = parsed.where("_records IS NOT NULL").select("dataset", "run_id", "run_at", "fetched_at", "request_id", F.posexplode_outer("_records").alias("at", "r"))
        shown = records.groupBy("dataset", "run_id", "run_at", F.col("r")["id"].alias("id")).agg(
            F.max_by(F.struct(*[F.col("r")[x].alias(x) for x in VALUES]), F.struct("fetched_at", "request_id", "at")).alias("shown")
        )
        path = fresh_location(self.spark, "shown-breweries")
        shown.write.parquet(path)
        shown = self.spark.read.parquet(path)
        runs = numbered_runs(shown)
        snapshots = runs.count()
        if not snapshots and self.table.latest()[0]:
            return 0

        rows = shown.where("id IS NOT NULL").select(
            "dataset", "id", F.lit(0).cast("long").alias("version"), "shown.*",
            F.col("run_id").alias("first_run_id"), F.col("run_at").alias("first_run_at"),
            F.col("run_id").alias("last_run_id"), F.col("run_at").alias("last_run_at"), F.lit(1).cast("long").alias("snapshots"),
        )
        known = self.table.read("newest")
        if known is not None:
            rows = rows.unionByName(known)  # the version so far comes first: its runs are the older ones
        order = Window.partitionBy("dataset", "id").orderBy("last_run_at", "last_run_id")
        values = F.struct(*VALUES)
        new = F.row_number().over(order).cast("long").alias("row"), (~values.eqNullSafe(F.lag(values).over(order))).cast("long").alias("new")
        # The first row starts from its stored number, or from 1.
        flagged = rows.select("*", *new, F.first("version").over(order).alias("base"))
        step = F.when(F.col("row") == 1, F.greatest("base", F.lit(1))).otherwise(F.col("new"))
        versions = (
            flagged.withColumn("version", F.sum(step).over(order))
            .groupBy("dataset", "id", "version", *VALUES)
            .agg(
                F.min(F.struct("first_run_at", "first_run_id")).alias("first"), F.max(F.struct("last_run_at", "last_run_id")).alias("last"),
                F.sum("snapshots").alias("snapshots"),
            )
            .select("dataset", "id", "version", *VALUES, "first.*", "last.*", "snapshots").select(*COLUMNS)
        )
        path = fresh_location(self.spark, "brewery-versions")
        newest = F.max("version").over(Window.partitionBy("dataset", "id")) == F.col("version")
        versions.withColumn("is_newest", newest).write.parquet(path)
        versions = self.spark.read.parquet(path)
        number = self.table.latest()[0] + 1
        self.table.commit({
            "newest": self.table.write(versions.where("is_newest").select(*COLUMNS), "newest"),
            f"past-{number:06}": self.table.write(versions.where("NOT is_newest").select(*COLUMNS), "past"),
            f"runs-{number:06}": self.table.write(runs.select("dataset", "run_at", "run_id"), "runs"),
        })
        return snapshots
