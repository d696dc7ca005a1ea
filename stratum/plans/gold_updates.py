"""Gold kept up to date from run to run, by the changes alone.

Recounting silver reads every record again.  Here, each new snapshot is counted
once and compared with the stored counts; what differs is logged and merged into
them, so earlier records are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.responses import with_records
from stratum.operators.runs import later_responses, numbered_runs
from stratum.session import fresh_location
from stratum.sources.versions import VersionedFolders

KEYS = ("brewery_type", "country")


class UpdatedGold:
    """Record counts of each dataset's current snapshot below ``path``, and the log of their changes.

    Counts are per brewery type and country, compared exactly; a missing or
    empty country is null, and null is a group.  Counts, log and the list of runs
    that were taken in change all at once, or not at all if a run fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedFolders(spark, path)

    def read(self) -> DataFrame | None:
        """Current counts: ``dataset``, the keys and ``record_count``; None before the first run."""
        return self.table.read("gold")

    def changes(self) -> DataFrame | None:
        """All changes so far: ``dataset``, ``run_id``, the keys, ``count_change`` and the new ``record_count``."""
        return self.table.read("changes-*")

    def take_in(self, responses: DataFrame) -> int:
        """Take in the runs that follow those taken in before, in order; the number of snapshots.

        Each snapshot takes the place of the dataset's one before it.  Runs
        without a snapshot change nothing, and neither does a run that was taken
        in already or is older than one that was.
        """
        parsed = with_records(later_responses(responses, self.table.read("runs-*")), keep=("dataset", "run_id", "run_at"))
        # A usable response without records still gives one row, for its run's sake.
        records = parsed.where("_records IS NOT NULL").select("dataset", "run_id", "run_at", F.explode_outer("_records").alias("r"))
        keys = [F.col("r")["brewery_type"].alias("brewery_type"), F.nullif(F.col("r")["country"], F.lit("")).alias("country")]
        counts = records.select("dataset", "run_id", "run_at", *keys, F.col("r").isNotNull().cast("long").alias("n"))
        path = fresh_location(self.spark, "run-counts")
        counts.groupBy("dataset", "run_id", "run_at", *KEYS).agg(F.sum("n").alias("n")).write.parquet(path)
        counted = self.spark.read.parquet(path)
        runs = numbered_runs(counted)
        snapshots = runs.count()
        if not snapshots and self.table.latest()[0]:
            return 0

        # A count arrives with its snapshot and leaves with the next one.
        placed = counted.join(runs.drop("run_at"), ["dataset", "run_id"]).select("dataset", *KEYS, "place", "places", "n")
        old = self.read()
        if old is not None:
            last = runs.groupBy("dataset").agg(F.max("places").alias("places"))
            placed = placed.unionByName(old.join(last, "dataset").select("dataset", *KEYS, F.lit(0).alias("place"), "places", F.col("record_count").alias("n")))
        steps = F.array(
            F.struct(F.col("place").alias("at"), F.col("n").alias("change"), F.col("n").alias("count")),
            F.struct((F.col("place") + 1).alias("at"), (-F.col("n")).alias("change"), F.lit(0).cast("long").alias("count")),
        )
        moves = placed.select("dataset", *KEYS, "places", F.inline(steps)).where("at BETWEEN 1 AND places")
        changes = (
            moves.groupBy("dataset", "at", *KEYS)
            .agg(F.sum("change").alias("count_change"), F.sum("count").alias("record_count"))
            .where("count_change != 0")
            .join(runs.select("dataset", "run_id", F.col("place").alias("at")), ["dataset", "at"])
            .select("dataset", "run_id", *KEYS, "count_change", "record_count")
        )
        version = self.table.latest()[0] + 1
        folders = {f"changes-{version:06}": self.table.write(changes, "changes"), f"runs-{version:06}": self.table.write(runs.select("dataset", "run_at", "run_id"), "runs")}
        stored = self.spark.read.parquet(f"{self.table.path}/{folders[f'changes-{version:06}']}")
        merged = stored.select("dataset", *KEYS, F.col("count_change").alias("n"))
        if old is not None:
            merged = merged.unionByName(old.withColumnRenamed("record_count", "n"))
        gold = merged.groupBy("dataset", *KEYS).agg(F.sum("n").alias("record_count")).where("record_count != 0")
        folders["gold"] = self.table.write(gold, "gold")
        self.table.commit(folders)
        return snapshots
