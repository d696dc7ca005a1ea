"""Gold that answers how many different breweries any of its groupings holds.

Distinct counts can't be added up, so gold stores a mergeable sketch of the ids
of each group.  A question merges the sketches of the groups it covers, and a
later landing is merged into them, without reading silver again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.sources.versions import VersionedFolders

KEYS = ("brewery_type", "country")
#: Logarithm of a sketch's registers: 16 KB a group at most, and a standard error below 1 %.
LOG_REGISTERS = 14


class DistinctGold:
    """Sketches of brewery ids per brewery type and country, below ``path``.

    Keys and ids are compared exactly, null keys are groups of their own, and an
    empty country is null.  Null ids count nowhere.  A merge that fails leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedFolders(spark, path)

    def merge(self, records: DataFrame) -> None:
        """Add a landing; records that were added before change nothing."""
        # A sketch passes over empty text, so every id gets a character in front.
        ids = F.concat(F.lit("#"), F.col("id"))
        keyed = records.select("brewery_type", F.nullif("country", F.lit("")).alias("country"), ids.alias("id"))
        sketches = keyed.groupBy(*KEYS).agg(F.hll_sketch_agg("id", LOG_REGISTERS).alias("ids"))
        stored = self.table.read("sketches")
        if stored is not None:
            sketches = stored.unionByName(sketches).groupBy(*KEYS).agg(F.hll_union_agg("ids").alias("ids"))
        self.table.commit({"sketches": self.table.write(sketches, "sketches")})

    def count(self, *groupings: tuple[str, ...]) -> DataFrame:
        """Distinct breweries per group of every grouping, a choice of ``KEYS`` each; ``()`` is one group of all.

        ``grouped_by`` names the grouping, or is ``all``; keys that it lacks are null.
        """
        stored = self.table.read("sketches")
        if stored is None:
            raise ValueError(f"nothing was merged into {self.table.path} yet")
        used = F.concat_ws(", ", *[F.when(F.grouping(key) == 0, key) for key in KEYS])
        counts = stored.groupingSets([[F.col(key) for key in keys] for keys in groupings], *KEYS).agg(
            used.alias("used"), F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("breweries")
        )
        return counts.select(F.coalesce(F.nullif("used", F.lit("")), F.lit("all")).alias("grouped_by"), *KEYS, "breweries")
