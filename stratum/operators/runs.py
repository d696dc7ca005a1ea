"""Extract runs in the order in which their snapshots follow each other.

A run's snapshot is all records of its usable responses.  A run without a usable
response has none; one that got only ``[]`` has an empty one.  A dataset's runs
are ordered by their earliest ``fetched_at`` over all requests, then ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def later_responses(responses: DataFrame, taken: DataFrame | None) -> DataFrame:
    """Responses of runs behind those ``taken``, with their run's earliest ``fetched_at`` as ``run_at``.

    ``taken`` has ``dataset``, ``run_at`` and ``run_id`` of runs handled before;
    only runs after a dataset's last one count.  Runs are chosen by small columns
    alone, and the bodies of rows older than all of them are not read.
    """
    runs = responses.groupBy("dataset", "run_id").agg(F.min("fetched_at").alias("run_at"))
    if taken is not None:
        last = taken.groupBy("dataset").agg(F.max(F.struct("run_at", "run_id")).alias("last"))
        runs = runs.join(last, "dataset", "left").where("last IS NULL OR struct(run_at, run_id) > last").drop("last")
        since = runs.agg(F.min("run_at")).first()[0]
        responses = responses.where(F.col("fetched_at") >= F.lit(since).cast("timestamp_ntz"))
    return responses.join(runs, ["dataset", "run_id"])


def numbered_runs(runs: DataFrame) -> DataFrame:
    """Distinct ``dataset``, ``run_id`` and ``run_at`` with their place in the dataset from 1, and how many it has."""
    every = Window.partitionBy("dataset")
    distinct = runs.select("dataset", "run_id", "run_at").distinct()
    return distinct.select("*", F.row_number().over(every.orderBy("run_at", "run_id")).alias("place"), F.count(F.lit(1)).over(every).alias("places"))
