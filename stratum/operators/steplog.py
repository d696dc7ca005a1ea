"""Analysis of the workflow's step log (one row per step attempt).

Log events are delivered at least once, so a ``step_run_id`` can repeat; the
repeats are exact copies.  Every aggregate here is insensitive to such copies
(min, max, any, distinct counts), so no separate de-duplication shuffle runs
before grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The workflow's steps, in the order they run.
STEPS = ("extract", "convert", "aggregate", "publish")

SUCCEEDED = "SUCCEEDED"
RUNNING = "RUNNING"
# States of an attempt that ended without success.
FAILURE_STATES = ("FAILED", "STOPPED", "TIMEOUT")


def _succeeded(step: str) -> Column:
    return F.max(((F.col("step") == step) & (F.col("state") == SUCCEEDED)).cast("int")) == 1


def _step_position() -> Column:
    """1-based position of ``step`` in the step order; 0 for other steps."""
    return F.array_position(F.array(*[F.lit(s) for s in STEPS]), F.col("step"))


def run_outcomes(log: DataFrame) -> DataFrame:
    """One row per run: attempts, succeeded steps, last step, outcome and span.

    outcome is ``SUCCEEDED`` once publish succeeded, else ``RUNNING`` if any
    attempt is running, else ``FAILED``.  ``ended_at`` is NULL while running.
    """
    steps = F.array(*[F.lit(s) for s in STEPS])
    agg = log.groupBy("run_id").agg(
        F.min("dataset").alias("dataset"),
        F.count_distinct("step_run_id").alias("attempts"),
        sum(_succeeded(s).cast("int") for s in STEPS).alias("succeeded_steps"),
        F.max(_step_position()).cast("int").alias("last_pos"),
        _succeeded(STEPS[-1]).alias("published"),
        (F.max((F.col("state") == RUNNING).cast("int")) == 1).alias("running"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("max_ended_at"),
    )
    outcome = (
        F.when(F.col("published"), F.lit(SUCCEEDED))
        .when(F.col("running"), F.lit(RUNNING))
        .otherwise(F.lit("FAILED"))
    )
    return agg.select(
        "run_id",
        "dataset",
        "attempts",
        F.col("succeeded_steps").cast("int").alias("succeeded_steps"),
        F.when(F.col("last_pos") > 0, F.element_at(steps, F.col("last_pos"))).alias("last_step"),
        outcome.alias("outcome"),
        "started_at",
        F.when(outcome != RUNNING, F.col("max_ended_at")).alias("ended_at"),
    )


def run_progress(log: DataFrame) -> DataFrame:
    """Per (dataset, run_id): first start, which steps succeeded, whether running."""
    return log.groupBy("dataset", "run_id").agg(
        F.min("started_at").alias("first_started_at"),
        *[_succeeded(s).alias(f"ok_{s}") for s in STEPS],
        (F.max((F.col("state") == RUNNING).cast("int")) == 1).alias("in_progress"),
    )


def restart_plan(log: DataFrame) -> DataFrame:
    """Per dataset, its latest run and the step a restart must begin with.

    The latest run has the latest earliest ``started_at``; ties go to the
    greater ``run_id``.  ``restart_from`` is the first step without a
    succeeded attempt (a step runs only after its predecessor succeeded), or
    NULL when every step succeeded.
    """
    progress = run_progress(log)
    best = progress.groupBy("dataset").agg(
        F.max(
            F.struct(
                "first_started_at",
                "run_id",
                *[f"ok_{s}" for s in STEPS],
                "in_progress",
            )
        ).alias("r")
    )
    first_missing = F.coalesce(
        *[F.when(~F.col(f"r.ok_{s}"), F.lit(s)) for s in STEPS], F.lit(None).cast("string")
    )
    return best.select(
        "dataset",
        F.col("r.run_id").alias("run_id"),
        first_missing.alias("restart_from"),
        F.col("r.in_progress").alias("in_progress"),
    )


def failure_alerts(log: DataFrame) -> DataFrame:
    """Every failed, stopped or timed-out attempt, once per ``step_run_id``.

    ``resolved`` is true when the same run has a succeeded attempt of the same
    step with a greater attempt number.  Successes are reduced to one row per
    (run, step) before they meet the failures, so the join's build side is
    bounded by the number of runs, not log rows.
    """
    best_success = (
        log.where(F.col("state") == SUCCEEDED)
        .groupBy("run_id", "step")
        .agg(F.max("attempt").alias("best_ok_attempt"))
    )
    failures = log.where(F.col("state").isin(*FAILURE_STATES)).dropDuplicates(["step_run_id"])
    joined = failures.join(best_success, ["run_id", "step"], "left")
    return joined.select(
        "step_run_id",
        "run_id",
        "dataset",
        "step",
        "attempt",
        "state",
        "started_at",
        "ended_at",
        "message",
        F.coalesce(F.col("best_ok_attempt") > F.col("attempt"), F.lit(False)).alias("resolved"),
    )
