"""Watching the running workflow: an alert for every step attempt that misses its deadline.

The workflow waits for a step as long as it takes.  Here its start and end events
are read as a stream, and a timer per attempt raises the alert as soon as an event
of any attempt shows that the deadline has passed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ATTEMPT = ("run_id long", "dataset string", "step string", "attempt int", "started_at timestamp_ntz")
EVENTS = f"step_run_id long, {', '.join(ATTEMPT)}, ended boolean, event_at timestamp_ntz"
ALERTS = f"step_run_id long, {', '.join(ATTEMPT)}, deadline timestamp_ntz"


def step_events(attempts: DataFrame) -> DataFrame:
    """The events of a step log: each attempt's start, and its end if it has one."""
    columns = ["step_run_id", *(x.split()[0] for x in ATTEMPT)]
    events = F.array(
        F.struct(F.lit(False).alias("ended"), F.col("started_at").alias("event_at")),
        F.struct(F.lit(True).alias("ended"), F.col("ended_at").alias("event_at")),
    )
    return attempts.select(*columns, F.inline(events)).where("event_at IS NOT NULL")


def watch_deadlines(
    spark: SparkSession, source: str, alerts: str, checkpoint: str, *, minutes: float = 30, max_files_per_batch: int = 1000
) -> None:
    """Read the events that arrived below ``source`` since the last call, and write alerts.

    ``source`` holds Parquet files with the columns ``EVENTS``, delivered in order
    of ``event_at``.  An attempt that hasn't ended ``minutes`` after its start is
    reported once, when an event later than its deadline is seen (by at least a
    millisecond), also if its end event comes after that, events are repeated or
    the job is restarted.  ``alerts`` and ``checkpoint`` belong together: start
    both empty.
    """
    allowed = pd.Timedelta(minutes=minutes)

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            run_id, dataset, step, attempt, started, in_time = state.get
            state.remove()
            if not in_time:
                started = pd.Timestamp(started, unit="us")
                yield pd.DataFrame([(key[0], run_id, dataset, step, attempt, started, started + allowed)], columns=[x.split()[0] for x in ALERTS.split(", ")])
            return
        for events in batches:
            for row in events.itertuples():
                deadline = row.started_at + allowed
                in_time = bool(row.ended and row.event_at <= deadline)
                if not state.exists and row.event_at > deadline:
                    continue  # an end behind the deadline, whose alert was raised
                known = state.exists and state.get[5]
                state.update((row.run_id, row.dataset, row.step, row.attempt, row.started_at.value // 1000, in_time or known))
                # The watermark lies a millisecond behind the newest event, and must exceed the timer.
                state.setTimeoutTimestamp(deadline.value // 1_000_000 - 1)

    def store(found: DataFrame, batch_id: int) -> None:
        found.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    events = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", max_files_per_batch).parquet(source)
    # Times have no zone; counted from 1970, they make the same instant in every session.
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_at"))
    timed = events.withColumn("instant", F.timestamp_micros(since)).withWatermark("instant", "1 millisecond")
    found = timed.groupBy("step_run_id").applyInPandasWithState(
        watch, ALERTS, "run_id long, dataset string, step string, attempt int, started long, in_time boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    query = found.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(f"{ALERTS}, batch long").parquet(alerts).drop("batch")
