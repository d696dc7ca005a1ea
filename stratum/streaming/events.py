"""The workflow's step log as a stream: archived for good, failures passed on.

Events arrive out of order and more than once, a copy possibly long after the
first.  Instead of keeping every id in the stream's state, each batch is
compared with the ids in the archive.  A batch writes folders of its own, which
a repeated batch replaces, so a restart neither loses nor repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.operators.steplog import FAILURE_STATES


def archive_new_events(
    spark: SparkSession,
    source: str,
    archive: str,
    failures: str,
    checkpoint: str,
    schema: StructType,
    *,
    max_files_per_batch: int = 1000,
) -> None:
    """Archive the events of Parquet files below ``source`` that no earlier call has seen.

    Failed, stopped and timed-out attempts also go to ``failures``.  Archive,
    failures and ``checkpoint`` belong together: start all three empty.
    """

    def archive_batch(events: DataFrame, batch_id: int) -> None:
        session = events.sparkSession
        new = events.dropDuplicates(["step_run_id"])
        if batch_id:
            known = read_events(session, archive, schema, before=batch_id).select("step_run_id")
            new = new.join(known, "step_run_id", "left_anti").select(*schema.names)
        folder = f"batch={batch_id}"
        new.write.mode("overwrite").parquet(f"{archive}/{folder}")
        stored = session.read.schema(schema).parquet(f"{archive}/{folder}")
        stored.where(F.col("state").isin(*FAILURE_STATES)).write.mode("overwrite").parquet(f"{failures}/{folder}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_batch).parquet(source)
    query = (
        stream.writeStream.foreachBatch(archive_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_events(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The events in an archive or its failures; only those of batches ``before`` one, if given."""
    rows = spark.read.schema(StructType([*schema.fields]).add("batch", "long")).parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows.select(*schema.names)
