"""Incremental convert: only bronze files that arrived since the last run.

Where extract runs add files to a landing folder instead of replacing one
snapshot, re-converting everything on every run grows with the folder's
history.  ``convert_new_files`` reads the folder as a file stream and writes
each new file's records to silver, partitioned like the batch convert.  The
stream's checkpoint remembers which files were converted.  Every batch goes
through the batch writer, so a country gets well-sized files, into a folder
``batch=<n>`` of its own, which a repeated batch replaces; a stopped run resumes
without losing or repeating records.  With the ``availableNow`` trigger the job
processes what is there and ends, which makes it schedulable like a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratum.functions.records import JSON_WRITE_OPTIONS
from stratum.sources.parquet_files import write_parquet


def convert_new_files(
    spark: SparkSession,
    landing: str,
    silver_path: str,
    checkpoint: str,
    schema: StructType | str,
    *,
    partition_column: str = "country",
    max_files_per_batch: int = 1000,
) -> int:
    """Convert landing-folder files not converted before; returns the batch count.

    A stream needs its schema up front: pass the bronze schema (for example
    from an earlier inference or a declared schema).  Records lacking the
    partition column land in its default partition, as in the batch convert.
    Silver and ``checkpoint`` belong together: with a new checkpoint all files
    are converted again, and silver must start empty too.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", JSON_WRITE_OPTIONS["timestampNTZFormat"])
        .json(landing)
    )
    if partition_column not in stream.columns:
        raise ValueError(f"schema has no partition column {partition_column!r}")
    done: list[int] = []

    def convert_batch(records: DataFrame, batch_id: int) -> None:
        write_parquet(records, f"{silver_path}/batch={batch_id}", partition_by=[partition_column])
        done.append(batch_id)

    query = (
        stream.writeStream.foreachBatch(convert_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(done)
