"""Which fields and types each extract run delivered, and where types conflict.

Inference gives one schema for one snapshot.  This report shows a field whose type
changed between runs before convert writes it and the catalog publishes it.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.responses import usable_responses
from stratum.operators.runs import later_responses, numbered_runs
from stratum.session import fresh_location

FIELD_COLUMNS = "dataset string, run_id long, run_at timestamp_ntz, field string, type string, records long"


def record_fields(record: tuple) -> Iterator[tuple[str, str]]:
    """Path and type of every value inside a record, itself given as pairs of name and value."""
    left = [(name, value) for name, value in record]
    while left:
        path, value = left.pop()
        if isinstance(value, tuple):
            yield path, "object"
            left += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            yield path, "array"
            left += [(f"{path}[]", inner) for inner in value]
        else:
            yield path, {type(None): "", bool: "boolean", int: "integer", float: "number"}.get(type(value), "string")


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that hold each field, and records that hold it with each type, summed up per batch and run."""
    for batch in batches:
        found: Counter = Counter()
        for *run, body in zip(*(batch[x].to_pylist() for x in ("dataset", "run_id", "run_at", "body"))):
            # Objects become tuples of pairs; whole numbers stay texts' digits, however long.
            value = json.loads(body, object_pairs_hook=tuple, parse_int=lambda digits: 0, parse_float=lambda digits: 0.0)
            found[(*run, None, None)] += 0
            for record in value if isinstance(value, list) else [value]:
                fields = set(record_fields(record))
                found.update((*run, path, kind) for path, kind in fields if kind)
                found.update((*run, path, "") for path in {path for path, _ in fields})
        kinds = [batch.schema.field(x).type for x in ("dataset", "run_id", "run_at")] + [pa.string(), pa.string(), pa.int64()]
        columns = zip(*((*key, n) for key, n in found.items())) if found else [[]] * 6
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["dataset", "run_id", "run_at", "field", "type", "records"])


def schema_history(responses: DataFrame) -> DataFrame:
    """One row per dataset, run with a snapshot, and ``field`` that occurs in its records.

    A field is a path of names joined by ``.``, with ``[]`` for an array's
    elements.  ``types`` lists those of its values that aren't null: array,
    boolean, integer, number, object, string; a number is written with a fraction
    or an exponent, and stands for integers beside it too.  ``records`` counts
    the records that hold the field, also as null.  ``conflict`` says that this
    and earlier runs of the dataset list more than one type.  Later runs don't
    change the rows of earlier ones.

    Every usable body is read once, in tasks that only pass on counts per field.
    """
    spark = responses.sparkSession
    bodies = usable_responses(later_responses(responses, None)).select("dataset", "run_id", "run_at", "body")
    path = fresh_location(spark, "field-counts")
    counts = bodies.mapInArrow(count_fields, FIELD_COLUMNS).groupBy("dataset", "run_id", "run_at", "field", "type").agg(F.sum("records").alias("records"))
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    runs = numbered_runs(counts).drop("run_at", "places")

    found = F.sort_array(F.collect_set(F.when(F.col("type") != "", F.col("type"))))
    fields = counts.where("field IS NOT NULL").groupBy("dataset", "run_id", "field").agg(
        F.when(F.array_contains(found, "number"), F.array_remove(found, "integer")).otherwise(found).alias("types"),
        F.max(F.when(F.col("type") == "", F.col("records"))).alias("records"),
    ).join(runs, ["dataset", "run_id"])
    # A field is in conflict from the run on that brings its second type.
    firsts = fields.select("dataset", "field", "place", F.explode("types").alias("type")).groupBy("dataset", "field", "type").agg(F.min("place").alias("place"))
    second = firsts.withColumn("k", F.row_number().over(Window.partitionBy("dataset", "field").orderBy("place", "type"))).where("k = 2")
    return fields.join(second.select("dataset", "field", F.col("place").alias("since")), ["dataset", "field"], "left").select(
        "dataset", "run_id", "field", "types", "records", F.coalesce(F.col("place") >= F.col("since"), F.lit(False)).alias("conflict")
    )
