"""Operators over a table of HTTP responses (one row per request).

The table has at least ``status``, ``body`` and ``error``; request metadata
such as ``request_id``, ``run_id``, ``dataset`` and ``fetched_at`` passes
through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.payloads import (
    all_records,
    body_kind,
    is_usable_response,
    parsed_records,
    record_texts,
    transport_ok,
)

# Key fields of a brewery record, extracted as text exactly as sent.
KEY_FIELDS = ("id", "name", "brewery_type", "country")


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses whose body is a usable set of records; all columns kept."""
    return responses.where(is_usable_response())


def with_records(responses: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` plus ``_records``: the field maps of a usable response, else NULL.

    The body is parsed in one projection and checked in the next, so the
    parse result is reused rather than evaluated once per reference; the
    optimizer keeps the two projections apart because the parse is costly.
    """
    parsed = responses.select(
        *keep, F.when(transport_ok(), parsed_records()).alias("_parsed")
    )
    return parsed.select(
        *keep, F.when(all_records("_parsed"), F.col("_parsed")).alias("_records")
    )


def decode_records(
    responses: DataFrame,
    *,
    keep: tuple[str, ...] = ("request_id",),
    key_fields: tuple[str, ...] = KEY_FIELDS,
) -> DataFrame:
    """One row per record of every usable response.

    Columns: ``keep`` (copied from the response), ``element_index`` (0-based
    position in the body; an object body is element 0), one text column per
    name in ``key_fields`` (NULL when missing or JSON null) and ``record``, the
    record's JSON text.  ``[]`` gives no rows; repeated records are all kept.
    """
    # Unusable responses get NULL records, which posexplode skips: no filter
    # runs, so the optimizer has no predicate to copy the parse into.
    parsed = with_records(responses, keep=(*keep, "body"))
    pairs = parsed.select(
        *keep,
        F.posexplode(
            F.when(
                F.col("_records").isNotNull(),
                F.arrays_zip(record_texts("body").alias("t"), F.col("_records").alias("f")),
            )
        ),
    )
    return pairs.select(
        *keep,
        F.col("pos").cast("int").alias("element_index"),
        *[F.col("col.f")[name].alias(name) for name in key_fields],
        F.col("col.t").alias("record"),
    )


def run_report(responses: DataFrame) -> DataFrame:
    """Per ``run_id``: requests, usable and failed responses, empty pages, records.

    Each body is parsed once.
    """
    records = with_records(responses, keep=("run_id", "dataset", "fetched_at", "body"))
    usable = F.col("_records").isNotNull()
    n_records = F.when(F.col("_records").isNotNull(), F.size("_records")).otherwise(0)
    empty = usable & (body_kind("body") == "array") & (n_records == 0)
    flagged = records.select(
        "run_id",
        "dataset",
        "fetched_at",
        usable.alias("usable"),
        empty.alias("empty"),
        n_records.alias("n_records"),
    )
    # Numeric aggregates per (run, dataset) run as a hash aggregation over
    # every response; the text column is only reduced on that small result.
    per_pair = flagged.groupBy("run_id", "dataset").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("usable").alias("usable"),
        F.count_if("empty").alias("empty_pages"),
        F.sum("n_records").cast("bigint").alias("records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        per_pair.groupBy("run_id")
        .agg(
            F.min("dataset").alias("dataset"),
            F.sum("requests").cast("bigint").alias("requests"),
            F.sum("usable").cast("bigint").alias("usable"),
            F.sum("empty_pages").cast("bigint").alias("empty_pages"),
            F.sum("records").cast("bigint").alias("records"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .select(
            "run_id",
            "dataset",
            "requests",
            "usable",
            (F.col("requests") - F.col("usable")).alias("failed"),
            "empty_pages",
            "records",
            "first_fetched_at",
            "last_fetched_at",
        )
    )


def ranked_runs(responses: DataFrame, dataset: str) -> DataFrame:
    """Runs of ``dataset`` that got at least one 2xx answer without an error,
    latest first (by earliest ``fetched_at``, then ``run_id``).

    Only small columns are read - never ``body`` - so ranking costs a scan of
    metadata columns, not of the response bodies.  Every run with a usable
    response is among them.
    """
    transport = F.coalesce(transport_ok(), F.lit(False)).cast("int")
    return (
        responses.where(F.col("dataset") == dataset)
        .groupBy("run_id")
        .agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max(transport).alias("maybe"),
        )
        .where(F.col("maybe") == 1)
        .orderBy(F.col("first_fetched_at").desc(), F.col("run_id").desc())
        .select("run_id", "first_fetched_at")
    )


def latest_usable_run(responses: DataFrame, dataset: str) -> int | None:
    """The run of ``dataset`` to land, or None when no run has a usable response.

    Among runs with at least one usable response, the one whose earliest
    ``fetched_at`` (over all its requests) is latest; ties go to the greater
    ``run_id``.  Runs are ranked by small columns alone, then looked at one by
    one, newest first, until one has a usable response; so the bodies of older
    runs are not read.
    """
    for run in ranked_runs(responses, dataset).toLocalIterator():
        mine = responses.where((F.col("dataset") == dataset) & (F.col("run_id") == run["run_id"]))
        if not usable_responses(mine).isEmpty():
            return run["run_id"]
    return None
