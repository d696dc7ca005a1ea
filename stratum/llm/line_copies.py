"""Removing lines that many documents share, but for one copy of each.

All of it is Spark expressions.  Lines are compared without white space at their
ends and without the case of A-Z.  Hashes of long lines, not their texts, are
dealt by ranges and sorted by hash, document and position; the stream of one
hash shows each document once, the one that keeps the line first.  Documents get
back a bitmap of their lines, compressed to the runs that are dropped.

A line that very many documents hold is cut into slices of ``SLICE`` consecutive
ids, so that no task has to take all of them; the slices' first documents and
counts are then put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import fresh_location

#: Shorter lines always stay, and so do lines of fewer documents.
MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Consecutive document ids that are handled together.
SLICE = 4096

_BLANKS = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: Column) -> Column:
    """Every line of a text as it is compared."""
    plain = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.transform(F.split(plain, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)))


def _document(id_column: str, text_column: str) -> list[Column]:
    """What tells documents apart: the id, and a hash of the text in case ids repeat.  A null id is the smallest."""
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64(text_column).alias("text_hash")]


def dropped_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Runs of lines that documents lose: ``id``, ``text_hash`` and ``runs`` (``first`` and ``last`` line from 0).

    A line of ``min_chars`` characters or more that ``min_documents`` documents
    hold stays only in the one with the largest id, there as often as it occurs.
    Rows with the same id are one document.  Documents that lose nothing have no
    row.
    """
    spark = docs.sparkSession
    text = F.col(text_column).cast("string")
    numbered = F.transform(line_keys(text), lambda line, at: F.struct(at.alias("line"), F.when(F.length(line) >= min_chars, F.sha2(line, 256)).alias("key")))
    held = docs.select(*_document(id_column, text_column), F.explode(F.filter(numbered, lambda x: x["key"].isNotNull())).alias("x"))
    path = fresh_location(spark, "line-hashes")
    held.select("id", "text_hash", "x.line", F.substring(F.unhex("x.key"), 1, 16).alias("key")).write.parquet(path)
    lines = spark.read.parquet(path).withColumn("slice", F.floor(F.col("id") / SLICE))

    stream = Window.partitionBy("key", "slice").orderBy(F.desc("id"), "line")
    first = F.coalesce(F.lag("id").over(stream) != F.col("id"), F.lit(True))
    slices = lines.repartitionByRange("key", "slice").select("key", "slice", "id", first.alias("first")).where("first").groupBy("key", "slice").agg(
        F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper")
    )
    every = Window.partitionBy("key")
    shared = slices.select(
        "key", "slice", F.sum("documents").over(every).alias("documents"), F.max("keeper").over(every).alias("keeper")
    ).where(F.col("documents") >= min_documents)
    dropped = lines.join(shared, ["key", "slice"]).where("id != keeper")
    return dropped.groupBy("id", "text_hash").agg(_runs(F.sort_array(F.collect_set("line"))).alias("runs"))


def _runs(lines: Column) -> Column:
    """Sorted numbers as runs of consecutive ones."""

    def runs(lines: Column) -> Column:
        firsts = F.filter(lines, lambda line, k: F.coalesce(F.get(lines, k - 1) != line - 1, F.lit(True)))
        lasts = F.filter(lines, lambda line, k: F.coalesce(F.get(lines, k + 1) != line + 1, F.lit(True)))
        return F.arrays_zip(firsts.alias("first"), lasts.alias("last"))

    # An array of one value names the sorted numbers, so that they are computed once.
    return F.transform(F.array(lines), runs)[0]


def remove_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents without the lines that ``dropped_runs`` names; adds ``n_lines`` (before) and ``n_dropped``.

    A null text is one empty line, as an empty one is, and stays null.  Other
    columns are kept; a column of one of the two names is replaced.
    """
    found = dropped_runs(docs, min_chars, min_documents, id_column, text_column)
    rows = docs.select(F.struct(*docs.columns).alias("row"), *_document(id_column, text_column)).join(found, ["id", "text_hash"], "left")
    text = F.col("row")[text_column].cast("string")
    lines = F.split(text, "\n")

    def before(k: Column) -> Column:
        """The lines between run ``k`` and the one before it."""
        start = F.coalesce(F.get("runs", k - 1)["last"] + 1, F.lit(0))
        return F.array(start, F.coalesce(F.get("runs", k)["first"], F.lit(2**31 - 1)) - start)

    gaps = F.transform(F.sequence(F.lit(0), F.size("runs")), before)
    kept = F.transform(F.array(lines), lambda lines: F.array_join(F.flatten(F.transform(gaps, lambda gap: F.slice(lines, gap[0] + 1, gap[1]))), "\n"))[0]
    n_dropped = F.aggregate("runs", F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    cleaned = rows.select(
        "row",
        F.when(F.col("runs").isNull(), text).otherwise(kept).alias("left"),
        F.coalesce(F.regexp_count(text, F.lit("\n")) + 1, F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )
    columns = [F.col("left").alias(name) if name == text_column else F.col("row")[name].alias(name) for name in docs.columns if name not in ("n_lines", "n_dropped")]
    return cleaned.select(*columns, "n_lines", "n_dropped")


def shared_line_digests(docs: DataFrame) -> DataFrame:
    """How many lines each document has and loses, and the digest of the text that is left."""
    kept = remove_shared_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
