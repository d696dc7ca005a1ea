"""Quality rules for documents: word statistics, and lines that many documents of a host repeat.

All of it is Spark expressions; texts never leave the JVM.

Lines are compared without regard to case, digits and white space at their ends.
For each host, the distinct documents that hold a line are counted.  A line above
the limit, which grows with the host, is boilerplate and is removed; a document
that little is left of is rejected.  Copies of one document would make all its
lines look like boilerplate, so documents that hold the same set of lines count
once.  Near copies do deplete each other: of depleted documents that lose the same
lines, the one with the smallest id stays, and keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.session import checkpoint_root

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"\x20\x09-\x0D"
#: Documents of one host that may hold a line, or the share of them where that is more.
MAX_DOCUMENTS = 10
MAX_SHARE = 0.01
#: A document is depleted when fewer characters, or a smaller share of them, are left.
MIN_CHARS_LEFT = 50
MIN_SHARE_LEFT = 0.2


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{BLANKS}]+"), lambda word: word != "")


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _lines(text: Column) -> Column:
    """The lines that have a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))


def line_keys(text: Column, host: Column) -> Column:
    """``key`` and ``chars`` of every line: a hash of host and normalised line, null for blank lines."""
    plain = F.regexp_replace(F.lower(text), r"[0-9]+|[\x09\x0B-\x0D]+", " ")
    return F.transform(
        F.transform(F.split(plain, "\n"), lambda line: F.trim(line)),
        lambda line: F.struct(F.when(line != "", F.xxhash64(host, line)).alias("key"), F.length(line).alias("chars")),
    )


def _distinct_keys(lines: Column) -> Column:
    """The keys of all lines that aren't blank, each once and in order."""
    return F.sort_array(F.array_compact(F.array_distinct(F.transform(lines, lambda x: x["key"]))))


def _repeated_window_words(hashes: Column) -> Column:
    """Words covered by the five-word windows that occur twice or more.

    ``hashes`` holds each window's hash, by its first word.  Windows are sorted
    by hash, those with an equal neighbour are kept, and the stretches of words
    that they cover are added up.  Arrays of one value name a step's result.
    """

    def repeated(windows: Column) -> Column:
        def same(window: Column, k: Column) -> Column:
            before, after = F.get(windows, k - 1)["hash"], F.get(windows, k + 1)["hash"]
            return F.coalesce(before == window["hash"], F.lit(False)) | F.coalesce(after == window["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(windows, same), lambda window: window["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(F.coalesce(F.get(starts, k + 1) - at, F.lit(5)), F.lit(5)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    windows = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    return F.transform(F.transform(F.array(windows), repeated), covered)[0]


def word_statistics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source"
) -> DataFrame:
    """Counts of words, symbols and repetitions in each whole text; a null text has none.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    five-word windows that the text holds twice or more) and ``lines``, as from
    ``line_keys``.
    """
    text = _text(text_column)
    parts = docs.select(
        F.col(id_column).alias("id"),
        _words(text).alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _lines(text).alias("full_lines"),
        line_keys(text, F.col(host_column)).alias("lines"),
    ).withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    windows = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - 4, F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get("hashes", i + k) for k in range(1, 5))),
    )
    counts = parts.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
        "lines",
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return counts.select(
        F.col("id").alias(id_column),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.when(repeats, _repeated_window_words(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        "lines",
    )


def boilerplate_lines(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """``keys`` of the boilerplate lines in each document, by ``id`` and ``page``; documents without any have no row.

    ``page`` is a hash of all line keys, the same for copies.
    """
    lines = line_keys(_text(text_column), F.col(host_column))
    pages = docs.select(F.col(id_column).alias("id"), F.xxhash64(host_column).alias("host"), _distinct_keys(lines).alias("keys")).withColumn("page", F.xxhash64("keys"))
    # explode_outer keeps Spark from computing the keys twice.
    held = pages.select("id", "page", "host", F.explode_outer("keys").alias("key")).where("key IS NOT NULL")
    hosts = docs.groupBy(F.xxhash64(host_column).alias("host")).agg((MAX_SHARE * F.count(F.lit(1))).alias("share"))
    frequent = (
        held.groupBy("key", "page", "host")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("key", "host")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > max_documents)
        .join(hosts, "host")
        .where("documents > share")
    )
    return held.join(frequent, "key", "left_semi").groupBy("id", "page").agg(F.collect_set("key").alias("keys"))


def judge_documents(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    min_chars_left: int = MIN_CHARS_LEFT,
    min_share_left: float = MIN_SHARE_LEFT,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Statistics, ``boilerplate`` (line keys), ``chars_left`` without it, ``base_failed`` and ``kept`` for every row.

    ``base_failed``: under ten words, or over a fifth of them in repeated
    windows.  ``kept``: not so, and not depleted, or the first of the depleted
    documents that lose the same lines; that one has no boilerplate.  Every row
    is judged by its own text, also if its id is null or repeated.  A null host
    is a host of its own.
    """
    checkpoint_root(docs.sparkSession)
    found = boilerplate_lines(docs, max_documents, id_column, text_column, host_column).withColumnsRenamed({"id": "found_id", "page": "found_page"})
    rows = word_statistics(docs, id_column, text_column, host_column).withColumnRenamed(id_column, "id").withColumn("page", F.xxhash64(_distinct_keys(F.col("lines"))))
    left = F.aggregate(
        F.filter("lines", lambda x: ~F.coalesce(F.array_contains("keys", x["key"]), F.lit(False))),
        F.lit(0),
        lambda total, x: total + x["chars"],
    ).cast("long")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Only what boilerplate takes away can deplete a document.
    depleted = F.col("keys").isNotNull() & (
        (F.col("chars_left") < min_chars_left) | (F.col("chars_left") < min_share_left * F.col("word_chars"))
    )
    # Stored: the word statistics would be computed again for the choice among depleted documents.
    judged = (
        rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("page") == F.col("found_page")), "left")
        .withColumn("chars_left", left)
        .withColumn("base_failed", failed)
        .withColumn("depleted", depleted)
        .drop("lines", "found_id", "found_page")
        .checkpoint()
    )
    firsts = judged.where("depleted AND NOT base_failed").groupBy(F.xxhash64(F.sort_array("keys")).alias("lost")).agg(F.min(F.struct("id", "page")).alias("first"))
    chosen = firsts.select(F.col("first.id").alias("found_id"), F.col("first.page").alias("found_page"))
    first = F.col("found_page").isNotNull()
    return (
        judged.join(chosen, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("page") == F.col("found_page")), "left")
        .withColumn("kept", ~F.col("base_failed") & (~F.col("depleted") | first))
        .withColumn("boilerplate", F.when(~first, F.col("keys")))
        .drop("page", "keys", "depleted", "found_id", "found_page")
        .withColumnRenamed("id", id_column)
    )


def clean_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that ``judge_documents`` keeps, without their boilerplate lines; columns as in ``docs``.

    Documents have the columns ``doc_id``, ``text`` and ``source``.  ``n_chars``
    is brought up to date where there is such a column.
    """
    # The key is never null, and rows that share it are equal and judged alike.
    key = F.xxhash64("doc_id", "text", "source")
    judged = judge_documents(docs.select(key.alias("doc_id"), "text", "source"), **options).select(F.col("doc_id").alias("_judged_key"), "kept", "boilerplate")
    kept = judged.where("kept").groupBy("_judged_key").agg(F.first("boilerplate").alias("_boilerplate_keys"))
    rows = docs.join(kept, key == F.col("_judged_key"))
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), line_keys(F.col("text"), F.col("source")).alias("found"))
    left = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_boilerplate_keys", x["found"]["key"]), F.lit(False)))
    plain = F.array_join(F.transform(left, lambda x: x["line"]), "\n")
    cleaned = rows.withColumn("text", F.when(F.col("_boilerplate_keys").isNull(), F.col("text")).otherwise(plain))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def line_rule_verdicts(docs: DataFrame) -> DataFrame:
    """Word statistics of every document and whether the rules keep it."""
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
