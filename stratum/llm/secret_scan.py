"""Finding secrets in texts: fixed patterns, and strings that look random.

All of it is Spark expressions.  Two character Markov models, one of random
strings and one of ordinary words and identifiers, are counted from labelled
samples.  A string is a secret when the first makes it much more likely than the
second.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length.
#: ``(?i:...)`` lets the letters of the names be of either case.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Strings that are compared under the two models.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
#: Characters the models tell apart.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: How much more likely, as a natural logarithm, a random string must be.
LEAST_RATIO = 12.0
#: Documents that ordinary words are learnt from.
SAMPLE_DOCUMENTS = 2000


def labelled_strings(docs: DataFrame, random_strings: int = 4096, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples to learn from: ``text`` and ``is_random``.

    Random ones are digests of numbers, in hexadecimal and in base 64.  Ordinary
    ones are the words of at most ``sample_documents`` documents, those whose
    ids have the smallest hashes, but for words with a digit between letters,
    which may be secrets.
    """
    digests = docs.sparkSession.range(random_strings).select(F.sha2(F.col("id").cast("string"), 256).alias("hex"))
    forms = F.array(F.substring("hex", 1, 40), F.replace(F.base64(F.unhex("hex")), F.lit("="), F.lit("")))
    random = digests.select(F.explode(forms).alias("text"), F.lit(True).alias("is_random"))
    chosen = F.xxhash64("doc_id")
    last = docs.select(chosen.alias("hash")).orderBy("hash").limit(sample_documents).agg(F.max("hash")).first()[0]
    words = docs.where(chosen <= F.lit(last)).select("text").limit(sample_documents).select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_-]{6,}"), F.lit(0))).alias("text"))
    ordinary = words.where(~F.col("text").rlike("[A-Za-z][0-9]+[A-Za-z]")).select("text", F.lit(False).alias("is_random"))
    return random.unionByName(ordinary)


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, in order of ``ALPHABET``.

    One is added to every count.  The driver receives one row per pair that
    occurs, 4356 at most.  Characters outside the alphabet, and nulls, don't count.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring(F.col("text"), i, F.lit(2)))
    found = (
        samples.where(F.length("text") > 1)
        .select(F.explode(pairs).alias("pair"), "is_random")
        .where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$"))
        .groupBy("pair")
        .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    )
    counts = {row["pair"]: (row["random"], row["ordinary"]) for row in found.collect()}
    ratios = []
    for first in ALPHABET:
        rows = [counts.get(first + second, (0, 0)) for second in ALPHABET]
        totals = [sum(row[k] for row in rows) + len(ALPHABET) for k in (0, 1)]
        ratios += [math.log((a + 1) / totals[0]) - math.log((b + 1) / totals[1]) for a, b in rows]
    return ratios


def randomness(text: Column, ratios: list[float]) -> Column:
    """How much more likely ``text`` is as a random string, as a natural logarithm; its characters are in ``ALPHABET``."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    places = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

    def total(at: Column) -> Column:
        steps = F.transform(at, lambda k, i: F.when(i > 0, F.get(table, F.get(at, i - 1) * len(ALPHABET) + k)).otherwise(0.0))
        return F.aggregate(steps, F.lit(0.0), lambda a, b: a + F.coalesce(b, F.lit(0.0)))

    return F.transform(F.array(places), total)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """The numbers up to each one, combined by addition or by their maximum.

    An array that grows is copied for every number, so numbers are combined in
    blocks first.
    """

    def grown(values: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda seen, x: F.concat(seen, F.array(combine(F.element_at(seen, -1), value(x)))))

    def joined(parts: Column) -> Column:
        before = F.array(grown(parts, lambda part: F.element_at(part, -1)))
        return F.transform(before, lambda before: F.flatten(F.transform(
            parts, lambda part, k: F.transform(F.slice(part, 2, F.size(part)), lambda x: combine(x, F.get(before, k)))
        )))[0]

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))
    return F.transform(F.array(F.transform(starts, lambda at: grown(F.slice(numbers, at, block), lambda x: x))), joined)[0]


def _matches(text: Column, kind: int, name: str, pattern: str, holds, group: int) -> Column:
    """Spans of the matches of ``pattern`` for which ``holds(group's text)``: start, kind, end and name.

    Positions add up the lengths of the matches and of the texts between them.
    """
    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    parts = F.arrays_zip(
        F.transform(every, lambda m: F.length(m)).alias("size"),
        F.slice(between, 1, F.size(every)).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("told"),
    )

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: p["gap"] + p["size"]), lambda a, b: a + b)
        return F.transform(
            F.array(ends),
            lambda ends: F.filter(
                F.transform(
                    parts,
                    lambda p, i: F.when(
                        holds(p["told"]),
                        F.struct((F.get(ends, i) - p["size"]).alias("start"), F.lit(kind).alias("kind"), F.get(ends, i).alias("end"), F.lit(name).alias("name")),
                    ),
                ),
                lambda span: span.isNotNull(),
            ),
        )[0]

    return F.transform(F.array(parts), placed)[0]


NO_SPANS = "cast(array() as array<struct<start:int,kind:int,end:int,name:string>>)"


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO, text_column: str = "text") -> DataFrame:
    """Add ``secrets``: spans in every whole text, by start and then kind; a null text has none.

    A span has ``start`` and ``end`` (code points, end not included) and
    ``name``: ``assign``, ``access``, ``hex``, or ``random`` for a string that
    the models find random and no other span holds as a whole.  Existing columns stay.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # A quick test for each pattern leaves most texts unsplit.
    quick = (r"(?i:passw|secret|token|api_?key)", r"AKIA[A-Z0-9]{16}", r"[0-9a-f]{24}")
    fixed = [
        F.when(
            text.rlike(test),
            _matches(text, k, name, pattern if k < 2 else r"[0-9a-f]{24,}", lambda told, least=least: F.length(told) >= least, group),
        ).otherwise(F.expr(NO_SPANS))
        for k, ((name, pattern, group, least), test) in enumerate(zip(PATTERNS, quick, strict=True))
    ]
    likely = F.exists(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda s: randomness(s, ratios) >= least_ratio)
    odd = F.when(
        text.rlike(CANDIDATE) & likely,
        _matches(text, 3, "random", CANDIDATE, lambda told: randomness(told, ratios) >= least_ratio, 0),
    ).otherwise(F.expr(NO_SPANS))
    found = docs.withColumn("_spans", F.sort_array(F.concat(*fixed, odd)))

    def uncovered(spans: Column) -> Column:
        """The spans but for random ones within a fixed one, which starts with them at the latest."""
        reached = running(F.transform(spans, lambda s: F.when(s["kind"] == 3, 0).otherwise(s["end"])), F.greatest)
        return F.transform(F.array(reached), lambda reached: F.filter(spans, lambda s, i: (s["kind"] != 3) | (F.get(reached, i) < s["end"])))[0]

    several = F.size("_spans") > 1
    return found.withColumn("secrets", F.when(several, uncovered(F.col("_spans"))).otherwise(F.col("_spans"))).drop("_spans")


def redact(text: Column, secrets: Column, mark: str = "[secret]", block: int = 256) -> Column:
    """``text`` with ``mark`` in place of every span; spans that overlap are replaced together.

    Finding a position takes longer the further back it is, so the text is cut
    once for every ``block`` spans, and then each piece of it.
    """

    def named(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use(value)``, with the value computed once."""
        return F.transform(F.array(value), use)[0]

    def replaced(reached: Column) -> Column:
        gaps = F.transform(secrets, lambda s, i: F.struct(F.coalesce(F.get(reached, i - 1), F.lit(0)).alias("start"), s["start"].alias("end")))
        parts = named(gaps, lambda gaps: F.transform(F.sequence(F.lit(1), F.size(gaps), F.lit(block)), lambda at: named(F.slice(gaps, at, block), piece)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(reached, -1) + 1, F.length(text)))

    def piece(part: Column) -> Column:
        first, last = F.element_at(part, 1)["start"], F.element_at(part, -1)["end"]

        def told(cut: Column) -> Column:
            return F.array_join(F.transform(part, lambda gap: F.when(
                gap["end"] >= gap["start"], F.concat(F.substring(cut, gap["start"] - first + 1, gap["end"] - gap["start"]), F.lit(mark))
            ).otherwise("")), "")

        return named(F.substring(text, first + 1, F.greatest(last - first, F.lit(0))), told)

    reached = running(F.transform(secrets, lambda s: s["end"]), F.greatest)
    return F.when(F.size(secrets) > 0, named(reached, replaced)).otherwise(text)


def _told(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Learn the models from the documents and list the secrets of each."""
    found = find_secrets(docs.select("doc_id", "text"), learn_ratios(labelled_strings(docs)))

    def count(name: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["name"] == name)).cast("long").alias(f"n_{name}")

    return found.select(
        "doc_id",
        *(count(name) for name, *_ in PATTERNS),
        F.sha2(_told(F.filter("secrets", lambda s: s["name"] != "random")), 256).alias("base_sha256"),
        _told(F.col("secrets")).alias("spans"),
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced; columns as in ``docs``, ``n_chars`` brought up to date."""
    found = find_secrets(docs, learn_ratios(labelled_strings(docs)))
    clean = found.withColumn("text", redact(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)
