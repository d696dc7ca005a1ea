"""The corpus cleaning pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the
folder of input tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.line_rules import clean_documents
from stratum.llm.packing import pack_documents
from stratum.llm.secret_scan import redact_documents
from stratum.llm.similarity_join import similar_documents, stored
from stratum.llm.tokenizer import tokenizer_json
from stratum.session import fresh_location
from stratum.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines from the others."""
    return clean_documents(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most shingles, and one of rows that repeat id and text.

    A document without an id takes part under a number made from its text, above
    usual ids, so that one with an id is kept rather than it.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2))
    numbered = docs.withColumn("similar_key", number)
    groups = stored(similar_documents(numbered, "similar_key"), "groups")
    rows = numbered.join(groups.where("component_id != similar_key").select("similar_key").distinct(), "similar_key", "left_anti")
    repeated = groups.groupBy("similar_key").count().where("count > 1").select("similar_key")
    if not repeated.isEmpty():
        single = rows.join(repeated, "similar_key", "left_anti")
        rows = single.unionByName(rows.join(repeated, "similar_key", "left_semi").dropDuplicates(["similar_key", "text"]))
    return rows.select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences; one row per piece, with its ids."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("similar documents", keep_one_of_similar),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
