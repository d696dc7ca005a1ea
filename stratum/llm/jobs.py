"""Jobs of this package over a folder of input tables, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.llm.byte_bpe import byte_bpe_digests
from stratum.llm.language_model import document_scores
from stratum.llm.line_copies import shared_line_digests
from stratum.llm.line_rules import line_rule_verdicts
from stratum.llm.packing import packed_piece_digests
from stratum.llm.secret_scan import secret_spans
from stratum.llm.similarity_join import similar_documents
from stratum.llm.token_alignment import aligned_token_digests
from stratum.llm.token_shards import token_shard_digests
from stratum.llm.vector_links import near_duplicate_vectors
from stratum.llm.web_archive import archived_page_digests
from stratum.sources.tables import read_table


def encode_with_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document by merge ranks, and the bytes they decode to, as digests."""
    return byte_bpe_digests(read_table(spark, folder, "documents"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packed_piece_digests(read_table(spark, folder, "documents"))


def store_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as compressed token shards and read back."""
    return token_shard_digests(read_table(spark, folder, "documents"))


def judge_by_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document, and which the quality rules keep."""
    return line_rule_verdicts(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records and read back, with their payloads' digests."""
    return archived_page_digests(read_table(spark, folder, "pages"))


def list_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, by fixed patterns and by character models."""
    return secret_spans(read_table(spark, folder, "documents"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"))


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors whose cosine is 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model learnt from the documents that aren't held out."""
    return document_scores(read_table(spark, folder, "documents"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Which tokens of two tokenizers cover the same bytes of every document."""
    return aligned_token_digests(read_table(spark, folder, "documents"))


def remove_copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that others repeat, as digests."""
    return shared_line_digests(read_table(spark, folder, "documents"))
