"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm import (
    chat, embedding_dedup, exact_dedup, licenses, merkle, mixing, ngram_join, packing, phrases, quality, secrets,
    token_counts, toxicity,
)
from adlens.llm.tokenizing import tokenizer_file
from adlens.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 4096 tokens."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix weighted by source takes of every document."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of similar texts that it belongs to."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic words of every document."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts among the documents and their lines."""
    return licenses.license_matches(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding with a cosine of 0.95 or more to another."""
    return embedding_dedup.embedding_links(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, confirmed by their structure where they have one."""
    return secrets.secret_spans(read_table(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training text of every conversation, in segments that say what to learn from."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digest and the way from it to the root digest of the whole table."""
    return merkle.document_manifest(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
