"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. It is written as
Parquet before the next one reads it, so a lost executor costs one stage at most,
and all stages but the last keep the columns of ``documents``, whatever their names.

An empty table passes through all stages. Null texts count as empty ones, rows
without an id are kept where an id would decide, and repeated rows are exact
duplicates, of which one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adlens.config import stored
from adlens.llm.exact_dedup import drop_exact_duplicates
from adlens.llm.mixing import mixed_documents
from adlens.llm.ngram_join import drop_near_duplicates
from adlens.llm.packing import pack, token_pieces
from adlens.llm.quality import good_documents
from adlens.llm.tokenizing import tokenizer_file
from adlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its weight asks for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids and their place in the training sequences."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
