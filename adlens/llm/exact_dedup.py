"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Every partition of the corpus gives a run of digests, sorted and without
repeats. The runs meet in rounds: nodes are numbered with one digit per round,
and in a round the nodes that differ in that digit alone exchange their runs.
Each keeps the digests whose own digit is its new one and merges the parts,
``fan_in`` at a time. After the last round a digest lives on one node only.

A text that fills a third of the corpus is one record per node after the first
merge, so no task ever gathers a group of copies. At every level the merge
keeps the record of the best copy and adds up the copies. A digest counts as
the same only with an equal length and an equal second hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.llm.texts import ROW_KEY, SPACE_CLASS, id_and_text, with_row_key

KEY = ["digest", "n_bytes", "check"]


def text_digests(rows: DataFrame) -> DataFrame:
    """Digest of every text without its white space, with what ranks the copies, for ``rows(row, doc_id, text)``."""
    bare = F.regexp_replace("text", SPACE_CLASS + "+", "")
    return rows.select("row", "doc_id", F.char_length("text").alias("n_chars"), bare.alias("bare")).select(
        "row", "doc_id", "n_chars", F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.octet_length("bare").alias("n_bytes"), F.xxhash64("bare").alias("check"),
    )


def _digit(number: Column, place: int, base: int) -> Column:
    return F.pmod(F.floor(number / F.lit(base**place)), F.lit(base))


def merge_runs(digests: DataFrame, fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """One row per digest: ``best`` (the copy to keep) and ``copies``, merged over ``rounds`` levels."""
    best = F.struct(
        (-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("row")
    )
    runs = digests.select(
        F.pmod(F.spark_partition_id(), F.lit(fan_in**rounds)).cast("long").alias("node"), *KEY,
        best.alias("best"), F.lit(1).cast("long").alias("copies"),
    )
    for place in range(rounds):
        own = _digit(F.pmod(F.col("check"), F.lit(fan_in**rounds)), place, fan_in)
        node = F.col("node") + (own - _digit(F.col("node"), place, fan_in)) * fan_in**place
        runs = (
            runs.withColumn("node", node.cast("long")).groupBy("node", *KEY)
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        )
    return runs.drop("node")


def _grouped(rows: DataFrame) -> DataFrame:
    digests = stored(text_digests(rows), "text-digests")
    groups = merge_runs(digests).where("copies > 1")
    return digests.join(groups, KEY, "left").withColumn("kept", F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with the row that stands for its text.

    Texts are equal when they differ in ASCII white space alone; null counts as
    empty, and all empty texts are equal. Of equal texts the longest original
    stays, then the smallest ``doc_id`` (null last), then one of the repeated
    rows. Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    return _grouped(rows).select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        "kept", F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and of each group of equal texts only the row that stays.

    Which texts are equal and which row stays is as in ``exact_duplicates``: all
    null and empty texts are one group, a row without an id stays only if no copy
    has one, and of repeated rows one stays. An empty table stays empty.
    """
    rows = with_row_key(docs)
    text = F.coalesce("kept.text", F.lit("")).alias("text")
    dropped = _grouped(rows.select(F.col(ROW_KEY).alias("row"), "kept.doc_id", text)).where("NOT kept")
    return rows.join(dropped.select(F.col("row").alias(ROW_KEY)), ROW_KEY, "left_anti").select("kept.*")
