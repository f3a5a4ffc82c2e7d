"""Versioned device-profile store kept as Parquet.

Each stored row is ``(user_key, family, tags, version)``: a whole profile of
one device as written by one writer family (``f``, ``ff`` or ``fff``). A new
write never changes old files; it appends rows with a higher version, and
readers take the highest version per user and family. That gives
last-write-wins updates without rewriting, and lets a reader and a writer
share a store safely.

A store is zero or more read-only tables plus one table, partitioned by version,
that this store appends to. That one has one writer at a time: two that append at
once could pick the same version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.schema import PROFILE_STORE_SCHEMA
from adlens.sources.tables import read_if_there

DEFAULT_FAMILY = "fff"


class ProfileStore:
    def __init__(self, spark: SparkSession, write_path: str, base_paths: list[str] | None = None):
        self.spark = spark
        self.write_path = write_path.rstrip("/")
        self.base_paths = list(base_paths or [])

    def written_rows(self) -> DataFrame:
        """Rows written through this store (the read-only tables excluded)."""
        rows = read_if_there(self.spark, self.write_path, PROFILE_STORE_SCHEMA)
        if rows is None:
            return self.spark.createDataFrame([], PROFILE_STORE_SCHEMA)
        return rows.select(*PROFILE_STORE_SCHEMA.fieldNames())

    def rows(self) -> DataFrame:
        """Every stored row of every version."""
        parts = [self.spark.read.parquet(p).select(*PROFILE_STORE_SCHEMA.fieldNames()) for p in self.base_paths]
        return reduce(DataFrame.unionByName, [*parts, self.written_rows()])

    def max_version(self) -> int:
        """Highest stored version, 0 for an empty store (a single scalar)."""
        return int(self.rows().agg(F.max("version")).first()[0] or 0)

    def append(self, profiles: DataFrame, version: int, family: str = DEFAULT_FAMILY) -> None:
        """Adds nested profiles ``(user_key, tags)`` as one version.

        A write that is repeated adds the same profiles again. Readers take the
        newest version per user and family, so the copies can't change a result.
        """
        rows = profiles.select(
            "user_key", F.lit(family).alias("family"), "tags", F.lit(version).cast("bigint").alias("version")
        )
        rows.write.mode("append").partitionBy("version").parquet(self.write_path)

    def latest(self, family: str = DEFAULT_FAMILY) -> DataFrame:
        """For every user in the store (any family), the tags of its newest row
        of ``family``; null when the user has no such row."""
        return latest_of_family(self.rows(), family)

    def compacted(self) -> DataFrame:
        return compact(self.rows())


def latest_of_family(store_rows: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """One row per user_key in the store: ``(user_key, tags)`` of its newest
    ``family`` row, tags null when absent.

    ``max(struct(version, tags))`` picks the newest version; exact repeated
    rows are equal structs, so they cannot change the result. The aggregate
    is combined map-side, so a user with many versions is not a hot spot.
    """
    pick = F.when(F.col("family") == F.lit(family), F.struct("version", "tags"))
    return store_rows.groupBy("user_key").agg(F.max(pick).alias("newest")).select(
        "user_key", F.col("newest.tags").alias("tags")
    )


def compact(store_rows: DataFrame) -> DataFrame:
    """The newest row per (user_key, family), tags kept exactly as stored."""
    return (
        store_rows.groupBy("user_key", "family")
        .agg(F.max(F.struct("version", "tags")).alias("newest"))
        .select("user_key", "family", F.col("newest.tags").alias("tags"), F.col("newest.version").alias("version"))
    )


def latest_weights(store_rows: DataFrame, family: str = DEFAULT_FAMILY, one_row_each: bool = False) -> DataFrame:
    """Long form of each user's newest ``family`` profile: (user_key, tag, weight).

    Null or empty tag lists give no rows; a tag listed twice keeps its larger weight.
    ``one_row_each`` says that no user has a second row and no list a tag twice, as in
    a version that was written once. Then there is nothing to choose and no shuffle.
    """
    rows = store_rows.where(F.col("family") == F.lit(family))
    newest = rows if one_row_each else latest_of_family(rows, family)
    weights = newest.select("user_key", F.explode("tags").alias("t")).select("user_key", "t.tag", "t.weight")
    return weights if one_row_each else weights.groupBy("user_key", "tag").agg(F.max("weight").alias("weight"))
