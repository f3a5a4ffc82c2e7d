"""What streaming queries write, and how it is read.

``foreachBatch`` hands each micro-batch's totals to ``batch_writer``, which adds
them to a Parquet table partitioned by batch. Totals come from Spark's streaming
state, so a batch that is replayed after a restart adds the same rows again, and
readers count them once. Nothing is overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's rows to the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(path)

    return write


def last_view(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last batch, for queries that write all their totals every time."""
    rows = spark.read.parquet(path)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).drop("batch_id").distinct()


def newest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last row written for each key, for queries that write the totals that changed."""
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("newest"))
    return newest.select(*keys, *[F.col("newest")[c].alias(c) for c in values])


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Processes everything available now, then stops (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
