"""Writers for reports and typed tables: Parquet, partitioned JSON and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Snappy Parquet; by default fails when ``path`` exists."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned_json(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists") -> None:
    """JSON lines in one folder per value of the partition columns.

    Rows are first grouped on those columns (a ``rebalance`` hint), so each
    folder gets one file instead of one per input partition. Adaptive
    execution still splits a value holding a large share of the rows across
    several tasks and files, so one hot value does not land in a single
    writer. An empty string value is stored as Hive's default partition and
    reads back as null.
    """
    df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).json(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "errorifexists") -> None:
    """Writes to a relational table through Spark's JDBC writer.

    The default mode fails when the table exists. The caller supplies the
    connection URL and properties (user, password, driver).
    """
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
