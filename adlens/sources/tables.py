"""Reading the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = (
    "ad_events", "adlog_lines", "app_catalog", "stop_words",
    "poi_responses", "geo_responses", "profile_store",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``; Parquet footers give the schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None when nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
