"""Streaming readers over folders of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream, with the schema of the files there now.

    ``path`` is normally a folder that receives new files. A table stored as
    a single local file is streamed as its folder filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
