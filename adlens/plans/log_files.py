"""From delivered log files to the event table that every report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlens.sources.adlog import read_log_text, rejected_lines, typed_events
from adlens.sources.sinks import write_parquet
from adlens.sources.tables import table_path


def ingest_log_files(spark: SparkSession, data_dir: str, logs: str, append: bool = False) -> DataFrame:
    """Ingests raw log files into the event table of a data folder, short lines apart.

    ``logs`` is a file, folder or pattern of text files. Events go to the table
    ``ad_events``, lines with too few fields to ``rejected_lines``, with the file
    they came from. Both tables must be new, unless ``append`` is set for a
    further delivery. Returns one row: ``lines, events``.
    """
    mode = "append" if append else "errorifexists"
    lines = read_log_text(spark, logs)
    read, kept = Observation(), Observation()
    events = typed_events(lines.observe(read, F.count(F.lit(1)).alias("n"))).observe(kept, F.count(F.lit(1)).alias("n"))
    write_parquet(events, table_path(data_dir, "ad_events"), mode)
    counts = (read.get["n"], kept.get["n"])
    if counts[0] > counts[1]:  # most deliveries have no short line, and are read once
        rejected = rejected_lines(lines.withColumn("src_file", F.col("_metadata.file_path")))
        write_parquet(rejected.select("src_file", "line", "n_fields"), table_path(data_dir, "rejected_lines"), mode)
    return spark.createDataFrame([counts], "lines bigint, events bigint")
