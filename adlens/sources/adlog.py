"""Raw ad log: comma-separated text lines into the typed 85-column table.

A line is split at every comma with empty fields kept; there is no quoting or
header. Lines with fewer than 85 fields cannot be ingested; extra fields are
ignored. Numbers follow strict rules and become 0 when they do not parse:

* int: an optional sign then ASCII digits that fit 32 bits (' 7', '1.5' and
  '2147483648' give 0, '+7' gives 7);
* double: after trimming spaces, a finite decimal or exponent number
  ('NaN', 'Infinity', 'abc' give 0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import parse_double, parse_int
from adlens.schema import AD_EVENT_FIELDS, N_LOG_FIELDS


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files as a ``line`` column, one row per text line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``fields`` (every comma, empty pieces kept) and ``n_fields``."""
    fields = F.split(F.col(line_col), ",", -1)
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def _typed_field(pos: int, kind: str) -> Column:
    raw = F.get(F.col("fields"), pos)
    if kind == "int":
        return F.coalesce(parse_int(raw), F.lit(0))
    if kind == "double":
        return F.coalesce(parse_double(raw), F.lit(0.0))
    return raw


def typed_events(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Ingests log lines into the typed event table.

    Lines with fewer than 85 fields are dropped (see ``rejected_lines``).
    ``keep`` names extra input columns to carry along, such as the source file.
    """
    split = split_fields(lines, line_col).where(F.col("n_fields") >= N_LOG_FIELDS)
    cols = [F.col(c) for c in (keep or [])]
    cols += [_typed_field(pos, kind).alias(name) for pos, (name, kind) in enumerate(AD_EVENT_FIELDS)]
    return split.select(*cols)


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with too few fields to ingest, with their field count."""
    return split_fields(lines, line_col).where(F.col("n_fields") < N_LOG_FIELDS)
