"""Data-quality reports over the raw log and the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.config import stored
from adlens.functions.dates import request_time_dashed
from adlens.functions.numbers import is_double_text, is_int_text
from adlens.functions.text import is_blank
from adlens.schema import N_LOG_FIELDS, NUMERIC_FIELDS
from adlens.sources.adlog import rejected_lines, split_fields


def _unpivot(wide: DataFrame, names: list[str], value_cols: list[str], label: str) -> DataFrame:
    """Turns one wide row ``<name>__<value>`` into one row per name."""
    entries = F.array(
        *[
            F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{v}").alias(v) for v in value_cols])
            for n in names
        ]
    )
    return wide.select(F.inline(entries))


def log_scan_rejects(lines: DataFrame) -> DataFrame:
    """Lines with fewer than 85 comma-separated fields: src_file, line_no, n_fields."""
    return rejected_lines(lines).select("src_file", "line_no", F.col("n_fields").cast("int").alias("n_fields"))


def log_parse_audit(lines: DataFrame) -> DataFrame:
    """Per numeric column: ingested fields that were '' and that failed to parse.

    All 37 columns are measured in one scan by one global aggregation (two
    conditional counts per column), then turned into one row per column.
    """
    kept = split_fields(lines).where(F.col("n_fields") >= N_LOG_FIELDS)
    aggs = []
    for pos, name, kind in NUMERIC_FIELDS:
        raw = F.get(F.col("fields"), pos)
        ok = is_int_text(raw) if kind == "int" else is_double_text(raw)
        aggs.append(F.count_if(raw == F.lit("")).alias(f"{name}__empty"))
        aggs.append(F.count_if((raw != F.lit("")) & ~ok).alias(f"{name}__invalid"))
    wide = kept.agg(*aggs)
    return _unpivot(wide, [n for _, n, _ in NUMERIC_FIELDS], ["empty", "invalid"], "column_name")


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once, with copies and the first delivery.

    Hardly any line repeats, so counting the texts themselves would shuffle the
    whole log. Their hashes are counted instead; only lines whose hash comes up
    again are then compared as text.
    """
    digest = F.xxhash64("line")
    again = stored(lines.groupBy(digest.alias("digest")).count().where("count > 1").select("digest"), "repeated-lines")
    suspects = lines.withColumn("digest", digest).join(again, "digest", "left_semi")
    return (
        suspects.groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("src_file", "line_no")).alias("first"))
        .where(F.col("copies") >= 2)
        .select("line", "copies", F.col("first.src_file").alias("first_file"), F.col("first.line_no").alias("first_line"))
    )


def late_line_report(lines: DataFrame) -> DataFrame:
    """Lines whose request time lies before the hour of the file they came in.

    The file hour is the ``yyyyMMddHH`` folder of ``src_file``; lag_seconds is
    that hour's start minus the request time.
    """
    hour_text = F.regexp_extract(F.col("src_file"), r"(?:^|/)([0-9]{10})/", 1)
    file_hour = F.try_make_timestamp_ntz(
        F.substring(hour_text, 1, 4).try_cast("int"),
        F.substring(hour_text, 5, 2).try_cast("int"),
        F.substring(hour_text, 7, 2).try_cast("int"),
        F.substring(hour_text, 9, 2).try_cast("int"),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
    )
    kept = split_fields(lines).where(F.col("n_fields") >= N_LOG_FIELDS)
    timed = kept.select(
        "src_file", "line_no",
        F.get(F.col("fields"), 11).alias("requestdate"),
        F.when(hour_text != F.lit(""), file_hour).alias("file_hour"),
    ).withColumn("ts", request_time_dashed(F.col("requestdate")))
    lag = F.timestamp_diff("SECOND", F.col("ts"), F.col("file_hour"))
    return timed.select("src_file", "line_no", "requestdate", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > 0
    )


def event_quality_audit(events: DataFrame) -> DataFrame:
    """Per column of the event table: nulls, blank strings and numeric zeros.

    One aggregation computes three conditional counts for every column.
    """
    aggs = []
    names = []
    for field in events.schema.fields:
        c = F.col(f"`{field.name}`")
        names.append(field.name)
        is_string = isinstance(field.dataType, T.StringType)
        is_number = isinstance(field.dataType, T.NumericType)
        aggs.append(F.count_if(c.isNull()).alias(f"{field.name}__nulls"))
        aggs.append(
            (F.count_if(c.isNotNull() & is_blank(c)) if is_string else F.lit(0).cast("bigint")).alias(
                f"{field.name}__blanks"
            )
        )
        aggs.append((F.count_if(c == 0) if is_number else F.lit(0).cast("bigint")).alias(f"{field.name}__zeros"))
    wide = events.agg(*aggs)
    return _unpivot(wide, names, ["nulls", "blanks", "zeros"], "column_name")
