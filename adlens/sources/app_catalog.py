"""App dictionary: from the raw tab-separated catalog to an id -> name lookup.

Catalog lines are split at tabs; trailing empty fields are dropped and lines
with fewer than five fields left are ignored. Field 1 (0-based) is the app
name and field 4 the app key found in ``ad_events.appid``; both lose
characters up to U+0020 at either end.

The saved dictionary is text, one ``(appname,app_key)`` line per entry. Names
may hold commas and parentheses, so a line is read without its first '(' and
last ')' and split at its last comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import control_trim

NAME_FIELD = 1
KEY_FIELD = 4
MIN_FIELDS = 5


def catalog_pairs(catalog: DataFrame, line_col: str = "line") -> DataFrame:
    """``(appname, app_key)`` of every usable catalog line, repeats kept."""
    stripped = F.regexp_replace(F.col(line_col), r"\t+\z", "")
    fields = F.split(stripped, "\t", -1)
    return (
        catalog.select(fields.alias("f"))
        .where(F.size("f") >= MIN_FIELDS)
        .select(
            control_trim(F.get("f", NAME_FIELD)).alias("appname"),
            control_trim(F.get("f", KEY_FIELD)).alias("app_key"),
        )
    )


def dictionary_lines(pairs: DataFrame) -> DataFrame:
    """The text form of a dictionary: one ``(appname,app_key)`` line per pair."""
    return pairs.select(F.format_string("(%s,%s)", "appname", "app_key").alias("value"))


def write_dictionary(pairs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Saves the pairs as text lines at ``path``."""
    dictionary_lines(pairs).write.mode(mode).text(path)


def parse_dictionary_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Pairs from saved text lines; lines without '(' ... ',' ... ')' are dropped."""
    m = r"^\((.*),([^,]*)\)\z"
    line = F.col(line_col)
    return lines.where(line.rlike(r"^\(.*,[^,]*\)\z")).select(
        F.regexp_extract(line, m, 1).alias("appname"),
        F.regexp_extract(line, m, 2).alias("app_key"),
    )


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The saved dictionary as a lookup: one row per app_key, greatest name wins."""
    return resolve_duplicates(parse_dictionary_lines(spark.read.text(path)))


def resolve_duplicates(pairs: DataFrame) -> DataFrame:
    """One row per ``app_key`` holding its greatest name in code point order."""
    return pairs.groupBy("app_key").agg(F.max("appname").alias("appname"))
