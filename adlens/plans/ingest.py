"""Raw log ingest, log audits and app dictionary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.config import new_output_dir
from adlens.operators import apps as APPS
from adlens.operators import approx as APX
from adlens.operators import funnel as FUN
from adlens.operators import quality as QA
from adlens.sources import app_catalog as CAT
from adlens.sources import sinks
from adlens.sources.adlog import rejected_lines, typed_events
from adlens.sources.tables import read_table

JDBC_URL_CONF = "adlens.jdbc.url"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adlog_lines")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_catalog")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def ingest_region_export(
    spark: SparkSession,
    data_dir: str,
    jdbc_url: str | None = None,
    jdbc_table: str = "region_counts",
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Ingests raw lines, stores the typed log, and exports region counts.

    Steps: typed log -> new Parquet folder; counts per (province, city) from
    that Parquet (two columns read) -> JSON lines partitioned by province and
    city; the same counts -> a JDBC table, failing if it exists. The JDBC
    step runs when a URL is given here or in the ``adlens.jdbc.url`` setting.
    Returns the counts read back from the typed Parquet.
    """
    out = new_output_dir(spark, "ingest")
    sinks.write_parquet(typed_events(_lines(spark, data_dir)), f"{out}/ad_events")
    counts = FUN.region_counts(spark.read.parquet(f"{out}/ad_events"))
    sinks.write_partitioned_json(counts, f"{out}/region_counts_json", ["provincename", "cityname"])
    url = jdbc_url or spark.conf.get(JDBC_URL_CONF, None)
    if url:
        sinks.write_jdbc(counts, url, jdbc_table, jdbc_properties)
    return counts


def log_scan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes too-short lines to a quarantine folder and lists them."""
    lines = _lines(spark, data_dir)
    out = new_output_dir(spark, "quarantine")
    rejected_lines(lines).select("src_file", "line_no", "line", "n_fields").write.parquet(out)
    return QA.log_scan_rejects(spark.read.parquet(out).select("src_file", "line_no", "line"))


def log_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and unparseable numeric fields per column of ingested lines."""
    return QA.log_parse_audit(_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines delivered more than once."""
    return QA.duplicate_line_report(_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines delivered in an hourly file after their request hour."""
    return QA.late_line_report(_lines(spark, data_dir))


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and zeros per column of the event table."""
    return QA.event_quality_audit(_events(spark, data_dir))


def app_dictionary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the app dictionary from the raw catalog and saves it as text lines.

    Returns the saved pairs as read back from the text.
    """
    out = new_output_dir(spark, "app_dictionary")
    CAT.write_dictionary(CAT.catalog_pairs(_catalog(spark, data_dir)), out)
    return CAT.parse_dictionary_lines(spark.read.text(out)).select("appname", "app_key")


def app_dict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the dictionary text built from the catalog, then loads it as a lookup."""
    out = new_output_dir(spark, "app_dictionary")
    CAT.write_dictionary(CAT.catalog_pairs(_catalog(spark, data_dir)), out)
    return CAT.load_dictionary(spark, out).select("app_key", "appname")


def app_dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App keys listed under more than one name."""
    return APPS.app_dictionary_conflicts(_catalog(spark, data_dir))


def app_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids in events that the dictionary cannot name."""
    return APPS.app_coverage_gaps(_events(spark, data_dir), _catalog(spark, data_dir))


def funnel_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per app name with missing names filled from the dictionary."""
    return APPS.funnel_by_app(_events(spark, data_dir), _catalog(spark, data_dir))


def approx_devices_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per province and city."""
    return APX.approx_devices_by_region(_events(spark, data_dir))


def approx_price_quantiles_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of win price per OS."""
    return APX.approx_price_quantiles_by_os(_events(spark, data_dir))


def approx_top_keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent keyword tags."""
    return APX.approx_top_keyword_tags(_events(spark, data_dir), read_table(spark, data_dir, "stop_words"))
