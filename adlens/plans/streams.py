"""Streaming jobs run over a data folder's tables, processing all rows not seen before.

With ``adlens.state.dir`` set, each job keeps its checkpoint and output there:
its next run reads only the files that arrived since and carries the totals on.
Without it, every run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.profile_store import ProfileStore
from adlens.sources.tables import read_if_there, read_table, table_path
from adlens.streaming import jobs as SJ


def stream_funnel_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running province/city funnel over the event table read as a stream."""
    return SJ.stream_funnel_by_region(
        spark, table_path(data_dir, "ad_events"), SJ.StreamPaths.of_job(spark, "stream_funnel_by_region")
    )


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time funnel over the event table read as a stream."""
    return SJ.stream_hourly_funnel(
        spark, table_path(data_dir, "ad_events"), SJ.StreamPaths.of_job(spark, "stream_hourly_funnel")
    )


def stream_new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearance and activity of each device key in the event stream."""
    return SJ.stream_new_devices(
        spark, table_path(data_dir, "ad_events"), SJ.StreamPaths.of_job(spark, "stream_new_devices")
    )


def stream_poi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running POI area and type counts over the stored responses read as a stream."""
    return SJ.stream_poi_report(
        spark, table_path(data_dir, "poi_responses"), SJ.StreamPaths.of_job(spark, "stream_poi_report")
    )


def stream_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks matched to the impressions they followed, with the delay, while both stream in."""
    return SJ.stream_click_attribution(
        spark, table_path(data_dir, "ad_events"), SJ.StreamPaths.of_job(spark, "stream_click_attribution")
    )


def stream_business_area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags per device, kept current as events arrive."""
    return SJ.stream_business_area_tags(
        spark, table_path(data_dir, "ad_events"), read_table(spark, data_dir, "geo_responses"),
        SJ.StreamPaths.of_job(spark, "stream_business_area_tags"),
    )


def _first_version(spark: SparkSession, path: str, store: ProfileStore) -> int:
    """The store's highest version when the stream first ran, kept at ``path``: a restart must find its own versions."""
    known = read_if_there(spark, path, "version bigint")
    row = known.first() if known is not None else None
    if row is None:
        row = (store.max_version(),)
        spark.range(1).select(F.lit(row[0]).cast("bigint").alias("version")).write.mode("append").parquet(path)
    return row[0]


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles kept current in a store (the stored table plus new versions).

    The stream's versions have a folder of their own, apart from those that
    the batch jobs append: a store folder has one writer.
    """
    paths = SJ.StreamPaths.of_job(spark, "stream_profile_upsert")
    store = ProfileStore(
        spark, write_path=f"{paths.output}/profile_store", base_paths=[table_path(data_dir, "profile_store")]
    )
    return SJ.stream_profile_upsert(
        spark,
        table_path(data_dir, "ad_events"),
        read_table(spark, data_dir, "stop_words"),
        store,
        paths,
        base_version=_first_version(spark, f"{paths.output}/first_version", store),
    )
