"""Jobs over stored geocoding responses: POI statistics and business areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import lasting_dir
from adlens.operators import geo as GEO
from adlens.operators import poi as POI
from adlens.operators.nearest import nearest_known
from adlens.sources.tables import read_if_there, read_table

#: Lets JSON bodies repeat a key, of which the last value counts; otherwise such a body is malformed.
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _poi(spark: SparkSession, data_dir: str) -> DataFrame:
    spark.conf.set(REPEATED_KEYS_CONF, True)
    return read_table(spark, data_dir, "poi_responses")


def _geo(spark: SparkSession, data_dir: str) -> DataFrame:
    spark.conf.set(REPEATED_KEYS_CONF, True)
    return read_table(spark, data_dir, "geo_responses")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def poi_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per point of interest of every parseable response."""
    return POI.poi_flatten(_poi(spark, data_dir))


def poi_type_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type tokens of each POI of successful responses."""
    return POI.poi_type_tokens(_poi(spark, data_dir))


def poi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI counts per business area and per type token."""
    return POI.poi_report(_poi(spark, data_dir))


def poi_area_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI counts per business area and type token together."""
    return POI.poi_area_type_matrix(_poi(spark, data_dir))


def poi_id_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each POI appears with each business area."""
    return POI.poi_id_area_counts(_poi(spark, data_dir))


def response_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of POI type tokens inside each response."""
    return POI.response_type_counts(_poi(spark, data_dir))


def business_area_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area text of every stored coordinate lookup."""
    return GEO.business_area_extract(_geo(spark, data_dir))


def json_path_extract(spark: SparkSession, data_dir: str, path: str = "result.business") -> DataFrame:
    """One nested field of every stored lookup body, by path."""
    return GEO.json_path_extract(_geo(spark, data_dir), path)


def geo_cache_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the coordinate lookup cache, writes it as a table and reads it back.

    Each run writes a new edition. Under ``adlens.state.dir`` it starts from
    the last one, of which newer responses replace the older entries.
    """
    root = lasting_dir(spark, "geo_cache")
    rows = read_if_there(spark, root, f"{GEO.CACHE_SCHEMA}, edition int")
    last = rows.agg(F.max("edition")).first()[0] if rows else None
    previous = rows.where(F.col("edition") == last).drop("edition") if last else None
    new = (last or 0) + 1
    GEO.geo_cache(_geo(spark, data_dir), previous).withColumn("edition", F.lit(new)).write.mode("append").partitionBy("edition").parquet(root)
    written = read_if_there(spark, root, f"{GEO.CACHE_SCHEMA}, edition int").where(F.col("edition") == new)
    return written.select("lng", "lat", "fetched_at", "areas")


def valid_event_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable coordinates of events with a device id."""
    return GEO.valid_event_coordinates(_events(spark, data_dir))


def business_area_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags per device from event coordinates and stored lookups."""
    return GEO.business_area_tagging(_events(spark, data_dir), _geo(spark, data_dir))


def business_area_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and devices per business area."""
    return GEO.business_area_event_counts(_events(spark, data_dir), _geo(spark, data_dir))


def geo_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event coordinates that still need a successful lookup."""
    return GEO.geo_lookup_backlog(_events(spark, data_dir), _geo(spark, data_dir))


def nearest_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business areas of the nearest known coordinate for each one that still needs a lookup."""
    known = GEO.geo_cache(_geo(spark, data_dir)).where(F.translate("areas", ";", "") != "")
    return nearest_known(geo_lookup_backlog(spark, data_dir), known.select("lng", "lat", "areas"))
