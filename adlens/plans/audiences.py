"""Jobs on devices as an audience: reach, visits, interests, segments and machine-made traffic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from adlens.config import stored
from adlens.operators import apps, audiences, reach, traffic, visits
from adlens.operators.geo import business_area_tagging
from adlens.operators.poi import poi_area_type_matrix
from adlens.operators.profiles import user_profiles
from adlens.sources.tables import read_table


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profiles(read_table(spark, data_dir, "ad_events"), read_table(spark, data_dir, "stop_words"))


def advertiser_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and clickers per advertiser and number of exposures."""
    return reach.advertiser_reach_frequency(read_table(spark, data_dir, "ad_events"))


def reach_over_any_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated devices reached in every period of days, from one stored summary per day."""
    return reach.reach_of_periods(stored(reach.daily_reach(read_table(spark, data_dir, "ad_events")), "daily-reach"))


def device_visits(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each device's visits: events without a pause of more than half an hour."""
    return visits.device_visits(read_table(spark, data_dir, "ad_events"), pause_minutes)


def device_app_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The apps of each device with event counts, as tags for segments."""
    return apps.device_app_interest(read_table(spark, data_dir, "ad_events"), read_table(spark, data_dir, "app_catalog"))


def device_place_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of places in the business areas where each device's events happen."""
    areas = business_area_tagging(read_table(spark, data_dir, "ad_events"), read_table(spark, data_dir, "geo_responses"))
    return audiences.device_place_interests(areas, poi_area_type_matrix(read_table(spark, data_dir, "poi_responses")))


def audience_clusters(spark: SparkSession, data_dir: str, segments: int = 8) -> DataFrame:
    """All devices in eight segments of similar tag profiles."""
    return audiences.audience_clusters(_profiles(spark, data_dir), segments)


def tag_associations(spark: SparkSession, data_dir: str, least_share: Decimal = Decimal("0.1"), largest: int = 3) -> DataFrame:
    """Tags that at least a tenth of all devices hold together, and how much more often than by chance."""
    return audiences.tag_associations(_profiles(spark, data_dir), least_share, largest)


def invalid_traffic_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose traffic looks machine-made, with the reasons."""
    return traffic.invalid_traffic_devices(read_table(spark, data_dir, "ad_events"))
