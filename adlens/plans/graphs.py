"""Identity-graph and model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import identity_graph as IG
from adlens.operators import model as MODEL
from adlens.operators import profiles as PR
from adlens.sources.tables import read_table


def device_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device ids with the smallest id of their connected identity group."""
    return IG.device_identity_graph(read_table(spark, data_dir, "ad_events"))


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag profiles per connected identity group."""
    events = read_table(spark, data_dir, "ad_events")
    profiles = PR.user_profiles(events, read_table(spark, data_dir, "stop_words"))
    return IG.unified_profiles(profiles, IG.device_identity_graph(events))


def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probability of held-out impressions from a model fitted on the rest."""
    return MODEL.click_propensity_model(read_table(spark, data_dir, "ad_events"))
