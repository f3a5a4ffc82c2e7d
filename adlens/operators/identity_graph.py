"""Connected identity groups of device ids.

Nodes are the distinct non-blank values of the 15 device-id columns (equal
values from different columns are one node). Ids on the same event are
linked, and groups are the connected components, labelled by their smallest
id in code point order.

The graph is built without listing all pairs of an event's ids: each id is
linked only to the smallest id of its event, a star with the same
components. ``adlens.operators.components`` then finds the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import stored
from adlens.functions.text import not_blank
from adlens.operators.components import connected_components
from adlens.schema import ID_COLUMNS


def event_id_sets(events: DataFrame) -> DataFrame:
    """Distinct non-blank ids of each event row as an array column ``ids``.

    Identical id sets are collapsed right away, since repeated sets add no
    links.
    """
    ids = F.array_distinct(
        F.array_compact(F.array(*[F.when(not_blank(c), F.col(c)) for c in ID_COLUMNS]))
    )
    return events.select(ids.alias("ids")).where(F.size("ids") > 0).distinct()


def star_edges(id_sets: DataFrame) -> DataFrame:
    """``(src, dst)``: each id linked to the smallest id of its set (self-links included)."""
    return id_sets.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst")).distinct()


def device_identity_graph(events: DataFrame) -> DataFrame:
    """Every device id with the smallest id of its connected identity group."""
    links = stored(star_edges(event_id_sets(events)), "identity-links")
    # Every id is the end of one link at least: the one to its set's smallest id.
    ids = links.select(F.col("dst").alias("node")).distinct()
    return ids.join(connected_components(links), "node", "left").select(
        F.col("node").alias("id_value"), F.coalesce("component", "node").alias("component")
    )


def unified_profiles(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Tag weights per identity group instead of per device key.

    An event's ids all share one component, so the component of its user key
    is the component of the event. Profiles are already summed per
    (user_key, tag), so this adds per-device weights rather than re-reading
    events.
    """
    return (
        profiles.join(components.withColumnRenamed("id_value", "user_key"), "user_key")
        .groupBy("component", "tag")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
    )


__all__ = [
    "device_identity_graph", "event_id_sets", "star_edges", "unified_profiles",
]
