"""The nearest known coordinate of each open one, on the sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.config import stored

EARTH_RADIUS_KM = 6371
#: Cubes are halved until none holds more known coordinates than this, or their side is about 6 m.
CUBE_SIZE = 32
FINEST = 20
_SLACK = 1e-9  # about 6 mm, far above rounding errors and far below a cube
_AXES = ("x", "y", "z")


def _on_sphere(coordinates: DataFrame) -> DataFrame:
    """Adds ``at``, the place on the unit sphere; coordinates out of range are left out."""
    lng, lat = F.radians("lng"), F.radians("lat")
    x, y, z = F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)
    in_range = F.col("lng").between(-180, 180) & F.col("lat").between(-90, 90)
    return coordinates.where(in_range).withColumn("at", F.struct(x.alias("x"), y.alias("y"), z.alias("z")))


def _cube(level: int) -> Column:
    """The cube of side ``2 ** -level`` that holds a place; at level 0 a single one holds the whole sphere."""
    return F.struct(*[F.floor(F.col(f"at.{a}") * 2**level if level else F.lit(0)).alias(a) for a in _AXES])


def _halved(places: DataFrame, level: int, cube: str, part: str) -> DataFrame:
    """Each cube of a level that holds places, inside its ``cube`` of the level before.

    ``<part>_low`` and ``<part>_high`` are the corners of the box around its places.
    """
    corners = [F.struct(*[pick(f"at.{a}").alias(a) for a in _AXES]) for pick in (F.min, F.max)]
    return places.groupBy(_cube(level - 1).alias(cube), _cube(level).alias(part)).agg(
        corners[0].alias(f"{part}_low"), corners[1].alias(f"{part}_high"), F.min("at").alias("one"), F.count(F.lit(1)).alias("n")
    )


def _length(sides: list[Column]) -> Column:
    return F.sqrt(sum(F.pow(s, 2) for s in sides))


def _least_distance(low: str, high: str, other_low: str, other_high: str) -> Column:
    """Straight distance between two boxes, which grows with the one along the surface."""
    return _length([
        F.greatest(F.col(f"{other_low}.{a}") - F.col(f"{high}.{a}"), F.col(f"{low}.{a}") - F.col(f"{other_high}.{a}"), F.lit(0.0)) for a in _AXES
    ])


def _most_distance(low: str, high: str, to: str) -> Column:
    """Straight distance from a place to the farthest point of a box."""
    return _length([F.greatest(F.col(f"{to}.{a}") - F.col(f"{low}.{a}"), F.col(f"{high}.{a}") - F.col(f"{to}.{a}")) for a in _AXES])


def great_circle_km(lng1: str, lat1: str, lng2: str, lat2: str) -> Column:
    north, east = F.radians(F.col(lat2) - F.col(lat1)), F.radians(F.col(lng2) - F.col(lng1))
    half = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_known(open_places: DataFrame, known: DataFrame) -> DataFrame:
    """Each open coordinate with the nearest known one, however far: adds ``near_lng, near_lat, areas, distance_km``.

    Both sides have one row per ``(lng, lat)``, and ``known`` has ``areas``. Equally
    near ones (to a micrometre) go to the smallest longitude, then latitude.

    The sphere lies in cubes that are halved step by step. Open coordinates of one cube
    look for known ones together: a known coordinate ``near`` their cube bounds the distance
    for all of them, and cubes of known ones that lie farther away are dropped. Only at
    last does each open coordinate choose among the handful of cubes that are left for its
    own, whether the known ones are dense, sparse or all in one far city.
    """
    known = stored(_on_sphere(known), "known-coordinates")
    places = stored(_on_sphere(open_places), "open-coordinates")
    whole = F.struct(*[F.lit(0).cast("bigint").alias(a) for a in _AXES])
    nowhere = F.struct(*[F.lit(math.inf).alias(a) for a in _AXES])
    found = known.sparkSession.range(1).select(whole.alias("around"), whole.alias("cube"), nowhere.alias("near"))
    level, fullest = 0, CUBE_SIZE + 1
    while fullest > CUBE_SIZE and level < FINEST:
        level += 1
        cubes = stored(_halved(known, level, "cube", "part"), "known-cubes")
        fullest = cubes.agg(F.max("n")).first()[0] or 0
        own = _halved(places, level, "around", "own").drop("one", "n")
        least = _least_distance("own_low", "own_high", "part_low", "part_high")
        bounds = [F.struct(_most_distance("own_low", "own_high", p).alias("most"), F.col(p).alias("near")) for p in ("near", "one")]
        # Most cubes are dropped by the last step's bound, before they are shuffled for a closer one.
        met = found.join(own, "around").join(cubes, "cube").where(least <= bounds[0]["most"] + _SLACK).select(
            "own", "part", least.alias("least"), F.least(*bounds).alias("bound")
        )
        met = met.withColumn("bound", F.min("bound").over(Window.partitionBy("own"))).where(F.col("least") <= F.col("bound.most") + _SLACK)
        found = stored(met.select(F.col("own").alias("around"), F.col("part").alias("cube"), "bound.near"), "near-cubes")
    found = found.join(cubes.select(F.col("part").alias("cube"), "part_low", "part_high"), "cube")
    kept = [c for c in open_places.columns if c not in ("lng", "lat")]
    found = places.withColumn("around", _cube(level)).join(found, "around").where(
        _least_distance("at", "at", "part_low", "part_high") <= _most_distance("at", "at", "near") + _SLACK
    ).select("lng", "lat", *kept, "cube")
    near = known.select(_cube(level).alias("cube"), F.col("lng").alias("near_lng"), F.col("lat").alias("near_lat"), "areas")
    rounded = F.round(great_circle_km("lng", "lat", "near_lng", "near_lat"), 9).alias("rounded")
    best = F.min(F.struct(rounded, "near_lng", "near_lat", "areas")).alias("best")
    nearest = found.join(near, "cube").groupBy("lng", "lat", *kept).agg(best).select("lng", "lat", *kept, "best.near_lng", "best.near_lat", "best.areas")
    return nearest.withColumn("distance_km", great_circle_km("lng", "lat", "near_lng", "near_lat"))
