"""Linking feeds that share no ids: the nearest station of every other feed.

Stations are points on the unit sphere, so straight-line distances order them
as distances along the ground do, and neither the date line nor the poles need
care. Every feed's points are grouped into cubes of shrinking size. A search
starts with the few largest cubes of a feed and goes down to smaller ones,
dropping each cube whose nearest corner is further away than a station already
seen. The work for a station thus depends on how many stations lie about
equally near, not on the size of the feed, and no distance is too far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.operators.geometry import haversine_km
from transit_spark.session import stored_once

c = F.col

# Each level cuts a cube into 4 x 4 x 4; the smallest ones are some 12 m wide.
SPLIT = 4
LEVELS = 10
# A search starts at the level whose cubes are at most this many in every feed.
FIRST_CUBES = 16
# Positions of one feed in a cube from which on it is worth splitting further.
FULL_CUBE = 16
TIE_KM = 1e-6
# Chord on the unit sphere that no tie exceeds, with room for rounding.
TIE_CHORD = 4e-10
AXES = ("x", "y", "z")


def _positions(stops: DataFrame) -> DataFrame:
    """Different coordinates of every feed as points on the unit sphere, with the least stop_id found there."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return (stops.where(c("stop_id").isNotNull() & c("lat").isNotNull() & c("lon").isNotNull())
            .groupBy("_category", "lat", "lon").agg(F.min("stop_id").alias("first_stop"))
            .select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                    F.sin(lat).alias("z")))


def _cube(level: Column) -> Column:
    """Number of the cube that holds a point at a level: 20 bits for each axis."""
    side = F.pow(F.lit(float(SPLIT)), level)
    parts = [F.least(F.floor((c(axis) + 1) / 2 * side), side.cast("long") - 1).cast("long") for axis in AXES]
    return F.shiftleft(parts[0], 40) + F.shiftleft(parts[1], 20) + parts[2]


def _cube_tree(positions: DataFrame) -> DataFrame:
    """Occupied cubes of every feed and level with their parent, a point inside and the number of positions."""
    levels = positions.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))))
    inside = F.min(F.struct(*AXES)).alias("inside")
    return (levels.groupBy("_category", "level", _cube(c("level")).alias("cube"))
            .agg(inside, F.count(F.lit(1)).alias("n"), F.min(_cube(c("level") - 1)).alias("parent"))
            .withColumnRenamed("_category", "to_category"))


def _chord(point: str) -> Column:
    return F.sqrt(sum(F.pow(c(axis) - c(f"{point}.{axis}"), 2) for axis in AXES))


def _least_chord(level: int) -> Column:
    """Distance from a point to the nearest place of a cube, 0 inside."""
    width = 2.0 / SPLIT ** level
    total = F.lit(0.0)
    for axis, shift in zip(AXES, (40, 20, 0)):
        low = F.shiftright("cube", shift).bitwiseAND(F.lit((1 << 20) - 1)) * width - 1
        total = total + F.pow(F.greatest(low - c(axis), c(axis) - low - width, F.lit(0.0)), 2)
    return F.sqrt(total)


def nearest_connections(stops: DataFrame) -> DataFrame:
    """For every station, the nearest station of each other feed and its distance in km.

    A station is a feed and stop_id with all coordinates of its rows; rows
    without an id or a coordinate take no part. Of several stations within 1 mm
    of the least distance the least stop_id is taken. A single feed gives no rows.
    """
    spark = stops.sparkSession
    positions = stored_once(_positions(stops), "positions")
    tree = stored_once(_cube_tree(positions), "cubes")
    # One row per feed and level.
    sizes = tree.groupBy("to_category", "level").agg(F.count(F.lit(1)).alias("cubes"), F.max("n").alias("fullest")).collect()
    feeds = sorted({row["to_category"] for row in sizes})
    first = max((level for level in range(1, LEVELS + 1)
                 if all(row["cubes"] <= FIRST_CUBES for row in sizes if row["level"] == level)), default=1)
    last = min((level for level in range(first, LEVELS + 1)
                if all(row["fullest"] <= FULL_CUBE for row in sizes if row["level"] == level)), default=LEVELS)
    others = F.filter(F.array(*map(F.lit, feeds)).cast("array<string>"), lambda feed: feed != c("_category"))
    search = positions.select("_category", "lat", "lon", *AXES, F.explode(others).alias("to_category"))
    place = ["_category", "lat", "lon", "to_category"]
    for level in range(first, last + 1):
        cubes = tree.where(c("level") == level)
        found = (search.join(cubes, "to_category") if level == first
                 else search.join(cubes, ["to_category", "parent"]))
        bounds = found.select(*place, *AXES, c("cube").alias("parent"), _least_chord(level).alias("least"),
                              F.min(_chord("inside")).over(Window.partitionBy(*place)).alias("seen"))
        search = bounds.where(c("least") <= c("seen") + TIE_CHORD).drop("least", "seen")
        search = stored_once(search, "search")
    targets = positions.select(c("_category").alias("to_category"), _cube(F.lit(last)).alias("parent"),
                               c("lat").alias("to_lat"), c("lon").alias("to_lon"), "first_stop")
    near = search.join(targets, ["to_category", "parent"]).select(
        *place, c("first_stop").alias("to_stop_id"), haversine_km(c("lat"), c("lon"), c("to_lat"), c("to_lon")).alias("km"))
    near = _within_tie(near, place)
    at = stops.where(c("stop_id").isNotNull()).select("_category", "stop_id", "lat", "lon").distinct()
    stop = ["_category", "stop_id", "to_category"]
    return (_within_tie(at.join(near, ["_category", "lat", "lon"]), stop)
            .groupBy(*stop).agg(F.min("to_stop_id").alias("to_stop_id"), F.min("km").alias("distance_km")))


def _within_tie(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows that are at most a tie further away than the nearest of their key."""
    return rows.withColumn("_least", F.min("km").over(Window.partitionBy(*key))).where(
        c("km") <= c("_least") + TIE_KM).drop("_least")
