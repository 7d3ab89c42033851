"""Placing the stops of trips on their published shapes, in travel order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from transit_spark.operators.geometry import EARTH_RADIUS_KM
from transit_spark.session import stored_once

c = F.col

# Allowed excess over the least possible sum of offsets: per stop, and as a share of the offset.
SLACK_KM = 0.001
SLACK_SHARE = 0.01
# Least offsets are found this closely, and a leg may be longer than its ends tell by this factor.
NEAR_KM = 0.0002
UNEVEN = 1.25
PLACED = StructType().add("shape_km", ArrayType(DoubleType())).add("offset_m", ArrayType(DoubleType()))


def stops_along_shapes(trips: DataFrame, stop_times: DataFrame, stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """Place on its shape, and offset from it, of every stop of every trip.

    ``shape_km`` is the path's length up to the place and never falls along a
    trip, so loops and repeated stops stay in order. The places nearly minimise
    the trip's summed offsets. Trips with equal stops and shape are placed once.

    Rows lacking a trip, shape, sequence or stop take no part. A stop without
    coordinates gets nulls and binds no other. All stops of a trip get nulls if
    the shape is absent or unclear (a point without coordinates or sequence, or
    two points at one sequence) or if two stops share a sequence.
    """
    visits = (stop_times.where(c("trip_id").isNotNull() & c("stop_sequence").isNotNull() & c("stop_id").isNotNull())
              .groupBy("_category", "trip_id").agg(F.array_sort(F.collect_set(F.struct("stop_sequence", "stop_id"))).alias("stops")))
    shaped = trips.where(c("trip_id").isNotNull() & c("shape_id").isNotNull()).select("_category", "trip_id", "shape_id").distinct()
    known = stored_once(shaped.join(visits, ["_category", "trip_id"])
                        .withColumn("pattern", F.sha2(F.to_json("stops"), 256)), "stop-patterns")

    patterns = known.groupBy("_category", "pattern").agg(F.first("stops").alias("stops"))
    places = (stops.where(c("lat").isNotNull() & c("lon").isNotNull()).groupBy("_category", "stop_id")
              .agg(F.min(F.struct("lat", "lon")).alias("at")))
    located = (patterns.select("_category", "pattern", F.inline("stops")).join(places, ["_category", "stop_id"], "left")
               .groupBy("_category", "pattern")
               .agg(F.array_sort(F.collect_list(F.struct("stop_sequence", "stop_id", "at"))).alias("stops")))
    paths = (shapes.where(c("shape_id").isNotNull()).groupBy("_category", "shape_id")
             .agg(F.array_sort(F.collect_set(F.struct("pt_sequence", "lat", "lon"))).alias("points")))
    # Placing is long work on few bytes, so the rows are spread by count and not by size. They are dealt in turn,
    # as rows that a join already dealt out by the same columns would stay in its few partitions.
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (known.select("_category", "shape_id", "pattern").distinct()
              .join(located, ["_category", "pattern"]).join(paths, ["_category", "shape_id"], "left")
              .repartition(tasks)
              .withColumn("placed", _place_all("stops.stop_sequence", "stops.at.lat", "stops.at.lon",
                                               "points.pt_sequence", "points.lat", "points.lon"))
              .select("_category", "shape_id", "pattern", "placed", F.posexplode("stops").alias("i", "stop"))
              .select("_category", "shape_id", "pattern", "stop.stop_sequence", "stop.stop_id",
                      F.get("placed.shape_km", c("i")).alias("shape_km"), F.get("placed.offset_m", c("i")).alias("offset_m")))
    return known.drop("stops").join(placed, ["_category", "shape_id", "pattern"]).select(
        "_category", "trip_id", "shape_id", "stop_sequence", "stop_id", "shape_km", "offset_m")


@F.pandas_udf(PLACED)
def _place_all(order: pd.Series, lat: pd.Series, lon: pd.Series, path_order: pd.Series, path_lat: pd.Series,
               path_lon: pd.Series) -> pd.DataFrame:
    found = [_place_trip(*row) for row in zip(order, lat, lon, path_order, path_lat, path_lon)]
    return pd.DataFrame({"shape_km": [km for km, _ in found], "offset_m": [m for _, m in found]}, dtype=object)


def _place_trip(order, lat, lon, path_order, path_lat, path_lon) -> tuple[list | None, list | None]:
    if path_order is None or len(set(order)) < len(order):
        return None, None
    path = np.array([path_order, path_lat, path_lon], dtype=float)
    if not np.isfinite(path).all() or len(set(path[0])) < path.shape[1]:
        return None, None
    at = np.array([lat, lon], dtype=float)
    known = np.isfinite(at).all(axis=0)
    km, offset_km = place_in_order(path[1], path[2], *at[:, known])
    shape_km, offset_m = np.full(len(known), None), np.full(len(known), None)
    shape_km[known], offset_m[known] = km, offset_km * 1000
    return shape_km.tolist(), offset_m.tolist()


def place_in_order(path_lat: np.ndarray, path_lon: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Path length (km) and offset (km) of each stop, with places that never go back.

    The path is cut finely near stops and coarsely far from them, so that the
    cut nearest to an ideal place costs at most the allowed slack. The best cuts
    then follow from the least sum of offsets up to each cut, stop by stop. Legs
    on which no stop can lie in a placement as good as the best one so far are
    not cut further, so most of the work is near the places themselves.
    """
    path_lon = np.unwrap(path_lon, period=360)
    along = np.concatenate([[0.0], np.cumsum(_distance_km(path_lat[:-1], path_lon[:-1], path_lat[1:], path_lon[1:]))])
    if not len(lat):
        return np.empty(0), np.empty(0)

    stops = np.array(_on_unit_sphere(lat, lon))

    def on_path(cuts: np.ndarray) -> np.ndarray:
        return np.array(_on_unit_sphere(np.interp(cuts, along, path_lat), np.interp(cuts, along, path_lon)))

    def offsets(cuts: np.ndarray) -> np.ndarray:
        (x, y, z), (a, b, c) = on_path(cuts), stops[:, :, None]
        return _arc_km(np.sqrt((x - a) ** 2 + (y - b) ** 2 + (z - c) ** 2))

    cuts = np.unique(along)
    away = offsets(cuts)
    low, high = cuts[:-1], cuts[1:]
    least = _least_offsets(low, high, away.min(axis=1), lambda at, stop: _arc_km(np.sqrt(((on_path(at) - stops[:, stop]) ** 2).sum(axis=0))))
    while len(low):
        middle, half = (low + high) / 2, (high - low) / 2
        here = offsets(middle)
        # An offset can exceed its least value by no more than the best placement so far does in all.
        most = least + _least_sum(away) - least.sum() + 1e-9
        possible = (here - UNEVEN * half <= most[:, None]).any(axis=0)
        # 0.8 leaves room for the uneven scale of long legs that are straight in degrees.
        wide = possible & (half * (1 + SLACK_SHARE) > 0.8 * (SLACK_KM + SLACK_SHARE * here.min(axis=0)))
        cuts, away = np.concatenate([cuts, middle[wide]]), np.concatenate([away, here[:, wide]], axis=1)
        order = np.argsort(cuts)
        cuts, away = cuts[order], away[:, order]
        low, high = np.concatenate([low[wide], middle[wide]]), np.concatenate([middle[wide], high[wide]])

    best, chosen = np.zeros(len(cuts)), []
    numbers = np.arange(len(cuts), dtype=np.int32)
    for stop in range(len(lat)):
        total = best + away[stop]
        best = np.minimum.accumulate(total)
        chosen.append(np.maximum.accumulate(np.where(total == best, numbers, 0)))
    at = len(cuts) - 1
    places = np.empty(len(lat), dtype=int)
    for stop in reversed(range(len(lat))):
        at = places[stop] = chosen[stop][at]
    km = cuts[places]
    return km, _distance_km(np.interp(km, along, path_lat), np.interp(km, along, path_lon), lat, lon)


def _on_unit_sphere(lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)


def _arc_km(chord: np.ndarray) -> np.ndarray:
    """Great-circle distance of points on the unit sphere from the straight line between them."""
    half = chord / 2
    if half.max(initial=0) < 0.01:
        # The series is exact to the last digits here and much faster.
        square = half * half
        return 2 * EARTH_RADIUS_KM * half * (1 + square * (1 / 6 + square * (3 / 40)))
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half, 1.0))


def _least_offsets(low: np.ndarray, high: np.ndarray, nearest: np.ndarray, offset) -> np.ndarray:
    """A distance that each stop keeps from all legs, at most ``NEAR_KM`` below its least offset.

    ``nearest`` is the least offset known so far, ``offset`` gives those of places and stops paired up.
    """
    stop = np.repeat(np.arange(len(nearest)), len(low))
    low, high, nearest = np.tile(low, len(nearest)), np.tile(high, len(nearest)), nearest.copy()
    while len(stop):
        middle = (low + high) / 2
        here = offset(middle, stop)
        np.minimum.at(nearest, stop, here)
        nearer = here - UNEVEN * (high - low) / 2 < nearest[stop] - NEAR_KM
        low, high = np.concatenate([low[nearer], middle[nearer]]), np.concatenate([middle[nearer], high[nearer]])
        stop = np.tile(stop[nearer], 2)
    return np.maximum(0, nearest - NEAR_KM)


def _least_sum(away: np.ndarray) -> float:
    """Least sum of offsets over places that never go back; ``away`` has a row for each stop and a column for each cut."""
    best = np.zeros(away.shape[1])
    for offset in away:
        best = np.minimum.accumulate(best + offset)
    return best[-1]


def _distance_km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = (np.radians(v) for v in (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))
