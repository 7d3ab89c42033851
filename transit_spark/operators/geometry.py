"""Shape geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col

# Mean Earth radius in km (IUGG), the sphere the haversine lengths use.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1, lon1, lat2, lon2):
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def shape_lengths(shapes: DataFrame) -> DataFrame:
    """Points and haversine length of every shape, walking its points in sequence order.

    Exact repeats of a point count once in the path. The length is null when a
    point lacks a coordinate or sequence, or two points share a sequence with
    different coordinates.
    """
    key = ["_category", "shape_id"]
    points = shapes.groupBy(*key, "pt_sequence", "lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*key).orderBy("pt_sequence")
    unclear = (c("pt_sequence").isNull() | c("lat").isNull() | c("lon").isNull()
               | F.coalesce(F.lag("pt_sequence").over(w) == c("pt_sequence"), F.lit(False)))
    legs = points.select(*key, "_n", unclear.alias("_unclear"),
                         haversine_km(F.lag("lat").over(w), F.lag("lon").over(w), c("lat"), c("lon")).alias("_km"))
    return legs.groupBy(*key).agg(
        F.sum("_n").alias("n_points"),
        F.when(~F.max("_unclear"), F.coalesce(F.sum("_km"), F.lit(0.0))).alias("length_km"))


def trip_durations(stop_times: DataFrame) -> DataFrame:
    """End-to-end running time and stop-row count of every template trip."""
    return (stop_times.where(c("trip_id").isNotNull())
            .groupBy("_category", "trip_id")
            .agg(F.count(F.lit(1)).alias("n_stop_rows"), F.min("arrival_seconds").alias("first_arrival"),
                 F.max("arrival_seconds").alias("last_arrival"))
            .select("*", (c("last_arrival") - c("first_arrival")).alias("duration_seconds")))
