"""Typing and renaming the latest raw snapshot of each table.

Every function keeps one row per snapshot row (repeats included), passes text
through unchanged, and types with the strict casts of
:mod:`transit_spark.functions.casts`, so a value of the wrong shape stops the
job instead of turning into a null. ``_category`` is always the feed; the
``category`` column of routes and stops is the transport mode and becomes
``mode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.contracts import WEEKDAYS
from transit_spark.functions.casts import strict_boolean, strict_date, strict_double, strict_int
from transit_spark.functions.clock import clock_parts, clock_to_seconds

c = F.col


def conform_agency(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("_category", "agency_id", "agency_name", "agency_url", "agency_timezone",
                           "agency_phone", "agency_lang")


def conform_routes(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "_category", "route_id", "agency_id",
        c("route_short_name").alias("short_name"),
        c("route_long_name").alias("long_name"),
        c("route_desc").alias("description"),
        strict_int(c("route_type"), "routes.route_type").alias("route_type"),
        c("route_color").alias("color"),
        c("route_text_color").alias("text_color"),
        c("category").alias("mode"),
        "status")


def conform_stops(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "_category", "stop_id",
        c("stop_name").alias("name"),
        strict_double(c("stop_lat"), "stops.stop_lat").alias("lat"),
        strict_double(c("stop_lon"), "stops.stop_lon").alias("lon"),
        c("category").alias("mode"),
        c("route_id").alias("primary_route_id"),
        strict_boolean(c("isOKU"), "stops.isOKU").alias("wheelchair_accessible"),
        "status")


def conform_calendar(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "_category", "service_id",
        *[strict_boolean(c(d), f"calendar.{d}").alias(d) for d in WEEKDAYS],
        strict_date(c("start_date"), "calendar.start_date").alias("start_date"),
        strict_date(c("end_date"), "calendar.end_date").alias("end_date"))


def conform_trips(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "_category", "trip_id", "route_id", "service_id",
        c("trip_headsign").alias("headsign"),
        strict_int(c("direction_id"), "trips.direction_id").alias("direction_id"),
        "shape_id")


def conform_stop_times(snapshot: DataFrame) -> DataFrame:
    # Clock values are split in a projection of their own, so each is split once.
    split = snapshot.select("*", clock_parts(c("arrival_time")).alias("_arrival_parts"),
                            clock_parts(c("departure_time")).alias("_departure_parts"))
    return split.select(
        "_category", "trip_id", "route_id",
        strict_int(c("direction_id"), "stop_times.direction_id").alias("direction_id"),
        "stop_id",
        strict_int(c("stop_sequence"), "stop_times.stop_sequence").alias("stop_sequence"),
        "arrival_time", "departure_time",
        clock_to_seconds(c("arrival_time"), "stop_times.arrival_time", c("_arrival_parts")).alias("arrival_seconds"),
        clock_to_seconds(c("departure_time"), "stop_times.departure_time", c("_departure_parts"))
        .alias("departure_seconds"))


def conform_frequencies(snapshot: DataFrame) -> DataFrame:
    split = snapshot.select("*", clock_parts(c("start_time")).alias("_start_parts"),
                            clock_parts(c("end_time")).alias("_end_parts"))
    return split.select(
        "_category", "trip_id", "start_time", "end_time",
        strict_int(c("headway_secs"), "frequencies.headway_secs").alias("headway_secs"),
        clock_to_seconds(c("start_time"), "frequencies.start_time", c("_start_parts")).alias("start_seconds"),
        clock_to_seconds(c("end_time"), "frequencies.end_time", c("_end_parts")).alias("end_seconds"))


def conform_shapes(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "_category", "shape_id",
        strict_int(c("shape_pt_sequence"), "shapes.shape_pt_sequence").alias("pt_sequence"),
        strict_double(c("shape_pt_lat"), "shapes.shape_pt_lat").alias("lat"),
        strict_double(c("shape_pt_lon"), "shapes.shape_pt_lon").alias("lon"))


CONFORMERS = {
    "agency": conform_agency,
    "routes": conform_routes,
    "stops": conform_stops,
    "calendar": conform_calendar,
    "trips": conform_trips,
    "stop_times": conform_stop_times,
    "frequencies": conform_frequencies,
    "shapes": conform_shapes,
}

# Name of the typed table built from each raw table.
TYPED_NAMES = {
    "agency": "dim_agency",
    "routes": "dim_routes",
    "stops": "dim_stops",
    "calendar": "dim_calendar",
    "trips": "dim_trips",
    "stop_times": "fact_stop_times",
    "frequencies": "fact_frequencies",
    "shapes": "dim_shapes",
}
