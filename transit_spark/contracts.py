"""Column contracts of the eight raw GTFS tables.

Each raw table holds the contract columns below, all nullable text exactly as
read from the CSV, plus three lineage columns. Publisher extensions
(``category``, ``status``, ``geometry``, ``isOKU``, ``search`` and the
``route_id``/``direction_id`` of stop times) are part of the contract, so a
member lacking one of them cannot be loaded.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight tables of a feed, in load order.
TABLES = ("agency", "routes", "stops", "trips", "stop_times", "calendar", "frequencies", "shapes")

# Contract columns of each table, in contract order.
COLUMNS = {
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone", "agency_phone", "agency_lang"],
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type",
               "route_color", "route_text_color", "category", "status"],
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon", "category", "route_id", "geometry", "isOKU",
              "status", "search"],
    "trips": ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "shape_id"],
    "stop_times": ["route_id", "direction_id", "trip_id", "arrival_time", "departure_time", "stop_id",
                   "stop_sequence"],
    "calendar": ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
                 "start_date", "end_date"],
    "frequencies": ["trip_id", "start_time", "end_time", "headway_secs"],
    "shapes": ["shape_id", "shape_pt_lon", "shape_pt_lat", "shape_pt_sequence"],
}

# Intended keys (never enforced by publishers).
KEYS = {
    "agency": ["agency_id"],
    "routes": ["route_id"],
    "stops": ["stop_id", "route_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "calendar": ["service_id"],
    "frequencies": ["trip_id", "start_time"],
    "shapes": ["shape_id", "shape_pt_sequence"],
}

LINEAGE = ["_category", "_batch_id", "_loaded_at"]

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def raw_schema(table: str) -> T.StructType:
    """Explicit schema of a raw table; batch ids stay text (``007`` is not a number)."""
    fields = [T.StructField(c, T.StringType(), True) for c in COLUMNS[table]]
    fields += [
        T.StructField("_category", T.StringType(), True),
        T.StructField("_batch_id", T.StringType(), True),
        T.StructField("_loaded_at", T.TimestampType(), True),
    ]
    return T.StructType(fields)


def raw_table_name(table: str) -> str:
    return f"raw_{table}"
