"""Expanding headway-based service into stop-level departures.

A template trip is a stop pattern (its stop times) and a set of headway bands
``(start, end, headway)``; band ``n = 0 .. floor((end - start) / headway)``
gives a run starting at ``start + n * headway`` (a run may start exactly at the
band end). A run reaches each stop ``offset`` seconds after its origin, where
the origin is the trip's smallest arrival time. Departures therefore follow
arrival times, and the terminus is listed too.

Plans join the small band table to the stop pattern on ``(_category,
trip_id)`` and generate runs *after* the join, so the shuffle carries stop
times and bands, never the expanded runs, and the expansion is pipelined into
whatever consumes it (often a partial aggregate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.contracts import WEEKDAYS

c = F.col
TRIP_KEY = ["_category", "trip_id"]


def headway_guard(headway: Column, trip_id: Column) -> Column:
    """Stops the job on a non-positive headway, naming the trip."""
    return F.raise_error(F.concat(F.lit("non-positive headway_secs in trip '"),
                                  F.coalesce(trip_id, F.lit("<null>")), F.lit("': "),
                                  headway.cast("string")))


def band_is_valid(start: Column, end: Column, headway: Column) -> Column:
    return start.isNotNull() & end.isNotNull() & headway.isNotNull() & (end >= start)


def run_count(start: Column, end: Column, headway: Column) -> Column:
    """Runs in a valid band: floor((end - start) / headway) + 1."""
    return F.floor((end - start) / headway).cast("long") + F.lit(1)


def run_index_range(start: Column, end: Column, headway: Column, trip_id: Column,
                    low: Column | None = None, high: Column | None = None) -> Column:
    """Array of run indexes n of a band, optionally clipped to [low, high]; empty for a void band."""
    n_max = F.floor((end - start) / headway).cast("long")
    lo = F.lit(0).cast("long") if low is None else F.greatest(F.lit(0).cast("long"), low.cast("long"))
    hi = n_max if high is None else F.least(n_max, high.cast("long"))
    empty = F.array().cast("array<bigint>")
    return (F.when(headway <= 0, headway_guard(headway, trip_id))
            .when(band_is_valid(start, end, headway) & (hi >= lo), F.sequence(lo, hi))
            .otherwise(empty))


def trip_origin(stop_times: DataFrame) -> DataFrame:
    """Least non-null arrival of every trip (null when all arrivals are null)."""
    return (stop_times.where(c("trip_id").isNotNull())
            .groupBy(*TRIP_KEY)
            .agg(F.min("arrival_seconds").alias("origin_seconds")))


def stop_offsets(stop_times: DataFrame) -> DataFrame:
    """Each stop visit's seconds after its trip's origin (the pattern a run repeats)."""
    visits = stop_times.where(c("_category").isNotNull() & c("trip_id").isNotNull())
    origin = F.min("arrival_seconds").over(Window.partitionBy(*TRIP_KEY))
    return visits.select("_category", "trip_id", "stop_id", "stop_sequence", "route_id", "direction_id",
                         (c("arrival_seconds") - origin).alias("offset_seconds"))


def expand_headways(frequencies: DataFrame) -> DataFrame:
    """One row per run of every band; a void band gives none, a non-positive headway stops the job."""
    return frequencies.select(
        "_category", "trip_id",
        F.explode(run_index_range(c("start_seconds"), c("end_seconds"), c("headway_secs"), c("trip_id")))
        .alias("n"), "start_seconds", "headway_secs"
    ).select("_category", "trip_id",
             (c("start_seconds").cast("long") + c("n") * c("headway_secs")).alias("run_origin_seconds"))


TRIP_FIELDS = ["route_id", "service_id", "direction_id", "headsign"]


def trip_bands(frequencies: DataFrame, trips: DataFrame) -> DataFrame:
    """Bands of every trip with the trip's line, service, direction and headsign (one row per band and trip row).

    A non-positive headway stops the job even if its trip is unknown.
    """
    headway = c("headway_secs")
    checked = F.when(headway <= 0, headway_guard(headway, c("trip_id"))).otherwise(headway)
    return (frequencies.select("_category", "trip_id", "start_seconds", "end_seconds", checked.alias("headway_secs"))
            .join(trips.select("_category", "trip_id", *TRIP_FIELDS), TRIP_KEY))


def trip_runs(frequencies: DataFrame, trips: DataFrame) -> DataFrame:
    """Runs with their trip's fields; runs of unknown trips drop out, a repeated trip doubles them."""
    bands = trip_bands(frequencies, trips)
    return bands.select(
        "_category", "trip_id", *TRIP_FIELDS,
        F.explode(run_index_range(c("start_seconds"), c("end_seconds"), c("headway_secs"), c("trip_id")))
        .alias("n"), "start_seconds", "headway_secs"
    ).select("_category", "trip_id", *TRIP_FIELDS,
             (c("start_seconds").cast("long") + c("n") * c("headway_secs")).alias("run_origin_seconds"))


def stop_bands(frequencies: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every (band, stop visit) pair of a trip, before any run is generated.

    This is the compact form of the schedule: a stop's departures in a band are
    ``start + offset + n * headway``. Board and coverage queries work on it
    directly, and :func:`scheduled_departures` expands it.
    """
    offsets = stop_offsets(stop_times).select("_category", "trip_id", "stop_id", "stop_sequence",
                                              "offset_seconds")
    return trip_bands(frequencies, trips).join(offsets, TRIP_KEY)


DEPARTURE_COLUMNS = ["_category", "trip_id", "route_id", "service_id", "direction_id", "headsign",
                     "stop_id", "stop_sequence", "predicted_seconds"]


def expand_stop_bands(bands: DataFrame, extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    runs = bands.select(
        *bands.columns,
        F.explode(run_index_range(c("start_seconds"), c("end_seconds"), c("headway_secs"), c("trip_id")))
        .alias("n"))
    return runs.select(
        "_category", "trip_id", "route_id", "service_id", "direction_id", "headsign", "stop_id",
        "stop_sequence",
        (c("start_seconds").cast("long") + c("n") * c("headway_secs") + c("offset_seconds"))
        .alias("predicted_seconds"), *extra)


def scheduled_departures(frequencies: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every run of every trip at every stop; ``predicted_seconds`` is null when the offset is."""
    return expand_stop_bands(stop_bands(frequencies, trips, stop_times))


def weekday_flag(calendar_day: Column) -> Column:
    """The calendar flag of a date's weekday (Monday first)."""
    return F.element_at(F.array(*[c(d) for d in WEEKDAYS]), F.weekday(calendar_day) + 1)


def active_services(calendar: DataFrame, day: dt.date) -> DataFrame:
    """Calendar rows running on ``day``: weekday flag set and start <= day <= end (a repeat gives two rows)."""
    d = F.lit(day)
    flag = c(WEEKDAYS[day.weekday()])
    return (calendar.where(flag & (c("start_date") <= d) & (c("end_date") >= d))
            .select("_category", "service_id"))


def departures_in_service(departures: DataFrame, calendar: DataFrame, day: dt.date) -> DataFrame:
    """Departures of services running on ``day``; a service listed twice doubles its departures."""
    return departures.join(active_services(calendar, day), ["_category", "service_id"]) \
        .select(*DEPARTURE_COLUMNS)


def bands_in_service(bands: DataFrame, calendar: DataFrame, day: dt.date) -> DataFrame:
    return bands.join(active_services(calendar, day), ["_category", "service_id"])


def departures_with_line(departures: DataFrame, routes: DataFrame) -> DataFrame:
    """Departures with their line's names and colour, joined on the trip's route_id."""
    lines = routes.select("_category", "route_id", "short_name", "long_name", "color")
    return departures.join(lines, ["_category", "route_id"]).select(
        *DEPARTURE_COLUMNS, "short_name", "long_name", "color")


def upcoming_at_stop(departures: DataFrame, category: str, stop_id: str, now_seconds: int) -> DataFrame:
    """Departures at one stop from ``now_seconds`` onward (inclusive), with no service-day filter."""
    return departures.where((c("_category") == category) & (c("stop_id") == stop_id)
                            & (c("predicted_seconds") >= F.lit(now_seconds)))
