"""Service-day analytics: calendars over date ranges and per-stop departure statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.functions.clock import format_hhmm
from transit_spark.operators.schedule import (active_services, band_is_valid, bands_in_service, expand_stop_bands,
                                              headway_guard, run_index_range, trip_bands, weekday_flag)

c = F.col


def service_days(calendar: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Dates in [from_date, to_date] on which each service runs (repeated calendar rows give one row)."""
    lo, hi = F.lit(from_date), F.lit(to_date)
    start = F.greatest(c("start_date"), lo)
    end = F.least(c("end_date"), hi)
    days = calendar.where(c("start_date").isNotNull() & c("end_date").isNotNull()).select(
        "*", F.explode(F.when(end >= start, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
                       .otherwise(F.array().cast("array<date>"))).alias("service_date"))
    return (days.where(weekday_flag(c("service_date")))
            .select("_category", "service_id", "service_date").distinct())


def daily_trip_counts(runs: DataFrame, calendar: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Headway runs and distinct trips per line and date; runs are counted per trip before meeting the dates."""
    per_trip = runs.groupBy("_category", "route_id", "service_id", "trip_id").agg(F.count(F.lit(1)).alias("_runs"))
    days = service_days(calendar, from_date, to_date)
    return (per_trip.join(days, ["_category", "service_id"])
            .groupBy("_category", "route_id", "service_date")
            .agg(F.sum("_runs").cast("long").alias("n_runs"), F.countDistinct("trip_id").alias("n_trips"))
            .where(c("n_runs") > 0))


def departures_by_hour(departures: DataFrame) -> DataFrame:
    """Departures per stop and service-day hour (24 and later for runs after midnight)."""
    return (departures.where(c("predicted_seconds").isNotNull())
            .groupBy("_category", "stop_id", F.floor(c("predicted_seconds") / 3600).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_departures")))


def first_last_departures(departures: DataFrame) -> DataFrame:
    """First and last departure of each line and direction at each stop."""
    return (departures.where(c("predicted_seconds").isNotNull())
            .groupBy("_category", "stop_id", "route_id", "direction_id")
            .agg(F.min("predicted_seconds").alias("first_seconds"), F.max("predicted_seconds").alias("last_seconds"))
            .select("*", format_hhmm(c("first_seconds")).alias("first_time"),
                    format_hhmm(c("last_seconds")).alias("last_time")))


STOP = ["_category", "stop_id"]
STOP_LINE = [*STOP, "route_id", "direction_id"]


def _gaps(departures: DataFrame, group: list[str]) -> DataFrame:
    # Distinct departure seconds per group (a partial aggregate before the
    # shuffle), then the difference to the previous distinct value.
    distinct = (departures.where(c("predicted_seconds").isNotNull())
                .select(*group, "predicted_seconds").distinct())
    w = Window.partitionBy(*group).orderBy("predicted_seconds")
    return distinct.withColumn("gap", c("predicted_seconds") - F.lag("predicted_seconds").over(w))


def stop_headway_stats(departures: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct departures per stop, line and direction."""
    return (_gaps(departures, STOP_LINE).groupBy(*STOP_LINE)
            .agg(F.count(F.lit(1)).alias("n_departures"), F.min("gap").alias("min_gap"),
                 F.max("gap").alias("max_gap"), F.avg("gap").alias("mean_gap")))


def approx_wait_quantiles(departures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile gap per stop over all lines, by ``percentile_approx`` (rank error 1/accuracy)."""
    gaps = _gaps(departures, STOP).where(c("gap").isNotNull())
    q = F.percentile_approx("gap", [0.5, 0.9], accuracy)
    return (gaps.groupBy(*STOP)
            .agg(F.count(F.lit(1)).alias("n_gaps"), q.alias("_q"))
            .select(*STOP, "n_gaps", c("_q")[0].cast("long").alias("p50_gap"),
                    c("_q")[1].cast("long").alias("p90_gap")))


def busiest_stations(by_hour: DataFrame, k: int = 10) -> DataFrame:
    """The k stops of each feed with the most departures (ties by stop_id)."""
    if k < 0:
        raise ValueError("k must be >= 0")
    totals = by_hour.groupBy("_category", "stop_id").agg(F.sum("n_departures").cast("long").alias("n_departures"))
    w = Window.partitionBy("_category").orderBy(c("n_departures").desc(), c("stop_id").asc_nulls_last())
    return (totals.withColumn("rank", F.row_number().over(w)).where(c("rank") <= F.lit(k))
            .select("_category", "rank", "stop_id", "n_departures"))


def served_stops(bands: DataFrame, calendar: DataFrame, day: dt.date) -> DataFrame:
    """Distinct stops with at least one departure row on ``day``, found without expanding runs.

    A valid band always has at least one run, so a (band, stop visit) pair of
    an active service is enough; a non-positive headway still stops the job.
    """
    active = bands_in_service(bands, calendar, day)
    has_run = (F.when(c("headway_secs") <= 0, headway_guard(c("headway_secs"), c("trip_id")))
               .otherwise(band_is_valid(c("start_seconds"), c("end_seconds"), c("headway_secs"))))
    return active.where(has_run).select("_category", "stop_id").distinct()


def unserved_stations(stations: DataFrame, served: DataFrame) -> DataFrame:
    """Distinct station ids of each feed with no departure on the day."""
    ids = stations.select("_category", "stop_id").distinct()
    return ids.join(served, ["_category", "stop_id"], "left_anti")


def departures_on(bands: DataFrame, calendar: DataFrame, day: dt.date, together: list[str] | None = None) -> DataFrame:
    """Departures in service on ``day`` expanded from the compact schedule.

    Rows with equal values of ``together`` share a task, so that what follows
    groups by them without shuffling departures: only bands are shuffled.
    """
    active = bands_in_service(bands, calendar, day)
    if together:
        tasks = int(bands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        active = active.repartition(tasks, *together)
    return expand_stop_bands(active)


def stop_line_departures(departures: DataFrame) -> DataFrame:
    """Departures per stop, line and service-day hour; a null line is a line of its own."""
    return (departures.where(c("predicted_seconds").isNotNull())
            .groupBy("_category", "stop_id", "route_id", F.floor(c("predicted_seconds") / 3600).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_departures")))


def peak_vehicles(frequencies: DataFrame, trips: DataFrame, durations: DataFrame, calendar: DataFrame,
                  day: dt.date) -> DataFrame:
    """Most runs of every line under way in one second of ``day``, and the first such second.

    A run is under way from its origin until its trip's duration has passed. The
    changes of a line are added up hour by hour, and the hours' own peaks are then
    raised by what was under way before them, so no task sweeps a whole line.
    Runs of trips without a duration are left out; a repeated trip or band
    repeats its runs, a repeated calendar row does not. ``peak_seconds`` is null
    if no run takes any time.
    """
    services = active_services(calendar, day).distinct()
    lasting = durations.where(c("duration_seconds").isNotNull()).select("_category", "trip_id", "duration_seconds")
    bands = trip_bands(frequencies, trips).join(services, ["_category", "service_id"]).join(lasting, ["_category", "trip_id"])
    runs = bands.select("_category", "route_id", "duration_seconds", "start_seconds", "headway_secs", F.explode(
        run_index_range(c("start_seconds"), c("end_seconds"), c("headway_secs"), c("trip_id"))).alias("n"))
    start = c("start_seconds").cast("long") + c("n") * c("headway_secs")
    line = ["_category", "route_id"]
    changes = (runs.select(*line, F.inline(F.array(
        F.struct(start.alias("second"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct((start + c("duration_seconds")).alias("second"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
        .groupBy(*line, "second").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("hour", F.floor(c("second") / 3600)))
    change = c("starts") - c("ends")
    in_hour = Window.partitionBy(*line, "hour").orderBy("second")
    # The largest running sum of an hour and, of equal ones, the first.
    hours = (changes.select(*line, "hour", "second", "starts", change.alias("change"), F.sum(change).over(in_hour).alias("sum"))
             .groupBy(*line, "hour").agg(F.max(F.struct("sum", (-c("second")).alias("before"))).alias("top"),
                                         F.sum("change").alias("change"), F.sum("starts").alias("starts")))
    earlier = Window.partitionBy(*line).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peak = hours.select(*line, "starts", F.struct((c("top.sum") + carried).alias("runs"), "top.before").alias("top"))
    return (peak.groupBy(*line).agg(F.sum("starts").alias("n_runs"), F.max("top").alias("top"))
            .select(*line, "n_runs", c("top.runs").alias("peak_runs"),
                    F.when(c("top.runs") > 0, -c("top.before")).alias("peak_seconds")))
