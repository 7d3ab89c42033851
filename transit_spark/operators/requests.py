"""The board request log: clocks, deduplication, volumes, heavy hitters and a demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.functions.clock import DEFAULT_ZONE, local_parts
from transit_spark.operators.board import KEY, ranked_for_keys
from transit_spark.session import stored_once

c = F.col

WINDOW = "15 minutes"


def service_clock(requests: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Feed-local service date, weekday (Monday 0) and whole seconds after midnight of every request."""
    local_date, weekday, seconds = local_parts(c("requested_at"), zone)
    return requests.select("request_id", "requested_at", local_date.alias("local_date"),
                           weekday.alias("weekday"), seconds.alias("local_seconds"))


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (retries are exact copies of the first arrival)."""
    return requests.dropDuplicates(["request_id"])


def request_volume(requests: DataFrame, window: str = WINDOW) -> DataFrame:
    """Distinct requests per (category, stop_id, window) of ``requested_at``, aligned to UTC quarter hours."""
    return (dedup_requests(requests)
            .groupBy("category", "stop_id", F.window("requested_at", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_requests"))
            .select("category", "stop_id", c("w.start").alias("window_start"), "n_requests"))


def approx_busiest_stops(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stops drawing at least ``min_share`` of their feed's distinct requests, with their counts.

    Counts are exact grouped counts: the partial aggregate runs before the
    shuffle, so each partition sends one row per (feed, stop), and the hot stop
    costs no more than any other. The result is within any approximation
    tolerance by construction.
    """
    distinct = dedup_requests(requests).where(c("category").isNotNull())
    per_stop = distinct.groupBy("category", "stop_id").agg(F.count(F.lit(1)).alias("n_requests_approx"))
    totals = per_stop.groupBy("category").agg(F.sum("n_requests_approx").alias("_total"))
    return (per_stop.join(totals, "category")
            .where(c("n_requests_approx") >= F.lit(min_share) * c("_total"))
            .select("category", "stop_id", c("n_requests_approx").cast("long")))


def hourly_counts(requests: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct requests per (category, stop, local date, local hour)."""
    local_date, _, seconds = local_parts(c("requested_at"), zone)
    return (dedup_requests(requests).where(c("category").isNotNull() & c("stop_id").isNotNull())
            .select("category", "stop_id", local_date.alias("local_date"),
                    F.floor(seconds / 3600).cast("int").alias("hour"))
            .groupBy("category", "stop_id", "local_date", "hour").agg(F.count(F.lit(1)).alias("n")))


def request_demand_forecast(requests: DataFrame, forecast_start: dt.date = dt.date(2024, 6, 24),
                            horizon_days: int = 7, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Hourly request forecast per station for ``horizon_days`` from ``forecast_start``.

    Trained on local dates before ``forecast_start``. For each station, weekday
    and hour the forecast is the median of that cell's counts over the training
    weeks, zeros included (a median minimises absolute error; counts are sparse
    and a single week is noisy). Zeros are counted by the calendar and never
    become rows; a station's cells are one row until the forecast is written out.
    """
    start = F.lit(forecast_start)
    train = hourly_counts(requests, zone).where(c("local_date") < start)
    slot = F.weekday("local_date") * 24 + c("hour")
    cells = (train.groupBy("category", "stop_id", slot.alias("slot"))
             .agg(F.sort_array(F.collect_list("n")).alias("counts"), F.min("local_date").alias("_first")))
    stations = (cells.groupBy("category", "stop_id")
                .agg(F.min("_first").alias("_first"), F.map_from_entries(F.collect_list(F.struct("slot", "counts"))).alias("cells")))
    horizon = (stations.select("*", F.explode(F.sequence(start, F.date_add(start, horizon_days - 1), F.expr("INTERVAL 1 DAY")))
                               .alias("local_date"))
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    # Training dates with the weekday of the forecast date, from the station's first date on.
    wait = F.pmod(F.weekday("local_date") - F.weekday("_first"), F.lit(7))
    weeks = F.floor((F.date_diff(start, c("_first")) - 1 - wait) / 7).cast("int") + 1
    seen = horizon.select("category", "stop_id", "local_date", "hour", weeks.alias("weeks"),
                          F.try_element_at("cells", slot).alias("counts"))
    return seen.select("category", "stop_id", "local_date", "hour", _median_with_zeros(c("counts"), c("weeks")).alias("predicted_requests"))


def _median_with_zeros(counts: Column, size: Column) -> Column:
    """Median of ``size`` values: the sorted ``counts`` and zeros; 0 without any."""
    def value(index: Column) -> Column:
        return F.coalesce(F.get(counts, (index - size + F.size(counts)).cast("int")), F.lit(0))
    return (value(F.floor((size - 1) / 2)) + value(F.ceil((size - 1) / 2))) / F.lit(2.0)


def request_waits(requests: DataFrame, stations: DataFrame, bands: DataFrame, calendar: DataFrame,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Seconds from each board request to the next departure on its service day, per station and hour of day.

    ``bands`` is the compact schedule with known lines. The next departure is a
    board of one row, found where the stop's schedule is, so no departures are
    listed beyond the stops' own tasks. Requests of one stop and second share it.
    ``n_without`` counts the requests after the last departure; they have no part
    in the waits. Requests for unknown stations are left out, retries count once.
    """
    date, _, seconds = local_parts(c("requested_at"), zone)
    stop = ["_category", "stop_id"]
    asked = (dedup_requests(requests)
             .select(c("category").alias("_category"), "stop_id", date.alias("service_date"), seconds.alias("now_seconds"))
             .join(stations.select(*stop).distinct(), stop, "left_semi")
             .groupBy(*stop, "service_date", "now_seconds").agg(F.count(F.lit(1)).alias("n")))
    asked = stored_once(asked, "asked").withColumn("k", F.lit(1))
    first = ranked_for_keys(asked.select(*KEY), bands, calendar).select(*KEY, "predicted_seconds")
    waits = asked.join(first, KEY, "left").withColumn("wait", c("predicted_seconds") - c("now_seconds"))
    served = F.when(c("wait").isNotNull(), c("n"))
    return (waits.groupBy(c("_category").alias("category"), "stop_id", F.floor(c("now_seconds") / 3600).cast("int").alias("hour"))
            .agg(F.sum("n").alias("n_requests"), F.sum(F.when(c("wait").isNull(), c("n")).otherwise(0)).alias("n_without"),
                 (F.sum(c("n") * c("wait")) / F.sum(served)).alias("mean_wait"), F.max("wait").alias("max_wait")))
