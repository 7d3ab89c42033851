"""Departure boards: the next k departures at a station, for one request or a whole table.

A request names a feed, a stop, an instant and a board length. The instant
becomes a feed-local service date, weekday and second of the day (default zone
``+08:00``); only that service day is searched, so runs of yesterday's service
past midnight never appear.

A single board takes the first ``k`` departures of its stop's day. For many
requests the compact ``(band, stop visit)`` schedule is dealt out by stop
together with the requests, and each task generates the departures of its own
stops: no departure and no candidate is ever shuffled, only finished boards.
Requests that share a board key (feed, stop, service date, second, k) are
answered once and joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_spark.functions.clock import (DEFAULT_ZONE, format_hhmm, format_hhmmss, local_parts,
                                           minutes_away)
from transit_spark.operators.network import station_names
from transit_spark.operators.next_runs import boards_of_part
from transit_spark.operators.schedule import (band_is_valid, headway_guard, run_count, run_index_range, stop_bands,
                                              weekday_flag)

c = F.col

DEFAULT_LIMIT = 8
KEY = ["_category", "stop_id", "service_date", "now_seconds", "k"]
RANK_ORDER = ["predicted_seconds", "route_id", "trip_id", "stop_sequence", "service_id", "direction_id",
              "headsign", "short_name", "long_name", "color"]

BOARD_ENTRY = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("line_short_name", T.StringType()),
    T.StructField("line_long_name", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("headsign", T.StringType()),
    T.StructField("scheduled_time", T.StringType()),
    T.StructField("minutes_away", T.LongType()),
])


class UnknownStationError(LookupError):
    """The requested stop id names no station of the feed."""


def check_limit(limit: int) -> int:
    if limit is None:
        return DEFAULT_LIMIT
    if limit < 0:
        raise ValueError(f"board limit must be >= 0, got {limit}")
    return int(limit)


def line_stop_bands(frequencies: DataFrame, trips: DataFrame, stop_times: DataFrame,
                    routes: DataFrame) -> DataFrame:
    """(band, stop visit) pairs with the line's names and colour; unknown lines drop out."""
    lines = routes.select("_category", "route_id", "short_name", "long_name", "color")
    return stop_bands(frequencies, trips, stop_times).join(lines, ["_category", "route_id"]) \
        .where(c("offset_seconds").isNotNull())


def line_stop_bands_at(frequencies: DataFrame, trips: DataFrame, stop_times: DataFrame, routes: DataFrame,
                       category: str, stop_id: str) -> DataFrame:
    """The compact schedule of one stop: only trips visiting it are read past their visits there.

    Literal feed and stop filters reach the Parquet scans; trip origins are
    computed over the visits of the trips that pass the stop, not the whole feed.
    """
    in_feed = c("_category") == category
    st = stop_times.where(in_feed)
    visiting = st.where(c("stop_id") == stop_id).select("_category", "trip_id").distinct()
    patterns = st.join(visiting, ["_category", "trip_id"], "left_semi")
    bands = line_stop_bands(frequencies.where(in_feed), trips.where(in_feed), patterns, routes.where(in_feed))
    return bands.where(c("stop_id") == stop_id)


HOT_KEYS_PER_STOP = 20_000
NETWORK_PARTS = 4096

OUTPUT_FIELDS = ["trip_id", "route_id", "service_id", "direction_id", "headsign", "stop_sequence",
                 "predicted_seconds", "short_name", "long_name", "color"]
BAND_FIELDS = [x for x in OUTPUT_FIELDS if x != "predicted_seconds"]


def _in_service(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Services running on each feed and date; a service listed twice runs twice."""
    day = c("service_date")
    return (days.join(calendar, "_category")
            .where(weekday_flag(day) & (c("start_date") <= day) & (c("end_date") >= day))
            .select("_category", "service_date", "service_id"))


def _departures(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Every departure of (band, stop visit) rows, with the columns ``keep`` in front."""
    index = run_index_range(c("start_seconds"), c("end_seconds"), c("headway_secs"), c("trip_id"))
    seconds = c("start_seconds").cast("long") + c("n") * c("headway_secs") + c("offset_seconds")
    return rows.withColumn("n", F.explode(index)).withColumn("predicted_seconds", seconds).select(*keep, *OUTPUT_FIELDS)


def ranked_for_one(key: DataFrame, bands: DataFrame, calendar: DataFrame, limit: int) -> DataFrame:
    """Ranked next departures for a table of one board key whose ``k`` is ``limit``."""
    active = _in_service(key.select("_category", "service_date"), calendar)
    rows = key.join(active, ["_category", "service_date"]).join(bands, ["_category", "stop_id", "service_id"])
    order = [c(x).asc_nulls_last() for x in RANK_ORDER]
    board = _departures(rows, KEY).where(c("predicted_seconds") >= c("now_seconds")).orderBy(*order).limit(limit)
    return _finish(board.withColumn("rank", F.row_number().over(Window.partitionBy(*KEY).orderBy(*order))))


def ranked_for_keys(keys: DataFrame, bands: DataFrame, calendar: DataFrame,
                    hot_threshold: int = HOT_KEYS_PER_STOP) -> DataFrame:
    """Ranked next departures for each distinct board key.

    ``keys`` has the columns of :data:`KEY`. Keys and the compact schedule meet
    once, in parts of the network that hold whole stops; each part returns only
    its boards. A stop asked for by more than ``hot_threshold`` keys is spread
    over the hours of the day: a key goes to its own hour, a band to every hour
    that it still serves. A service listed twice in the calendar doubles its
    departures, as in the plain departures-in-service join.
    """
    stop = ["_category", "stop_id"]
    wanted = keys.where(c("k") > 0)
    services = (_in_service(wanted.select("_category", "service_date").distinct(), calendar)
                .groupBy("_category", "service_date").agg(F.collect_list("service_id").alias("services")))
    hot = (wanted.groupBy(*stop).agg(F.count(F.lit(1)).alias("_n")).where(c("_n") > F.lit(hot_threshold))
           .select(*stop, F.lit(True).alias("_hot")))
    hour = F.when(c("_hot"), F.floor(c("now_seconds") / 3600)).otherwise(0).cast("int")
    asked = (wanted.join(F.broadcast(services), ["_category", "service_date"]).join(F.broadcast(hot), stop, "left")
             .select(*KEY, "services", hour.alias("_hour")))
    s, e, h = c("start_seconds").cast("long"), c("end_seconds"), c("headway_secs")
    checked = F.when(h <= 0, headway_guard(h, c("trip_id"))).otherwise(h)
    last = s + (run_count(s, e, h) - 1) * h + c("offset_seconds")
    served = F.when(c("_hot"), F.least(F.floor(last / 3600), F.lit(23))).otherwise(0).cast("int")
    runs = (bands.withColumn("headway_secs", checked).where(band_is_valid(s, e, h) & (last >= 0))
            .join(F.broadcast(hot), stop, "left")
            .select(*stop, *BAND_FIELDS, (s + c("offset_seconds")).alias("first"), h.cast("long").alias("headway"),
                    run_count(s, e, h).alias("runs"), F.explode(F.sequence(F.lit(0), served)).alias("_hour")))
    part = F.pmod(F.hash(*stop, "_hour"), F.lit(NETWORK_PARTS)).alias("_part")
    ranked = (asked.select("*", part).groupBy("_part").cogroup(runs.select("*", part).groupBy("_part"))
              .applyInArrow(boards_of_part, _ranked_schema(asked, runs)))
    return _finish(ranked)


def _ranked_schema(asked: DataFrame, runs: DataFrame) -> T.StructType:
    return T.StructType([*[T.StructField(x, asked.schema[x].dataType) for x in KEY],
                         *[T.StructField(x, runs.schema[x].dataType) for x in BAND_FIELDS],
                         T.StructField("predicted_seconds", T.LongType()), T.StructField("rank", T.LongType())])


def _finish(rows: DataFrame) -> DataFrame:
    return rows.select(*KEY, c("rank").cast("int").alias("rank"), *OUTPUT_FIELDS,
                       minutes_away(c("predicted_seconds"), c("now_seconds")).alias("minutes_away"))


def request_keys(requests: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Adds the board key to requests with ``category``, ``stop_id``, ``requested_at``, ``max_rows``."""
    local_date, _, seconds = local_parts(c("requested_at"), zone)
    return requests.select(
        "*",
        c("category").alias("_category"),
        local_date.alias("service_date"),
        seconds.alias("now_seconds"),
        F.coalesce(c("max_rows"), F.lit(DEFAULT_LIMIT)).alias("k"))


def single_request(spark: SparkSession, category: str, stop_id: str, as_of: dt.datetime,
                   limit: int = DEFAULT_LIMIT) -> DataFrame:
    """A one-row request table for the single-station entry points (``as_of`` must be timezone-aware)."""
    if as_of.tzinfo is None:
        raise ValueError("as_of must carry a time zone")
    micros = int(as_of.timestamp() * 1_000_000)
    one = spark.range(1).select(
        F.lit(0).cast("long").alias("request_id"),
        F.lit(category).cast("string").alias("category"),
        F.lit(stop_id).cast("string").alias("stop_id"),
        F.timestamp_micros(F.lit(micros)).alias("requested_at"),
        F.lit(check_limit(limit)).cast("int").alias("max_rows"))
    return one


def next_departures(spark: SparkSession, bands: DataFrame, calendar: DataFrame, category: str,
                    stop_id: str, as_of: dt.datetime, limit: int = DEFAULT_LIMIT,
                    zone: str = DEFAULT_ZONE) -> DataFrame:
    """The next ``limit`` departures at one stop and instant, over all lines and directions."""
    key = request_keys(single_request(spark, category, stop_id, as_of, limit), zone).select(*KEY)
    return ranked_for_one(key, bands, calendar, check_limit(limit)).select(
        "rank", "trip_id", "route_id", "service_id", "direction_id", "headsign", "stop_sequence",
        "predicted_seconds", "short_name", "long_name", "color", "minutes_away")


def classify_requests(requests: DataFrame, stations: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct requests with their board key, station name and status (ok, bad_limit, unknown_station)."""
    distinct = requests.dropDuplicates(["request_id"])
    keyed = request_keys(distinct, zone)
    names = station_names(stations).withColumnRenamed("name", "_station_name") \
        .withColumn("_known", F.lit(True))
    joined = keyed.join(names, ["_category", "stop_id"], "left")
    status = (F.when(c("max_rows") < 0, F.lit("bad_limit"))
              .when(c("_known").isNull(), F.lit("unknown_station"))
              .otherwise(F.lit("ok")))
    return joined.withColumn("status", status)


def next_departures_bulk(requests: DataFrame, bands: DataFrame, calendar: DataFrame,
                         stations: DataFrame, zone: str = DEFAULT_ZONE,
                         hot_threshold: int = HOT_KEYS_PER_STOP) -> DataFrame:
    """Ranked next departures for every servable distinct request, tagged with its request_id."""
    ok = classify_requests(requests, stations, zone).where(c("status") == "ok")
    keys = ok.select(*KEY).distinct()
    ranked = ranked_for_keys(keys, bands, calendar, hot_threshold)
    return ok.select("request_id", *KEY).join(ranked, KEY).select(
        "request_id", "rank", "trip_id", "route_id", "direction_id", "headsign", "stop_sequence",
        "predicted_seconds", "minutes_away")


def _board_entries(ranked: DataFrame) -> DataFrame:
    entry = F.struct(
        c("rank").cast("int").alias("rank"), c("route_id"), c("short_name").alias("line_short_name"),
        c("long_name").alias("line_long_name"), c("color"), c("headsign"),
        format_hhmm(c("predicted_seconds")).alias("scheduled_time"),
        c("minutes_away").cast("long").alias("minutes_away"))
    return ranked.groupBy(*KEY).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))


def bulk_boards(requests: DataFrame, bands: DataFrame, calendar: DataFrame, stations: DataFrame,
                zone: str = DEFAULT_ZONE, hot_threshold: int = HOT_KEYS_PER_STOP) -> DataFrame:
    """One board per distinct request; non-servable requests carry their status and null board fields."""
    classified = classify_requests(requests, stations, zone)
    keys = classified.where(c("status") == "ok").select(*KEY).distinct()
    return _boards(classified, ranked_for_keys(keys, bands, calendar, hot_threshold))


def _boards(classified: DataFrame, ranked: DataFrame) -> DataFrame:
    boards = _board_entries(ranked)
    ok = c("status") == "ok"
    empty = F.array().cast(T.ArrayType(BOARD_ENTRY))
    joined = classified.join(boards, KEY, "left")
    return joined.select(
        "request_id", "category", "stop_id", "status",
        F.when(ok, c("_station_name")).alias("name"),
        F.when(ok, format_hhmmss(c("now_seconds"))).alias("server_time"),
        F.when(ok, F.coalesce(c("_entries"), empty)).alias("departures"))


def station_board(spark: SparkSession, bands: DataFrame, calendar: DataFrame, stations: DataFrame,
                  category: str, stop_id: str, as_of: dt.datetime, limit: int = DEFAULT_LIMIT,
                  zone: str = DEFAULT_ZONE, check_station: bool = True) -> DataFrame:
    """Board of one station: header plus its formatted next departures (an unknown station is an error)."""
    request = single_request(spark, category, stop_id, as_of, limit)
    if check_station:
        known = stations.where((c("_category") == category) & (c("stop_id") == stop_id)).limit(1).count()
        if not known:
            raise UnknownStationError(f"unknown station {stop_id!r} in feed {category!r}")
    ranked = ranked_for_one(request_keys(request, zone).select(*KEY), bands, calendar, check_limit(limit))
    board = _boards(classify_requests(request, stations, zone), ranked)
    return board.select(
        c("category").alias("_category"), "stop_id", "name", F.lit("scheduled").alias("source"),
        "server_time", "departures")


def invalid_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct requests that cannot be served, with the first reason that applies."""
    distinct = requests.dropDuplicates(["request_id"])
    names = station_names(stations).select("_category", "stop_id", F.lit(True).alias("_known"))
    cond = (distinct["category"] == names["_category"]) & (distinct["stop_id"] == names["stop_id"])
    joined = distinct.join(names, cond, "left").select(distinct["*"], names["_known"])
    reason = (F.when(c("max_rows") < 0, F.lit("bad_limit"))
              .when(c("_known"), F.lit(None))
              .when(c("category").isNull(), F.lit("null_category"))
              .when(c("stop_id").isNull() | (c("stop_id") == ""), F.lit("null_stop"))
              .otherwise(F.lit("unknown_station")))
    return joined.select("request_id", "category", "stop_id", "requested_at", "max_rows",
                         reason.alias("reason")).where(c("reason").isNotNull())
