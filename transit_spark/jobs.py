"""Ready-made jobs over a warehouse folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the raw history (``raw_<table>.parquet``), ``feed_archives.parquet``
and ``board_requests.parquet``. Parameters that a job needs (a service date, an
instant, a station) have keyword arguments whose defaults describe one
representative service day of the request log (Friday 14 June 2024, feed-local
time UTC+8).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.feed import Feed
from transit_spark.functions.clock import DEFAULT_ZONE
from transit_spark.contracts import TABLES
from transit_spark.operators import board as B
from transit_spark.operators import connections as C
from transit_spark.operators import geometry as G
from transit_spark.operators import graph as GR
from transit_spark.operators import history as H
from transit_spark.operators import links as L
from transit_spark.operators import network as N
from transit_spark.operators import placement
from transit_spark.operators import quality as Q
from transit_spark.operators import requests as R
from transit_spark.operators import schedule as S
from transit_spark.operators import service as V
from transit_spark.operators import snapshot as P
from transit_spark.operators import timetable
from transit_spark.operators.conform import CONFORMERS
from transit_spark.plans import compaction
from transit_spark.plans import export as X
from transit_spark.plans import warehouse as W
from transit_spark.session import scratch_path, stored_once
from transit_spark.sources import archives as A
from transit_spark.sources import screening
from transit_spark.sources.tables import read_all_raw, read_archives, read_requests, table_path
from transit_spark.streaming import jobs as T
from transit_spark.streaming import sources as TS

DAY = dt.date(2024, 6, 14)
AS_OF = dt.datetime(2024, 6, 14, 7, 30, tzinfo=dt.timezone(dt.timedelta(hours=8)))
CATEGORY = "lumen-bus"
STOP_ID = "0000001"
ROUTE_ID = "B000000"
FROM_DATE = dt.date(2024, 6, 1)
TO_DATE = dt.date(2024, 6, 30)


def _feed(spark: SparkSession, root: str) -> Feed:
    return Feed.from_dir(spark, root)


def _bands(feed: Feed) -> DataFrame:
    return B.line_stop_bands(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_routes)


def _bands_at(feed: Feed, category: str, stop_id: str) -> DataFrame:
    return B.line_stop_bands_at(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_routes,
                                category, stop_id)


def _plain_bands(feed: Feed) -> DataFrame:
    return S.stop_bands(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times)


# Snapshot selection and audit -------------------------------------------------------------------

def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_batch(read_all_raw(spark, root))


def latest_snapshot(spark: SparkSession, root: str, table: str = "stop_times") -> DataFrame:
    feed = _feed(spark, root)
    return feed.snapshot(table)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return P.load_audit(read_all_raw(spark, root))


# Typed snapshot tables --------------------------------------------------------------------------

def _conform(table: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        feed = _feed(spark, root)
        feed.require([table])
        return CONFORMERS[table](feed.snapshot(table))
    job.__name__ = f"conform_{table}"
    job.__doc__ = f"Typed {table} table of every feed, from its latest snapshot."
    return job


conform_agency = _conform("agency")
conform_routes = _conform("routes")
conform_stops = _conform("stops")
conform_calendar = _conform("calendar")
conform_trips = _conform("trips")
conform_stop_times = _conform("stop_times")
conform_frequencies = _conform("frequencies")
conform_shapes = _conform("shapes")


# Schedule expansion -----------------------------------------------------------------------------

def trip_origin(spark: SparkSession, root: str) -> DataFrame:
    return S.trip_origin(_feed(spark, root).fact_stop_times)


def stop_offsets(spark: SparkSession, root: str) -> DataFrame:
    return S.stop_offsets(_feed(spark, root).fact_stop_times)


def expand_headways(spark: SparkSession, root: str) -> DataFrame:
    return S.expand_headways(_feed(spark, root).fact_frequencies)


def trip_runs(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return S.trip_runs(feed.fact_frequencies, feed.dim_trips)


def scheduled_departures(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return S.scheduled_departures(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times)


def full_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Write the complete timetable as a table and return it read back."""
    feed = _feed(spark, root)
    return stored_once(timetable.full_timetable(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times), "timetable")


def active_services(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    return S.active_services(_feed(spark, root).dim_calendar, day)


def departures_in_service(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    feed = _feed(spark, root)
    return V.departures_on(_plain_bands(feed), feed.dim_calendar, day)


def departures_with_line(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    deps = S.scheduled_departures(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times)
    return S.departures_with_line(deps, feed.dim_routes)


def upcoming_at_stop(spark: SparkSession, root: str, category: str = CATEGORY, stop_id: str = STOP_ID,
                     now_seconds: int = 7 * 3600 + 30 * 60) -> DataFrame:
    feed = _feed(spark, root)
    deps = S.scheduled_departures(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times)
    return S.upcoming_at_stop(deps, category, stop_id, now_seconds)


# Lines and stations -----------------------------------------------------------------------------

def route_stops(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return N.route_stops(feed.dim_routes, feed.fact_stop_times)


def line_summary(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return N.line_summary(feed.dim_routes, feed.fact_stop_times)


def approx_line_summary(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return N.approx_line_summary(feed.dim_routes, feed.fact_stop_times)


def station_rollup(spark: SparkSession, root: str) -> DataFrame:
    return N.station_rollup(_feed(spark, root).dim_stops)


def serving_counts(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return N.serving_counts(N.line_summary(feed.dim_routes, feed.fact_stop_times),
                            N.station_rollup(feed.dim_stops))


def list_lines(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return N.list_lines(N.line_summary(feed.dim_routes, feed.fact_stop_times))


def list_stations(spark: SparkSession, root: str, route_id: str | None = None) -> DataFrame:
    return N.list_stations(N.station_rollup(_feed(spark, root).dim_stops), route_id)


def stations_on_route(spark: SparkSession, root: str, route_id: str | None = ROUTE_ID) -> DataFrame:
    return N.stations_on_route(N.station_rollup(_feed(spark, root).dim_stops), route_id)


def station_lookup(spark: SparkSession, root: str) -> DataFrame:
    stations = N.station_rollup(_feed(spark, root).dim_stops)
    return N.station_lookup(read_requests(spark, root), stations)


def interchange_stations(spark: SparkSession, root: str) -> DataFrame:
    return N.interchange_stations(_feed(spark, root).dim_stops)


def nearest_connections(spark: SparkSession, root: str) -> DataFrame:
    return C.nearest_connections(_feed(spark, root).dim_stops)


# Boards -----------------------------------------------------------------------------------------

def next_departures(spark: SparkSession, root: str, category: str = CATEGORY, stop_id: str = STOP_ID,
                    as_of: dt.datetime = AS_OF, limit: int = B.DEFAULT_LIMIT,
                    zone: str = DEFAULT_ZONE) -> DataFrame:
    feed = _feed(spark, root)
    return B.next_departures(spark, _bands_at(feed, category, stop_id), feed.dim_calendar, category, stop_id,
                             as_of, B.check_limit(limit), zone)


def next_departures_bulk(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    feed = _feed(spark, root)
    stations = N.station_rollup(feed.dim_stops)
    return B.next_departures_bulk(read_requests(spark, root), _bands(feed), feed.dim_calendar, stations, zone)


def station_board(spark: SparkSession, root: str, category: str = CATEGORY, stop_id: str = STOP_ID,
                  as_of: dt.datetime = AS_OF, limit: int = B.DEFAULT_LIMIT,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    feed = _feed(spark, root)
    stops = feed.dim_stops.where((F.col("_category") == category) & (F.col("stop_id") == stop_id))
    stations = N.station_rollup(stops)
    return B.station_board(spark, _bands_at(feed, category, stop_id), feed.dim_calendar, stations, category,
                           stop_id, as_of, B.check_limit(limit), zone)


def bulk_boards(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Write the boards of all requests as a table and return it read back."""
    feed = _feed(spark, root)
    stations = N.station_rollup(feed.dim_stops)
    boards = B.bulk_boards(read_requests(spark, root), _bands(feed), feed.dim_calendar, stations, zone)
    return stored_once(boards, "boards")


def invalid_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write the requests that cannot be served as a quarantine table and return it read back."""
    stations = N.station_rollup(_feed(spark, root).dim_stops)
    return stored_once(B.invalid_requests(read_requests(spark, root), stations), "quarantine")


# Service-day analytics --------------------------------------------------------------------------

def service_days(spark: SparkSession, root: str, from_date: dt.date = FROM_DATE,
                 to_date: dt.date = TO_DATE) -> DataFrame:
    return V.service_days(_feed(spark, root).dim_calendar, from_date, to_date)


def daily_trip_counts(spark: SparkSession, root: str, from_date: dt.date = FROM_DATE,
                      to_date: dt.date = TO_DATE) -> DataFrame:
    feed = _feed(spark, root)
    runs = S.trip_runs(feed.fact_frequencies, feed.dim_trips)
    return V.daily_trip_counts(runs, feed.dim_calendar, from_date, to_date)


def departures_by_hour(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    feed = _feed(spark, root)
    return V.departures_by_hour(V.departures_on(_plain_bands(feed), feed.dim_calendar, day))


def stop_line_departures(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    feed = _feed(spark, root)
    return V.stop_line_departures(V.departures_on(_plain_bands(feed), feed.dim_calendar, day))


def peak_vehicles(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    feed = _feed(spark, root)
    return V.peak_vehicles(feed.fact_frequencies, feed.dim_trips, G.trip_durations(feed.fact_stop_times),
                           feed.dim_calendar, day)


def first_last_departures(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    feed = _feed(spark, root)
    return V.first_last_departures(V.departures_on(_plain_bands(feed), feed.dim_calendar, day))


def stop_headway_stats(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    feed = _feed(spark, root)
    return V.stop_headway_stats(V.departures_on(_plain_bands(feed), feed.dim_calendar, day, V.STOP_LINE))


def approx_wait_quantiles(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    feed = _feed(spark, root)
    return V.approx_wait_quantiles(V.departures_on(_plain_bands(feed), feed.dim_calendar, day, V.STOP))


def busiest_stations(spark: SparkSession, root: str, day: dt.date = DAY, k: int = 10) -> DataFrame:
    feed = _feed(spark, root)
    by_hour = V.departures_by_hour(V.departures_on(_plain_bands(feed), feed.dim_calendar, day))
    return V.busiest_stations(by_hour, k)


def unserved_stations(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    feed = _feed(spark, root)
    served = V.served_stops(_plain_bands(feed), feed.dim_calendar, day)
    return V.unserved_stations(N.station_rollup(feed.dim_stops), served)


# Quality and history ----------------------------------------------------------------------------

def _snapshots(feed: Feed) -> dict[str, DataFrame]:
    return {t: feed.snapshot(t) for t in TABLES}


def cast_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.cast_violations(read_all_raw(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_keys(_snapshots(_feed(spark, root)))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    f = _feed(spark, root)
    return Q.orphan_references(f.dim_routes, f.dim_stops, f.dim_calendar, f.dim_trips, f.fact_stop_times,
                               f.fact_frequencies, f.dim_shapes)


def band_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return Q.band_anomalies(_feed(spark, root).fact_frequencies)


def trip_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return Q.trip_time_anomalies(_feed(spark, root).fact_stop_times)


def feed_version_diff(spark: SparkSession, root: str) -> DataFrame:
    raw = read_all_raw(spark, root)
    return H.feed_version_diff(raw["trips"], raw["stop_times"], raw["frequencies"])


def stop_version_history(spark: SparkSession, root: str) -> DataFrame:
    return H.stop_version_history(read_all_raw(spark, root)["stops"])


def service_level_history(spark: SparkSession, root: str, from_date: dt.date = FROM_DATE,
                          to_date: dt.date = TO_DATE) -> DataFrame:
    return H.service_level_history(read_all_raw(spark, root), from_date, to_date)


def shape_lengths(spark: SparkSession, root: str) -> DataFrame:
    return G.shape_lengths(_feed(spark, root).dim_shapes)


def stops_along_shapes(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    return placement.stops_along_shapes(feed.dim_trips, feed.fact_stop_times, feed.dim_stops, feed.dim_shapes)


def trip_durations(spark: SparkSession, root: str) -> DataFrame:
    return G.trip_durations(_feed(spark, root).fact_stop_times)


# Request log ------------------------------------------------------------------------------------

def service_clock(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return R.service_clock(read_requests(spark, root), zone)


def approx_busiest_stops(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_busiest_stops(read_requests(spark, root))


def request_waits(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    feed = _feed(spark, root)
    return R.request_waits(read_requests(spark, root), N.station_rollup(feed.dim_stops), _bands(feed),
                           feed.dim_calendar, zone)


def request_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return R.request_demand_forecast(read_requests(spark, root))


# Archives, ingestion and stored tables ----------------------------------------------------------

def archive_catalog(spark: SparkSession, root: str) -> DataFrame:
    return A.archive_catalog(read_archives(spark, root))


def archive_unpack(spark: SparkSession, root: str) -> DataFrame:
    archives = read_archives(spark, root)
    return A.archive_unpack(archives)


def raw_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    archives = read_archives(spark, root)
    return A.raw_csv_scan(archives)


def align_to_contract(spark: SparkSession, root: str) -> DataFrame:
    archives = read_archives(spark, root)
    return A.align_to_contract(archives)


def screen_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write the faulty archives as a quarantine table and return the status of every file."""
    screened, _, _ = screening.split_archives(read_archives(spark, root))
    return screened


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed archives into a new warehouse folder and return the load audit."""
    warehouse = scratch_path(spark, "warehouse")
    audit = W.ingest_archives(spark, read_archives(spark, root), warehouse)
    return audit


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the compacted raw history into a new warehouse folder and return what became of each load."""
    return compaction.compact_history(read_all_raw(spark, root), scratch_path(spark, "warehouse"))


def conform_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed snapshot tables of every feed into a new warehouse folder."""
    warehouse = scratch_path(spark, "warehouse")
    return W.conform_feeds(spark, _feed(spark, root), warehouse)


def build_serving(spark: SparkSession, root: str) -> DataFrame:
    """Conform every feed, then rebuild and count its serving tables, in a new warehouse folder."""
    warehouse = scratch_path(spark, "warehouse")
    feed = _feed(spark, root)
    W.conform_feeds(spark, feed, warehouse)
    return W.build_serving(spark, warehouse, feed.feeds())


def refresh_feeds(spark: SparkSession, root: str, categories: list[str] | None = None) -> DataFrame:
    """Refresh a new warehouse from the landed archives on top of the stored raw history (read in place)."""
    warehouse = scratch_path(spark, "warehouse")
    return W.refresh_feeds(spark, read_archives(spark, root), warehouse, categories, history_roots=[root])


def json_export(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    lines = N.line_summary(feed.dim_routes, feed.fact_stop_times)
    stations = N.station_rollup(feed.dim_stops)
    boards = B.bulk_boards(read_requests(spark, root), _bands(feed), feed.dim_calendar, stations)
    return X.json_export(spark, lines, stations, boards, scratch_path(spark, "json-export"))


# Streams ----------------------------------------------------------------------------------------

def request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the request log through deduplication into a Parquet sink and read the sink back."""
    work = scratch_path(spark, "request-dedup")
    sink = os.path.join(work, "sink")
    T.dedup_stream(TS.request_stream(spark, table_path(root, "board_requests")), sink,
                   os.path.join(work, "checkpoint"))
    return T.read_dedup_sink(spark, sink)


def request_volume_windows(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "request-volume")
    sink = os.path.join(work, "sink")
    T.volume_stream(TS.request_stream(spark, table_path(root, "board_requests")), sink,
                    os.path.join(work, "checkpoint"))
    return T.read_volume_sink(spark, sink)


def board_refresh_stream(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    work = scratch_path(spark, "board-stream")
    sink = os.path.join(work, "sink")
    feed = _feed(spark, root)
    stations = N.station_rollup(feed.dim_stops)
    T.board_stream(spark, TS.request_stream(spark, table_path(root, "board_requests")), _bands(feed),
                   feed.dim_calendar, stations, sink, os.path.join(work, "checkpoint"), zone)
    return T.read_board_sink(spark, sink)


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, "incremental-ingest")
    audit = os.path.join(work, "audit")
    T.ingest_stream(spark, TS.archive_row_stream(spark, table_path(root, "feed_archives")),
                    os.path.join(work, "warehouse"), audit, os.path.join(work, "checkpoint"))
    return T.read_ingest_audit(spark, audit)


# Network graph ----------------------------------------------------------------------------------

def network_components(spark: SparkSession, root: str) -> DataFrame:
    return GR.network_components(_feed(spark, root).fact_stop_times)


def critical_links(spark: SparkSession, root: str) -> DataFrame:
    return L.critical_links(_feed(spark, root).fact_stop_times)


def hop_distance(spark: SparkSession, root: str, category: str = CATEGORY, source: str = STOP_ID) -> DataFrame:
    return GR.hop_distance(_feed(spark, root).fact_stop_times, category, source)


def earliest_arrival(spark: SparkSession, root: str, category: str = CATEGORY, source: str = STOP_ID,
                     as_of: dt.datetime = AS_OF, zone: str = DEFAULT_ZONE) -> DataFrame:
    feed = _feed(spark, root)
    return GR.earliest_arrival(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_calendar,
                               category, source, as_of, zone)


def arrival_profile(spark: SparkSession, root: str, category: str = CATEGORY, source: str = STOP_ID, day: dt.date = DAY,
                    transfer_seconds: int = 0) -> DataFrame:
    feed = _feed(spark, root)
    return GR.arrival_profile(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_calendar,
                              category, source, day, transfer_seconds)
