"""Every job on the tiny feed of :mod:`tests.micro`, with the rows it must return worked out by hand.

Runs of the feed on a weekday: T1 (line RA) starts at 06:00, 06:10, 06:20 twice and 06:35 and calls at S1, S2 and S3;
T2 (line RB) starts at 23:30 and 24:00 and calls at S3 and, 20 minutes later, S1.
"""

import datetime as dt
import os

import pytest

from tests.micro import raw_tables
from transit_spark import jobs
from transit_spark.session import scratch_path

FRIDAY, SUNDAY = dt.date(2024, 1, 12), dt.date(2024, 1, 14)
LOADED = dt.datetime(2024, 1, 8, 1, 2, 3)
BATCH = "20240108T010203Z"
REQUESTS = ("request_id long, category string, stop_id string, requested_at timestamp, max_rows int, channel string")


@pytest.fixture(scope="module")
def root(spark):
    folder = scratch_path(spark, "micro")
    for table, rows in raw_tables(spark).items():
        rows.write.parquet(os.path.join(folder, f"raw_{table}.parquet"))
    at = dt.datetime(2024, 1, 11, 22, 5)  # 06:05 on Friday, feed-local time
    asked = [(1, "demo", "S1", at, 3, "web"), (1, "demo", "S1", at, 3, "web"), (2, "demo", "S4", at, None, "app"),
             (3, "demo", "s1", at, None, "web"), (4, None, "S1", at, None, "web"), (5, "demo", "S1", at, -1, "web"),
             (6, "demo", None, at, None, "web")]
    spark.createDataFrame(asked, REQUESTS).write.parquet(os.path.join(folder, "board_requests.parquet"))
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def expect(df, want, *columns):
    assert rows(df, *columns) == sorted(want, key=str)


def test_typed_tables(spark, root):
    expect(jobs.conform_agency(spark, root),
           [("demo", "A1", "Demo Transit", "https://example.org", "Asia/Kuala_Lumpur", None, "en")])
    expect(jobs.conform_routes(spark, root), [
        ("demo", "RA", "A1", "LA", "Alpha Line", 'North, then "east"', 1, "E57200", "FFFFFF", "LRT", "valid"),
        ("demo", "RB", "A1", "LB", "Beta Line", None, 1, "047940", "FFFFFF", "MRT", "valid"),
        ("demo", "RC", "A1", "LC", "Gamma Line", None, 0, "007A33", "000000", None, "planned")])
    expect(jobs.conform_stops(spark, root), [
        ("demo", "S1", "Central", 3.1, 101.6, "LRT", "RA", True, "valid"),
        ("demo", "S1", "Central", 3.1, 101.6, "LRT", "RB", True, "valid"),
        ("demo", "S2", "Market", 3.11, 101.61, "LRT", "RA", False, "valid"),
        ("demo", "S3", "Park", 3.12, 101.62, "LRT", "RA", True, "valid"),
        ("demo", "S3", "Park", 3.12, 101.62, "MRT", "RB", True, "valid"),
        ("demo", "S4", "Depot", 3.13, 101.63, "MRT", None, None, "valid")])
    year = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    expect(jobs.conform_calendar(spark, root), [("demo", "WK", *[True] * 5, False, False, *year),
                                                ("demo", "WE", *[False] * 5, True, True, *year)])
    expect(jobs.conform_trips(spark, root), [
        ("demo", "T1", "RA", "WK", "To Park", 0, "H1"), ("demo", "T2", "RB", "WK", "To Central", 1, "H2"),
        ("demo", "T3", "RB", "WE", "To Airport", 0, "H2")],
        "_category", "trip_id", "route_id", "service_id", "headsign", "direction_id", "shape_id")
    expect(jobs.conform_shapes(spark, root), [("H1", 1, 3.1, 101.6), ("H1", 2, 3.12, 101.62)],
           "shape_id", "pt_sequence", "lat", "lon")


def test_batches_and_loads(spark, root):
    sizes = {"agency": 1, "routes": 3, "stops": 6, "trips": 3, "stop_times": 7, "calendar": 2, "frequencies": 4, "shapes": 2}
    expect(jobs.latest_batch(spark, root), [("demo", t, BATCH, LOADED, n) for t, n in sizes.items()])
    expect(jobs.load_audit(spark, root), [("demo", BATCH, LOADED, t, n) for t, n in sizes.items()])


def test_lines_and_stations(spark, root):
    expect(jobs.route_stops(spark, root), [
        *[("demo", "RA", "LA", s) for s in ("S1", "S2", "S3")], *[("demo", "RB", "LB", s) for s in ("S3", "S1", "S1", "S9")],
        ("demo", "RC", "LC", None)])
    expect(jobs.serving_counts(spark, root), [("demo", 3, 5)])
    expect(jobs.station_lookup(spark, root), [
        ("demo", "S1", True, "Central"), ("demo", "S4", True, "Depot"), ("demo", "s1", False, None),
        (None, "S1", False, None), ("demo", None, False, None)])
    expect(jobs.interchange_stations(spark, root), [("demo", "S1", 2, ["RA", "RB"]), ("demo", "S3", 2, ["RA", "RB"])])


def test_departures(spark, root):
    at_s1 = [(21600, "RA"), (22200, "RA"), (22800, "RA"), (22800, "RA"), (23700, "RA"), (85800, "RB"), (87600, "RB")]
    on_friday = jobs.departures_in_service(spark, root, FRIDAY)
    assert on_friday.count() == 19 and jobs.departures_in_service(spark, root, SUNDAY).count() == 0
    expect(on_friday.where("stop_id = 'S1'"), at_s1, "predicted_seconds", "route_id")
    expect(jobs.departures_with_line(spark, root).where("stop_id = 'S1'"),
           [(s, *{"RA": ("LA", "Alpha Line", "E57200"), "RB": ("LB", "Beta Line", "047940")}[r]) for s, r in at_s1],
           "predicted_seconds", "short_name", "long_name", "color")
    expect(jobs.upcoming_at_stop(spark, root, "demo", "S1", 23700), at_s1[4:], "predicted_seconds", "route_id")


def test_service_day(spark, root):
    expect(jobs.service_days(spark, root, FRIDAY, SUNDAY),
           [("demo", "WK", FRIDAY), ("demo", "WE", dt.date(2024, 1, 13)), ("demo", "WE", SUNDAY)])
    expect(jobs.daily_trip_counts(spark, root, FRIDAY, SUNDAY), [("demo", "RA", FRIDAY, 5, 1), ("demo", "RB", FRIDAY, 2, 1)])
    by_line = [("demo", "S1", "RA", 6, 5), ("demo", "S2", "RA", 6, 5), ("demo", "S3", "RA", 6, 5), ("demo", "S1", "RB", 23, 1),
               ("demo", "S1", "RB", 24, 1), ("demo", "S3", "RB", 23, 1), ("demo", "S3", "RB", 24, 1)]
    expect(jobs.stop_line_departures(spark, root, FRIDAY), by_line)
    expect(jobs.departures_by_hour(spark, root, FRIDAY), [(feed, stop, hour, n) for feed, stop, _, hour, n in by_line])
    expect(jobs.first_last_departures(spark, root, FRIDAY), [
        ("demo", "S1", "RA", 0, 21600, 23700, "06:00", "06:35"), ("demo", "S2", "RA", 0, 21750, 23850, "06:02", "06:37"),
        ("demo", "S3", "RA", 0, 21900, 24000, "06:05", "06:40"), ("demo", "S3", "RB", 1, 84600, 86400, "23:30", "24:00"),
        ("demo", "S1", "RB", 1, 85800, 87600, "23:50", "24:20")])
    expect(jobs.stop_headway_stats(spark, root, FRIDAY),
           [("demo", s, "RA", 0, 4, 600, 900, 700.0) for s in ("S1", "S2", "S3")]
           + [("demo", s, "RB", 1, 2, 1800, 1800, 1800.0) for s in ("S1", "S3")])
    expect(jobs.busiest_stations(spark, root, FRIDAY, 2), [("demo", 1, "S1", 7), ("demo", 2, "S3", 7)])
    expect(jobs.unserved_stations(spark, root, FRIDAY), [("demo", "S4")])
    assert jobs.unserved_stations(spark, root, SUNDAY).count() == 4
    expect(jobs.trip_durations(spark, root), [("demo", "T1", 3, 21600, 21900, 300), ("demo", "T2", 2, 28800, 30000, 1200),
                                              ("demo", "T3", 2, 32400, 33000, 600)])
    expect(jobs.peak_vehicles(spark, root, FRIDAY), [("demo", "RA", 5, 2, 22800), ("demo", "RB", 2, 1, 84600)])


def test_requests(spark, root):
    # S4 has no departure; from S1 the next one after 06:05 leaves at 06:10. The request for -1 rows waits too.
    expect(jobs.request_waits(spark, root), [("demo", "S1", 6, 2, 0, 300.0, 300), ("demo", "S4", 6, 1, 1, None, None)])
    expect(jobs.approx_busiest_stops(spark, root),
           [("demo", "S1", 2), ("demo", "S4", 1), ("demo", "s1", 1), ("demo", None, 1)])
    expect(jobs.invalid_requests(spark, root), [(3, "unknown_station"), (4, "null_category"), (5, "bad_limit"), (6, "null_stop")],
           "request_id", "reason")


def test_served_requests_are_never_rejected(spark):
    at = dt.datetime(2024, 1, 11)
    asked = spark.createDataFrame([(1, "demo", "", at, 1, "web"), (2, "demo", "", at, -1, "web")], REQUESTS)
    stations = spark.createDataFrame([("demo", "", "No id")], "_category string, stop_id string, name string")
    expect(jobs.B.invalid_requests(asked, stations), [(2, "bad_limit")], "request_id", "reason")


def test_quality_reports(spark):
    raw = raw_tables(spark)
    add = {"stops": [("S2", "Market", "3,11", "x", "LRT", "RA", None, "maybe", "valid", None)],
           "trips": [("RX", "NO", "T9", None, "1.0", None)], "frequencies": [("T8", "06:00", "07:00:00", "6x")],
           "calendar": [("WK", "1", "1", "1", "1", "1", "2", "0", "20240230", "20241231")]}
    worse = {t: df.union(spark.createDataFrame([r + ("demo", BATCH, LOADED) for r in add[t]], df.schema)) if t in add else df
             for t, df in raw.items()}
    found = jobs.Q.cast_violations(worse)
    expect(found, [("stops", "stop_lat", "3,11", 1), ("stops", "stop_lon", "x", 1), ("stops", "isOKU", "maybe", 1),
                   ("trips", "direction_id", "1.0", 1), ("frequencies", "start_time", "06:00", 1),
                   ("frequencies", "headway_secs", "6x", 1), ("calendar", "saturday", "2", 1),
                   ("calendar", "start_date", "20240230", 1)], "table_name", "column_name", "value", "n_rows")
    repeated = {**worse, "routes": raw["routes"].union(raw["routes"].where("route_id = 'RB'"))}
    expect(jobs.Q.duplicate_keys(repeated), [("stops", "S2|RA", 2, False), ("calendar", "WK", 2, False), ("routes", "RB", 2, True)],
           "table_name", "key_value", "n_rows", "identical")


def test_references_to_nothing(spark, root):
    expect(jobs.orphan_references(spark, root), [("demo", "stop_time_stop", "S9", 1), ("demo", "trip_shape", "H2", 2)])


def test_trip_time_anomalies(spark):
    visits = [("f", "a", 1, 100, 100), ("f", "a", 2, None, None), ("f", "a", 3, 50, 40), ("f", "a", 3, 120, 120),
              ("f", "fine", 1, 5, 9), (None, None, 1, 9, 1)]
    table = spark.createDataFrame(visits, "_category string, trip_id string, stop_sequence int, arrival_seconds int, "
                                          "departure_seconds int")
    expect(jobs.Q.trip_time_anomalies(table), [("f", "a", kind, 1) for kind in
                                               ("null_time", "repeated_sequence", "time_decreases", "departs_before_arrival")])


def test_stop_version_history(spark):
    stops = [("a", "Old", "f", "1"), ("a", "New", "f", "2"), ("a", "New", "f", "2"), ("b", None, "f", "1"), (None, "x", "f", "2")]
    table = spark.createDataFrame(stops, "stop_id string, stop_name string, _category string, _batch_id string")
    expect(jobs.H.stop_version_history(table), [("f", "a", "1", "2", 2, ["New", "Old"], True), ("f", "b", "1", "1", 1, [None], False)])


def test_views_of_a_written_warehouse(spark, root):
    jobs.build_serving(spark, root)
    assert spark.table("v_scheduled_departures").count() == 19
    assert spark.sql("SELECT short_name FROM dim_lines WHERE num_stations = 0").collect()[0][0] == "LC"
