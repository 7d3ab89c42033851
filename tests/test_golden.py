"""Known answers on the hand-made micro feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.micro import raw_tables
from transit_spark.feed import Feed
from transit_spark.operators import board as B
from transit_spark.operators import network as N
from transit_spark.operators import schedule as S

MYT = dt.timezone(dt.timedelta(hours=8))


@pytest.fixture(scope="module")
def feed(spark):
    return Feed(spark, raw_tables(spark))


@pytest.fixture(scope="module")
def parts(spark, feed):
    bands = B.line_stop_bands(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_routes)
    stations = N.station_rollup(feed.dim_stops)
    return bands.cache(), feed.dim_calendar.cache(), stations.cache()


def test_line_summary_in_list_order(feed):
    lines = N.list_lines(N.line_summary(feed.dim_routes, feed.fact_stop_times)).orderBy("position").collect()
    assert [(r.route_id, r.num_stations) for r in lines] == [("RA", 3), ("RB", 3), ("RC", 0)]


def test_stations_keep_null_route(feed):
    rows = N.station_rollup(feed.dim_stops).collect()
    got = sorted((r.stop_id, r.mode, tuple(r.route_ids)) for r in rows)
    assert got == [("S1", "LRT", ("RA", "RB")), ("S2", "LRT", ("RA",)), ("S3", "LRT", ("RA",)),
                   ("S3", "MRT", ("RB",)), ("S4", "MRT", (None,))]


def test_stations_on_route(feed):
    stations = N.station_rollup(feed.dim_stops)
    rows = N.list_stations(stations, "RB").orderBy("position").collect()
    assert [(r.stop_id, r.mode) for r in rows] == [("S1", "LRT"), ("S3", "MRT")]
    assert N.stations_on_route(stations, "").count() == 5
    assert N.stations_on_route(stations, None).count() == 5


def test_offsets_runs_and_departures(feed):
    offsets = S.stop_offsets(feed.fact_stop_times).collect()
    got = sorted((r.trip_id, r.offset_seconds) for r in offsets)
    assert got == [("T1", 0), ("T1", 150), ("T1", 300), ("T2", 0), ("T2", 1200), ("T3", 0), ("T3", 600)]
    runs = sorted((r.trip_id, r.run_origin_seconds) for r in S.expand_headways(feed.fact_frequencies).collect())
    assert runs == [("T1", 21600), ("T1", 22200), ("T1", 22800), ("T1", 22800), ("T1", 23700),
                    ("T2", 84600), ("T2", 86400)]
    deps = S.scheduled_departures(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times)
    per_trip = {r.trip_id: r["count"] for r in deps.groupBy("trip_id").count().collect()}
    assert per_trip == {"T1": 15, "T2": 4}


BOARDS = [
    ("S2", dt.datetime(2024, 1, 8, 6, 0, 0), [("06:02", 2), ("06:12", 12), ("06:22", 22), ("06:22", 22), ("06:37", 38)]),
    ("S2", dt.datetime(2024, 1, 8, 6, 37, 30), [("06:37", 0)]),
    ("S1", dt.datetime(2024, 1, 8, 23, 45, 0), [("23:50", 5), ("24:20", 35)]),
    ("S1", dt.datetime(2024, 1, 9, 0, 5, 0), [("06:00", 355), ("06:10", 365), ("06:20", 375), ("06:20", 375),
                                              ("06:35", 390), ("23:50", 1425), ("24:20", 1455)]),
    ("S1", dt.datetime(2024, 1, 13, 6, 0, 0), []),
    ("S2", dt.datetime(2024, 12, 31, 6, 30, 0), [("06:37", 8)]),
    ("S2", dt.datetime(2025, 1, 1, 6, 0, 0), []),
]


@pytest.mark.parametrize("stop, local, expected", BOARDS)
def test_station_board(spark, parts, stop, local, expected):
    bands, calendar, stations = parts
    board = B.station_board(spark, bands, calendar, stations, "demo", stop, local.replace(tzinfo=MYT)).first()
    assert [(d.scheduled_time, d.minutes_away) for d in board.departures] == expected
    assert [d.rank for d in board.departures] == list(range(1, len(expected) + 1))
    assert board.source == "scheduled"
    assert board.server_time == local.strftime("%H:%M:%S")


def test_unknown_station_is_an_error(spark, parts):
    bands, calendar, stations = parts
    with pytest.raises(B.UnknownStationError):
        B.station_board(spark, bands, calendar, stations, "demo", "S9", dt.datetime(2024, 1, 8, 6, tzinfo=MYT))


def test_negative_limit_is_an_error():
    with pytest.raises(ValueError):
        B.check_limit(-1)


def test_zero_headway_names_the_trip(spark):
    from tests.micro import MICRO_FEED
    feed_text = dict(MICRO_FEED)
    feed_text["frequencies"] = "trip_id,start_time,end_time,headway_secs\nT1,06:00:00,06:20:00,0\n"
    feed = Feed(spark, raw_tables(spark, feed_text))
    with pytest.raises(Exception, match="T1"):
        S.expand_headways(feed.fact_frequencies).collect()


def test_bad_clock_and_date_fail(spark):
    from tests.micro import MICRO_FEED
    bad_clock = dict(MICRO_FEED)
    bad_clock["stop_times"] = MICRO_FEED["stop_times"].replace("6:00:00,6:00:20", "06:00,6:00:20")
    with pytest.raises(Exception, match="arrival_time"):
        Feed(spark, raw_tables(spark, bad_clock)).fact_stop_times.collect()
    bad_date = dict(MICRO_FEED)
    bad_date["calendar"] = MICRO_FEED["calendar"].replace("20240101,20241231\nWE", "20240230,20241231\nWE")
    with pytest.raises(Exception, match="start_date"):
        Feed(spark, raw_tables(spark, bad_date)).dim_calendar.collect()


def test_empty_arrival_never_on_a_board(spark):
    from tests.micro import MICRO_FEED
    text = dict(MICRO_FEED)
    text["stop_times"] = MICRO_FEED["stop_times"].replace("LA,0,T1,06:02:30,06:02:50,S2,2", "LA,0,T1,,06:02:50,S2,2")
    feed = Feed(spark, raw_tables(spark, text))
    bands = B.line_stop_bands(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_routes)
    board = B.station_board(spark, bands, feed.dim_calendar, N.station_rollup(feed.dim_stops), "demo", "S2",
                            dt.datetime(2024, 1, 8, 6, tzinfo=MYT)).first()
    assert board.departures == []


def test_bulk_equals_single(spark, parts):
    bands, calendar, stations = parts
    requests = spark.createDataFrame(
        [(i, "demo", stop, local.replace(tzinfo=MYT), None, "web") for i, (stop, local, _) in enumerate(BOARDS)]
        + [(100, "demo", "S2", dt.datetime(2024, 1, 8, 6, tzinfo=MYT), -1, "web"),
           (101, "demo", " S2", dt.datetime(2024, 1, 8, 6, tzinfo=MYT), 3, "web"),
           (102, None, "S2", dt.datetime(2024, 1, 8, 6, tzinfo=MYT), 3, "web"),
           (0, "demo", BOARDS[0][0], BOARDS[0][1].replace(tzinfo=MYT), None, "web")],
        "request_id long, category string, stop_id string, requested_at timestamp, max_rows int, channel string")
    boards = {r.request_id: r for r in B.bulk_boards(requests, bands, calendar, stations).collect()}
    timeline = {r.request_id: r for r in B.bulk_boards(requests, bands, calendar, stations, hot_threshold=0).collect()}
    assert boards == timeline
    assert len(boards) == len(BOARDS) + 3
    for i, (stop, local, expected) in enumerate(BOARDS):
        assert boards[i].status == "ok"
        assert [(d.scheduled_time, d.minutes_away) for d in boards[i].departures] == expected
    assert boards[100].status == "bad_limit" and boards[100].departures is None
    assert boards[101].status == "unknown_station"
    assert boards[102].status == "unknown_station"
    reasons = {r.request_id: r.reason for r in B.invalid_requests(requests, stations).collect()}
    assert reasons == {100: "bad_limit", 101: "unknown_station", 102: "null_category"}


@pytest.mark.parametrize("hot_threshold", [0, 32])
def test_a_board_of_any_length_ends_with_the_day(spark, parts, hot_threshold):
    bands, calendar, stations = parts
    as_of, longest = dt.datetime(2024, 1, 8, 6, tzinfo=MYT), 2 ** 31 - 1
    requests = spark.createDataFrame([(1, "demo", "S2", as_of, longest)], "request_id long, category string, "
                                     "stop_id string, requested_at timestamp, max_rows int")
    bulk = B.bulk_boards(requests, bands, calendar, stations, hot_threshold=hot_threshold).first()
    single = B.station_board(spark, bands, calendar, stations, "demo", "S2", as_of, longest).first()
    assert len(single.departures) > 0 and bulk.departures == single.departures


def test_latest_snapshot_prefers_greatest_batch_then_newest_load(spark):
    old = raw_tables(spark, batch_id="20240101T000000Z", loaded_at=dt.datetime(2024, 3, 1))
    new_first = raw_tables(spark, batch_id="20240201T000000Z", loaded_at=dt.datetime(2024, 2, 1))
    new_again = raw_tables(spark, batch_id="20240201T000000Z", loaded_at=dt.datetime(2024, 2, 2))
    raw = {t: old[t].unionByName(new_first[t]).unionByName(new_again[t]) for t in old}
    feed = Feed(spark, raw)
    snap = feed.snapshot("stops")
    assert snap.count() == 6
    assert {(r._batch_id, r._loaded_at) for r in snap.collect()} == {("20240201T000000Z", dt.datetime(2024, 2, 2))}
    choices = {r.table_name: r for r in feed.batch_choices().collect()}
    assert choices["shapes"].n_rows == 2 and choices["shapes"]._batch_id == "20240201T000000Z"


def test_missing_table_fails_before_conforming(spark):
    raw = raw_tables(spark)
    raw["frequencies"] = raw["frequencies"].where(F.lit(False))
    feed = Feed(spark, raw)
    assert feed.missing_tables() == [("demo", "frequencies")]
    with pytest.raises(Exception, match="frequencies"):
        feed.require()
