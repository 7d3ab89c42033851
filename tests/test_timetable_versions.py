"""Vehicles, waits and timetable versions against plain counting on random small feeds, made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.test_properties import CAT, random_feed
from transit_spark import jobs
from transit_spark.contracts import COLUMNS, raw_schema
from transit_spark.operators import board, geometry, requests, service

DAY = dt.date(2024, 6, 14)
CALENDAR = ("_category string, service_id string, monday boolean, tuesday boolean, wednesday boolean, thursday boolean, "
            "friday boolean, saturday boolean, sunday boolean, start_date date, end_date date")


def tables(spark, seed):
    trips, stop_times, bands = random_feed(random.Random(seed))
    year = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    calendar = [(CAT, "ALL", *[True] * 7, *year)] * 2 + [(CAT, "WKE", *[False] * 5, True, True, *year)]
    frames = [
        spark.createDataFrame(bands, "_category string, trip_id string, start_seconds int, end_seconds int, headway_secs int"),
        spark.createDataFrame(trips, "_category string, trip_id string, route_id string, service_id string, "
                                     "direction_id int, headsign string"),
        spark.createDataFrame(stop_times, "_category string, trip_id string, route_id string, stop_id string, "
                                          "stop_sequence int, arrival_seconds int"),
        spark.createDataFrame(calendar, CALENDAR)]
    return (trips, stop_times, bands), frames


def arrivals_of(stop_times):
    times = {}
    for _, trip, _, stop, _, arrival in stop_times:
        if arrival is not None:
            times.setdefault(trip, []).append((arrival, stop))
    return times


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_peak_vehicles_match_every_second(spark, seed):
    (trips, stop_times, bands), (frequencies, trip_rows, visits, calendar) = tables(spark, seed)
    times = arrivals_of(stop_times)
    runs = {}
    for _, trip, route, service_id, *_ in trips:
        if service_id == "ALL" and trip in times:
            lasts = max(times[trip])[0] - min(times[trip])[0]
            for _, _, start, end, headway in (b for b in bands if b[1] == trip):
                runs.setdefault(route, []).extend((s, s + lasts) for s in range(start, end + 1, headway))
    want = {}
    for route, spans in runs.items():
        under_way = Counter(second for start, end in spans for second in range(start, end))
        peak = max(under_way.values(), default=0)
        want[route] = (len(spans), peak, min((s for s, n in under_way.items() if n == peak), default=None))
    got = service.peak_vehicles(frequencies, trip_rows, geometry.trip_durations(visits), calendar, DAY).collect()
    assert {r.route_id: (r.n_runs, r.peak_runs, r.peak_seconds) for r in got} == {r: w for r, w in want.items() if w[0]}


@pytest.mark.parametrize("seed", [4, 5])
def test_request_waits_match_the_next_departure(spark, seed):
    (trips, stop_times, bands), (frequencies, trip_rows, visits, calendar) = tables(spark, seed)
    rng = random.Random(seed)
    routes = spark.createDataFrame([(CAT, r, r, r, "F") for r in ("R1", "R2")],
                                   "_category string, route_id string, short_name string, long_name string, color string")
    stations = spark.createDataFrame([(CAT, f"P{i}", "x") for i in range(5)], "_category string, stop_id string, name string")
    midnight = dt.datetime(2024, 6, 13, 16)
    asked = [(i, CAT, f"P{rng.randrange(6)}", midnight + dt.timedelta(days=rng.randrange(3), seconds=rng.randrange(86400)), 1)
             for i in range(150)]
    table = spark.createDataFrame(asked + asked[:20], "request_id long, category string, stop_id string, "
                                                      "requested_at timestamp, max_rows int")
    schedule = board.line_stop_bands(frequencies, trip_rows, visits.withColumn("direction_id", F.lit(0)), routes)
    times, want = arrivals_of(stop_times), {}
    for _, _, stop, instant, _ in asked:
        if stop == "P5":
            continue
        day, now = divmod(int((instant - midnight).total_seconds()), 86400)
        services = {"ALL", "WKE"} if day else {"ALL"}
        leaving = [start + arrival - min(times[trip])[0] for _, trip, route, service_id, *_ in trips
                   if service_id in services and route in ("R1", "R2") for arrival, at in times.get(trip, []) if at == stop
                   for _, _, first, last, headway in (b for b in bands if b[1] == trip)
                   for start in range(first, last + 1, headway)]
        want.setdefault((stop, now // 3600), []).append(min((s - now for s in leaving if s >= now), default=None))
    got = requests.request_waits(table, stations, schedule, calendar).collect()
    for row in got:
        waits = want.pop((row.stop_id, row.hour))
        known = [w for w in waits if w is not None]
        assert (row.n_requests, row.n_without, row.max_wait) == (len(waits), waits.count(None), max(known, default=None))
        assert row.mean_wait == (pytest.approx(sum(known) / len(known)) if known else None)
    assert not want


def raw(spark, table, loads):
    """Raw rows given per (batch, hour of the load)."""
    rows = [tuple(dict(zip(COLUMNS[table], row)).get(col) for col in COLUMNS[table]) + ("f", batch, dt.datetime(2024, 1, 1, hour))
            for (batch, hour), found in loads.items() for row in found]
    return spark.createDataFrame(rows, raw_schema(table))


def test_newest_version_equals_the_daily_counts(spark):
    root = data_root("sf0.001")
    counts = Counter()
    for r in jobs.daily_trip_counts(spark, root).collect():
        counts[r._category, r.route_id] += r.n_runs
    levels = jobs.service_level_history(spark, root).collect()
    newest = {feed: max(r._batch_id for r in levels if r._category == feed) for feed in {r._category for r in levels}}
    assert counts == {(r._category, r.route_id): r.n_runs for r in levels if r._batch_id == newest[r._category] and r.n_runs}
