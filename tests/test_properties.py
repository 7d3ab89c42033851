"""Laws checked on random small feeds against brute-force Python (all data made up for the tests)."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from transit_spark.functions.clock import zone_offset_seconds
from transit_spark.operators import board as B
from transit_spark.operators import schedule as S

UTC8 = dt.timezone(dt.timedelta(hours=8))
CAT = "rand"


def random_feed(rng: random.Random):
    stops = [f"P{i}" for i in range(6)]
    trips, stop_times, bands = [], [], []
    for t in range(12):
        trip = f"T{t}"
        route = rng.choice(["R1", "R2", "R3", None])
        trips.append((CAT, trip, route, rng.choice(["ALL", "ALL", "WKE"]), rng.choice([0, 1, None]),
                      rng.choice(["north", None])))
        t0 = rng.randrange(0, 600)
        for seq, stop in enumerate(rng.sample(stops, rng.randint(1, 4)), start=1):
            arrival = None if rng.random() < 0.1 else t0 + seq * rng.randrange(30, 300)
            stop_times.append((CAT, trip, route, stop, seq, arrival))
            if rng.random() < 0.15:
                stop_times.append((CAT, trip, route, stop, seq, arrival))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(0, 90000)
            end = start + rng.randrange(-600, 20000)
            bands.append((CAT, trip, start, end, rng.choice([60, 300, 450, 900, 1800])))
            if rng.random() < 0.2:
                bands.append(bands[-1])
    return trips, stop_times, bands


def brute_force_board(trips, stop_times, bands, stop, day_active, now, k, lines):
    origins = {}
    for _, trip, _, _, _, arr in stop_times:
        if arr is not None:
            origins[trip] = min(origins.get(trip, arr), arr)
    cands = []
    for _, trip, route, service, direction, headsign in trips:
        if service not in day_active or route not in lines:
            continue
        for _, btrip, s, e, h in bands:
            if btrip != trip or e < s:
                continue
            for _, strip, _, sstop, seq, arr in stop_times:
                if strip != trip or sstop != stop or arr is None or trip not in origins:
                    continue
                off = arr - origins[trip]
                for n in range((e - s) // h + 1):
                    p = s + n * h + off
                    if p >= now:
                        cands.append((p, route, trip, seq, service, direction, headsign))
    cands.sort(key=lambda x: tuple((v is None, v) for v in x))
    return [(c[0], c[2], c[3]) for c in cands[:k]]


@pytest.mark.parametrize("seed, hot_threshold", [(1, 32), (2, 32), (3, 32), (1, 0), (2, 0), (4, 0), (5, 3)])
def test_bounded_boards_equal_full_expansion(spark, seed, hot_threshold):
    rng = random.Random(seed)
    trips, stop_times, bands = random_feed(rng)
    trips_df = spark.createDataFrame(trips, "_category string, trip_id string, route_id string, service_id string, "
                                            "direction_id int, headsign string")
    st_df = spark.createDataFrame([r[:3] + (None,) + r[3:] for r in stop_times],
                                  "_category string, trip_id string, route_id string, direction_id int, "
                                  "stop_id string, stop_sequence int, arrival_seconds int")
    fq_df = spark.createDataFrame(bands, "_category string, trip_id string, start_seconds int, end_seconds int, "
                                         "headway_secs int")
    routes = spark.createDataFrame([(CAT, r, f"S{r}", f"Line {r}", "FFFFFF") for r in ("R1", "R2", "R3")],
                                   "_category string, route_id string, short_name string, long_name string, color string")
    calendar = spark.createDataFrame(
        [(CAT, "ALL", *([True] * 7), dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
         (CAT, "WKE", *([False] * 5), True, True, dt.date(2024, 1, 1), dt.date(2024, 12, 31))],
        "_category string, service_id string, monday boolean, tuesday boolean, wednesday boolean, thursday boolean, "
        "friday boolean, saturday boolean, sunday boolean, start_date date, end_date date")
    stations = spark.createDataFrame([(CAT, f"P{i}", f"Stop {i}") for i in range(6)],
                                     "_category string, stop_id string, name string")
    bands_df = B.line_stop_bands(fq_df, trips_df, st_df, routes).cache()
    requests, expected = [], {}
    for rid in range(60):
        stop = rng.choice([f"P{i}" for i in range(6)])
        day = dt.date(2024, 6, rng.randint(1, 9))
        now = rng.randrange(0, 86400)
        k = rng.choice([0, 1, 2, 3, 8, 20])
        local = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=now)
        requests.append((rid, CAT, stop, local.replace(tzinfo=UTC8), k, "web"))
        active = {"ALL"} | ({"WKE"} if day.weekday() >= 5 else set())
        expected[rid] = brute_force_board(trips, stop_times, bands, stop, active, now, k, {"R1", "R2", "R3"})
    req_df = spark.createDataFrame(requests, "request_id long, category string, stop_id string, "
                                             "requested_at timestamp, max_rows int, channel string")
    got = {}
    for r in B.next_departures_bulk(req_df, bands_df, calendar, stations, hot_threshold=hot_threshold).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.predicted_seconds, r.trip_id, r.stop_sequence))
    for rid, want in expected.items():
        rows = sorted(got.get(rid, []))
        assert [x[0] for x in rows] == list(range(1, len(rows) + 1))
        assert [(x[1], x[2], x[3]) for x in rows] == want, rid


@settings(max_examples=200, deadline=None)
@given(start=st.integers(0, 100000), length=st.integers(-500, 50000), headway=st.integers(1, 5000))
def test_band_run_count_law(start, length, headway):
    end = start + length
    expected = (end - start) // headway + 1 if end >= start else 0
    runs = [start + n * headway for n in range(expected)]
    assert all(start <= r <= end for r in runs)
    assert len(runs) == expected


def test_band_run_count_law_in_spark(spark):
    rng = random.Random(7)
    rows = [(CAT, f"T{i}", rng.randrange(0, 90000), rng.randrange(0, 90000), rng.randrange(1, 4000)) for i in range(300)]
    df = spark.createDataFrame(rows, "_category string, trip_id string, start_seconds int, end_seconds int, "
                                     "headway_secs int")
    counts = {r.trip_id: r["count"] for r in S.expand_headways(df).groupBy("trip_id").count().collect()}
    for _, trip, s, e, h in rows:
        assert counts.get(trip, 0) == ((e - s) // h + 1 if e >= s else 0)


def test_fixed_offsets():
    assert zone_offset_seconds("+08:00") == 28800
    assert zone_offset_seconds("-05:30") == -19800
    assert zone_offset_seconds("Asia/Kuala_Lumpur") is None
