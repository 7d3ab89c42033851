"""Nearest stations of other feeds against a comparison of all pairs. Places are made up for the tests."""

import math
import random

import pytest

from transit_spark.operators import connections
from transit_spark.operators.geometry import EARTH_RADIUS_KM

STOPS = "_category string, stop_id string, lat double, lon double, name string"


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(half)))


def all_pairs(rows):
    stops = {}
    for feed, stop, lat, lon, _ in rows:
        if None not in (stop, lat, lon):
            stops.setdefault((feed, stop), set()).add((lat, lon))
    best = {}
    for (feed, stop), places in stops.items():
        found = {}
        for (other, to_stop), targets in stops.items():
            if other != feed:
                found.setdefault(other, []).append((min(km(a, b) for a in places for b in targets), to_stop))
        for other, reached in found.items():
            least = min(reached)[0]
            best[feed, stop, other] = (min(s for d, s in reached if d <= least + 1e-6), pytest.approx(least, abs=1e-6))
    return best


def towns(seed):
    """Stations in towns by the date line, at a pole, on the far side of the world and all over it."""
    rng = random.Random(seed)
    rows = []
    for feed in ("bus", "rail", "ferry"):
        for i in range(60):
            lat, lon, spread = rng.choice([(3.1, 101.6, 0.1), (-17, 180, 0.2), (89.9, 0, 0.1), (-3.1, -78.4, 0.1), (0, 0, 80)])
            east = (lon + rng.uniform(-spread, spread) * 2 + 180) % 360 - 180
            rows.append((feed, f"S{i % 50}", max(-90.0, min(90.0, lat + rng.uniform(-spread, spread))), east, "x"))
    return rows


@pytest.mark.parametrize("full_cube", [16, 0])
def test_nearest_connections_match_all_pairs(spark, monkeypatch, full_cube):
    monkeypatch.setattr(connections, "FULL_CUBE", full_cube)
    odd = [("bus", "no place", None, 1.0, "x"), ("rail", None, 3.1, 101.6, "x"),
           # Two stations at one place, and one named otherwise some tenths of a millimetre away.
           ("rail", "b", 50.0, 8.0, "x"), ("rail", "c", 50.0, 8.0, "x"), ("rail", "a", 50.000000003, 8.0, "x"),
           ("bus", "mine", 50.0, 8.0, "x"), ("bus", "mine", 50.0, 8.0, "again")]
    rows = towns(full_cube) + odd
    got = connections.nearest_connections(spark.createDataFrame(rows, STOPS)).collect()
    found = {(r._category, r.stop_id, r.to_category): (r.to_stop_id, r.distance_km) for r in got}
    assert len(found) == len(got) and found["bus", "mine", "rail"][0] == "a"
    assert found == all_pairs(rows)


def test_a_single_feed_or_none_has_no_connections(spark):
    one = spark.createDataFrame([("bus", "a", 1.0, 1.0, "x"), ("bus", "b", 2.0, 1.0, "x")], STOPS)
    assert connections.nearest_connections(one).count() == 0
    assert connections.nearest_connections(one.limit(0)).count() == 0
