"""Stops on shapes against a plain search over finely cut paths, on small random paths made up for the tests."""

import numpy as np
import pytest

from transit_spark.operators.placement import _distance_km, place_in_order, stops_along_shapes

SHAPES = "_category string, shape_id string, pt_sequence int, lat double, lon double"
STOPS = "_category string, stop_id string, lat double, lon double"
TIMES = "_category string, trip_id string, stop_sequence int, stop_id string"
TRIPS = "_category string, trip_id string, shape_id string"


def least_sum(path_lat, path_lon, lat, lon):
    """Least sum of offsets (km) over places about half a metre apart."""
    share = np.linspace(0, 1, 400, endpoint=False)
    fine = [np.append(np.concatenate([a + (b - a) * share for a, b in zip(v, v[1:])]), v[-1]) for v in (path_lat, path_lon)]
    sums = [0.0] * len(fine[0])
    for one_lat, one_lon in zip(lat, lon):
        away = _distance_km(fine[0], fine[1], one_lat, one_lon)
        least, after = float("inf"), []
        for before, here in zip(sums, away):
            least = min(least, before + here)
            after.append(least)
        sums = after
    return sums[-1]


@pytest.mark.parametrize("seed", range(12))
def test_offsets_are_nearly_least(seed):
    rng = np.random.default_rng(seed)
    path = np.cumsum(rng.normal(0, 0.001, (2, 8)), axis=1) + [[3.1], [179.9999 if seed % 2 else 101.6]]
    stops = path[:, rng.integers(0, 8, 6)] + rng.normal(0, 0.0004, (2, 6))
    km, offset = place_in_order(*path, *stops)
    assert (np.diff(km) >= 0).all()
    assert offset.sum() <= least_sum(*path, *stops) * 1.01 + 0.001 * 6


def test_loops_gaps_and_unclear_input(spark):
    # L is a square that ends where it begins; G lacks a coordinate.
    square = [(0.0, 0.0), (0.0, 0.01), (0.01, 0.01), (0.01, 0.0), (0.0, 0.0)]
    shapes = [("f", "L", i, *at) for i, at in enumerate(square)] * 2 + [("f", "G", 1, 0.0, None), ("f", "G", 2, 0.0, 0.1)]
    stops = [("f", "A", 0.0, 0.0), ("f", "A", 5.0, 5.0), ("f", "A", None, -9.0), ("f", "B", 0.01, 0.011), ("f", "X", None, None)]
    loop = [(1, "A"), (2, "X"), (3, "B"), (9, "A")]
    times = [("f", trip, n, stop) for trip in ("T1", "T2", "T3", "T4") for n, stop in loop]
    times += [("f", "T5", 1, "A"), ("f", "T5", 1, "B"), ("f", "T1", 1, "A"), ("f", None, 1, "A"), ("f", "T1", None, "A")]
    trips = [("f", "T1", "L"), ("f", "T1", "L"), ("f", "T2", "L"), ("f", "T3", "G"), ("f", "T4", "none"), ("f", "T5", "L"),
             ("f", "T5", None)]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in
              ((trips, TRIPS), (times, TIMES), (stops, STOPS), (shapes, SHAPES))]
    got = {(r.trip_id, r.shape_id, r.stop_sequence, r.stop_id): (r.shape_km, r.offset_m)
           for r in stops_along_shapes(*frames).collect()}
    side = 1.11195
    for trip in ("T1", "T2"):
        assert got[trip, "L", 1, "A"] == pytest.approx((0, 0), abs=0.003)
        assert got[trip, "L", 2, "X"] == (None, None)
        assert got[trip, "L", 3, "B"] == pytest.approx((2 * side, 111.2), rel=0.01)
        assert got[trip, "L", 9, "A"] == pytest.approx((4 * side, 0), abs=0.003)
    unclear = {key: value for key, value in got.items() if key[0] not in ("T1", "T2")}
    assert len(got) == 18 and len(unclear) == 10 and set(unclear.values()) == {(None, None)}
    assert stops_along_shapes(frames[0], frames[1].limit(0), *frames[2:]).count() == 0
