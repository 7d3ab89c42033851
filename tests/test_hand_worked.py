"""Small tables with answers worked out by hand."""

import pytest

from transit_spark.operators import geometry, quality, schedule

BANDS = ("_category string, trip_id string, start_time string, end_time string, headway_secs int, "
         "start_seconds int, end_seconds int")


def test_shape_lengths_of_null_ids_clashes_and_repeats(spark):
    rows = [("f", None, 1, 0.0, 0.0), ("f", None, 2, 0.0, 1.0), ("f", None, 2, 0.0, 1.0),
            ("f", "clash", 1, 0.0, 0.0), ("f", "clash", 1, 0.0, 2.0), ("f", "one", 5, 3.0, 3.0),
            ("f", "gap", 1, None, 0.0), ("f", "gap", 2, 1.0, 0.0)]
    shapes = spark.createDataFrame(rows, "_category string, shape_id string, pt_sequence int, lat double, lon double")
    got = {r.shape_id: (r.n_points, r.length_km) for r in geometry.shape_lengths(shapes).collect()}
    assert got == {None: (3, pytest.approx(111.19508, abs=1e-4)), "clash": (2, None), "one": (1, 0.0), "gap": (2, None)}


def test_band_anomalies_compare_seconds(spark):
    rows = [("f", None, "6:00:00", "07:00:00", 600, 21600, 25200), ("f", None, "06:00:00", "07:00:00", 600, 21600, 25200),
            ("f", "a", "", "", 600, 0, 100), ("f", "a", "", "", 600, 100, 300), ("f", "a", "", "", 600, 200, 400),
            ("f", "a", "", "", 60, 200, 400), ("f", "a", "", "", 60, 300, 300), ("f", "b", "", "", 0, 9, 5),
            ("f", "b", None, "", 5, None, 5)]
    got = {(r.trip_id, r.anomaly): r.n for r in quality.band_anomalies(spark.createDataFrame(rows, BANDS)).collect()}
    # In trip a, 0-100 meets 100-300, and 100-300 meets the instant 300; three bands overlap pairwise.
    assert got == {(None, "repeated"): 1, ("a", "touching"): 2, ("a", "overlap"): 3,
                   ("b", "reversed"): 1, ("b", "bad_headway"): 1, ("b", "null_field"): 1}


def test_bad_headway_of_an_unknown_trip_stops_the_runs(spark):
    bands = spark.createDataFrame([("f", "T99", "", "", 0, 0, 10)], BANDS)
    trips = spark.createDataFrame([("f", "T1", "r", "s", 0, "h")], "_category string, trip_id string, route_id string, "
                                  "service_id string, direction_id int, headsign string")
    with pytest.raises(Exception, match="T99"):
        schedule.trip_runs(bands, trips).collect()
