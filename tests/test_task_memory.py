"""Work that must stay small in each task however large the tables are, seen in plans and counts; all rows are made up."""

import numpy as np

from transit_spark.operators import network, placement, quality, timetable

TIMES = ("_category string, trip_id string, route_id string, stop_id string, stop_sequence int, arrival_seconds int, "
         "departure_seconds int")


def times(spark):
    rows = [("f", "T1", "L1", "A", 1, 10, 9), ("f", "T1", "L1", "B", 2, None, 30), ("f", "T1", "L1", "B", 2, 5, 30),
            ("f", "T1", "L1", "C", None, 1, 1), ("f", "T1", "L1", "C", None, 1, 1), ("f", "T2", "L9", "A", 1, 10, 10)]
    return spark.createDataFrame(rows, TIMES)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stop_times_of_a_busy_line_can_be_spread(spark):
    lines = spark.createDataFrame([("f", "R1", "L1"), ("f", "R2", "L2"), ("f", "R3", None)],
                                  "_category string, route_id string, short_name string")
    pairs = network.route_stops(lines, times(spark))
    assert sorted(map(tuple, pairs.collect()), key=str) == sorted(
        [("f", "R1", "L1", x) for x in "ABBCC"] + [("f", "R2", "L2", None), ("f", "R3", None, None)], key=str)
    # In an outer join that keeps the lines, all stop times of one line are sorted in one task.
    tree = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in tree


def test_trip_anomalies_need_one_shuffle(spark):
    found = quality.trip_time_anomalies(times(spark))
    shuffles = plan(found)
    assert shuffles.count("Exchange hashpartitioning") == 1 and "REPARTITION_BY_NUM" in shuffles
    assert {tuple(r) for r in found.collect()} == {
        ("f", "T1", "null_time", 1), ("f", "T1", "repeated_sequence", 2), ("f", "T1", "time_decreases", 1),
        ("f", "T1", "departs_before_arrival", 1)}


def test_references_are_counted_before_they_are_shuffled(spark):
    def table(rows, *columns):
        return spark.createDataFrame(rows, ", ".join(f"{x} string" for x in ("_category", *columns)))

    found = quality.orphan_references(
        table([("f", "R1", "L1")], "route_id", "short_name"), table([("f", "A"), ("g", "C")], "stop_id"), table([], "service_id"),
        table([("f", "T1", "R1", None, "S")], "trip_id", "route_id", "service_id", "shape_id"), times(spark),
        table([("f", "T1"), ("f", "T3"), ("f", "T3")], "trip_id"), table([], "shape_id"))
    assert {tuple(r) for r in found.collect()} == {
        ("f", "stop_time_trip", "T2", 1), ("f", "stop_time_stop", "B", 2), ("f", "stop_time_stop", "C", 2),
        ("f", "stop_time_line", "L9", 1), ("f", "trip_shape", "S", 1), ("f", "frequency_trip", "T3", 2)}
    # A join would be moved below the count and sort every row of a common value together.
    assert "Join" not in plan(found)


def test_visits_are_sorted_in_as_many_tasks_as_set(spark):
    assert "REPARTITION_BY_NUM" in plan(timetable.filled_visits(times(spark)))


def test_paths_are_cut_finely_only_where_stops_can_lie(monkeypatch):
    rng = np.random.default_rng(1)
    path = np.cumsum(rng.normal(0, 0.004, (2, 120)), axis=1) + [[3.1], [101.6]]
    stops = path[:, 5::8] + rng.normal(0, 0.0002, (2, 15))
    located, interp = [], np.interp
    monkeypatch.setattr(placement.np, "interp", lambda x, *a: located.append(np.size(x)) or interp(x, *a))
    km, offset = placement.place_in_order(*path, *stops)
    assert (np.diff(km) >= 0).all() and offset.max() < 0.2
    assert sum(located) < 100_000


def test_waits_list_no_departures_outside_the_stops_tasks(spark, monkeypatch):
    from transit_spark.operators import requests

    seen = []
    monkeypatch.setattr(requests, "ranked_for_keys", lambda keys, *a: seen.append(keys.columns) or keys.limit(0).selectExpr("*", "0L predicted_seconds"))
    asked = spark.sql("select 1L request_id, 'f' category, 'A' stop_id, timestamp '2024-06-14 00:00:00' requested_at, 8 max_rows")
    stations = spark.sql("select 'f' _category, 'A' stop_id")
    rows = requests.request_waits(asked, stations, None, None).collect()
    assert seen and [(r.n_requests, r.n_without, r.mean_wait) for r in rows] == [(1, 1, None)]
