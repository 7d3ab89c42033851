"""The complete timetable and the compacted history, on small tables made up for the tests."""

import datetime as dt
import os
from collections import Counter

from tests.micro import MICRO_FEED, raw_tables
from transit_spark.contracts import COLUMNS, TABLES
from transit_spark.operators.schedule import scheduled_departures
from transit_spark.operators.timetable import full_timetable
from transit_spark.plans.compaction import compact_history, load_status
from transit_spark.session import scratch_path
from transit_spark.sources.tables import read_all_raw

TRIPS = "_category string, trip_id string, route_id string, service_id string, direction_id int, headsign string"
TIMES = "_category string, trip_id string, route_id string, direction_id int, stop_id string, stop_sequence int, arrival_seconds int"
BANDS = "_category string, trip_id string, start_seconds int, end_seconds int, headway_secs int"


def test_listed_runs_and_blank_times(spark):
    def visits(trip, *rows):
        return [("f", trip, "R", 0, *row) for row in rows]
    blank = [("A", 1, 100), ("B", 4, None), ("C", 5, None), ("D", 9, 201), ("D", 9, None), ("E", 10, None), ("Z", None, None)]
    times = spark.createDataFrame(visits("listed", *blank) + visits("headway", *blank) + visits("void", ("A", 1, 5))
                                  + visits("untimed", ("A", 1, None)) + visits(None, ("A", 1, 7)), TIMES)
    trips = spark.createDataFrame([("f", t, "R", "S", 0, "h") for t in ("listed", "headway", "void", "untimed", None)], TRIPS)
    bands = spark.createDataFrame([("f", "headway", 1000, 1600, 600), ("f", "void", 10, 5, 60), ("g", "listed", 0, 9, 3)], BANDS)
    table = full_timetable(bands, trips, times)
    got = Counter(tuple(r) for r in table.select("trip_id", "run_origin_seconds", "stop_id", "predicted_seconds", "is_listed",
                                                 "is_filled").collect())
    filled = [("A", 0, False), ("B", 33, True), ("C", 67, True), ("D", 101, False), ("D", 101, True), ("E", None, False),
              ("Z", None, False)]
    want = [(trip, origin, stop, None if at is None else origin + at, trip == "listed", new)
            for trip, origin in (("listed", 100), ("headway", 1000), ("headway", 1600)) for stop, at, new in filled]
    assert got == Counter(want + [("untimed", None, "A", None, True, False)])
    known = table.where("NOT is_listed").selectExpr("trip_id", "stop_id", "stop_sequence", "if(is_filled, NULL, predicted_seconds)")
    plain = scheduled_departures(bands, trips, times).select("trip_id", "stop_id", "stop_sequence", "predicted_seconds")
    assert Counter(known.collect()) == Counter(plain.collect())


def test_compaction_keeps_every_timetable(spark):
    def at(day):
        return dt.datetime(2024, 1, day)
    changed = MICRO_FEED | {"trips": MICRO_FEED["trips"].replace("To Park", "To park")}
    doubled = MICRO_FEED | {"trips": MICRO_FEED["trips"] + MICRO_FEED["trips"].splitlines()[1] + "\n"}
    loads = [("b1", at(1), changed), ("b1", at(2), MICRO_FEED), ("b2", at(9), MICRO_FEED), ("b3", at(4), changed),
             ("b4", at(5), MICRO_FEED), ("b5", at(6), doubled)]
    parts = [raw_tables(spark, feed, batch_id=batch, loaded_at=time) for batch, time, feed in loads]
    source = scratch_path(spark, "history")
    for table in TABLES:
        for part in parts:
            part[table].coalesce(1).write.mode("append").parquet(os.path.join(source, f"raw_{table}.parquet"))
    raw, target = read_all_raw(spark, source), scratch_path(spark, "compacted")
    status = {(r.table_name, r._batch_id, r._loaded_at.day): (r.n_rows, r.status) for r in compact_history(raw, target).collect()}
    assert [status["trips", batch, time.day] for batch, time, _ in loads] == [
        (3, "superseded"), (3, "kept"), (3, "unchanged"), (3, "kept"), (3, "kept"), (4, "kept")]
    assert [status["stops", batch, time.day][1] for batch, time, _ in loads] == ["superseded", "kept"] + ["unchanged"] * 4

    compacted = read_all_raw(spark, target)
    assert {r.status for r in load_status(compacted).collect()} == {"kept"}
    for table in ("trips", "stops"):
        before, after = ([r.asDict() for r in tables[table].collect()] for tables in (raw, compacted))
        for batch in ("b1", "b2", "b3", "b4", "b5"):
            def in_force(rows):
                top = max((r["_batch_id"], r["_loaded_at"]) for r in rows if r["_batch_id"] <= batch)
                return Counter(tuple(r[name] for name in COLUMNS[table]) for r in rows if (r["_batch_id"], r["_loaded_at"]) == top)
            assert in_force(before) == in_force(after)
