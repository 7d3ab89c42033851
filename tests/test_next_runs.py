"""Boards of many keys at once: no candidates are ranked across the network, and busy parts are worked off in spans."""

import datetime as dt

import pyarrow as pa

from tests.micro import raw_tables
from transit_spark.feed import Feed
from transit_spark.operators import board, next_runs


def test_candidates_are_not_shuffled(spark):
    feed = Feed(spark, raw_tables(spark))
    bands = board.line_stop_bands(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_routes)
    stored = spark.createDataFrame(bands.collect(), bands.schema)
    keys = spark.createDataFrame([("demo", "S2", dt.date(2024, 1, 8), 6 * 3600, 3)],
                                 "_category string, stop_id string, service_date date, now_seconds int, k int")
    ranked = board.ranked_for_keys(keys, stored, feed.dim_calendar)
    assert [r.predicted_seconds for r in ranked.orderBy("rank").collect()] == [21750, 22350, 22950]
    assert "Window" not in ranked._jdf.queryExecution().executedPlan().toString()

def test_spans_of_the_day_give_the_same_boards(monkeypatch):
    keys = pa.table({
        "_category": ["demo"] * 40, "stop_id": ["P", "Q"] * 20, "service_date": pa.array([dt.date(2024, 6, 1)] * 40),
        "now_seconds": pa.array([i * 997 for i in range(40)], pa.int32()), "k": pa.array([1 + i % 7 for i in range(40)], pa.int32()),
        "_hour": pa.array([0] * 40, pa.int32()), "services": [["WD", "WD"] if i % 3 else ["SA", "WD"] for i in range(40)]})
    n = 12
    bands = pa.table({
        "_category": ["demo"] * n, "stop_id": ["P", "Q", "P"] * 4, "_hour": pa.array([0] * n, pa.int32()),
        "service_id": ["WD", "SA", "WD", None] * 3, **{x: [f"{x}{i % 5}" for i in range(n)] for x in next_runs.TIE_ORDER
                                                      if x not in ("service_id", "stop_sequence")},
        "stop_sequence": list(range(n)), "first": [i * 1800 for i in range(n)], "headway": [300 + 60 * i for i in range(n)],
        "runs": [40] * n})
    order = [(x, "ascending") for x in (*next_runs.KEY, "rank")]
    whole = next_runs.boards_of_part(keys, bands).sort_by(order)
    monkeypatch.setattr(next_runs, "MOST_DEPARTURES", 20)
    assert len(whole) and next_runs.boards_of_part(keys, bands).sort_by(order).equals(whole)
