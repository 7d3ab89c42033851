"""JSON documents round-trip exactly to the rows they were written from."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.micro import raw_tables
from transit_spark.feed import Feed
from transit_spark.operators import board as B
from transit_spark.operators import network as N
from transit_spark.plans.export import json_export


def test_json_round_trip_keeps_nulls_and_text(spark):
    feed = Feed(spark, raw_tables(spark))
    lines = N.line_summary(feed.dim_routes, feed.fact_stop_times)
    stations = N.station_rollup(feed.dim_stops)
    bands = B.line_stop_bands(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_routes)
    requests = spark.createDataFrame(
        [(1, "demo", "S2", dt.datetime(2024, 1, 8, 6, tzinfo=dt.timezone(dt.timedelta(hours=8))), None, "web"),
         (2, "demo", "nowhere", dt.datetime(2024, 1, 8, 6, tzinfo=dt.timezone(dt.timedelta(hours=8))), 3, "web")],
        "request_id long, category string, stop_id string, requested_at timestamp, max_rows int, channel string")
    boards = B.bulk_boards(requests, bands, feed.dim_calendar, stations)
    folder = tempfile.mkdtemp(prefix="json-")
    docs = json_export(spark, lines, stations, boards, folder)
    assert all(f.endswith(".json.gz") for r in ("lines", "stations", "boards") for f in os.listdir(f"{folder}/{r}") if f.startswith("part-"))
    for relation, source in (("lines", lines), ("stations", stations), ("boards", boards)):
        texts = docs.where(F.col("relation") == relation)
        assert texts.count() == source.count()
        parsed = texts.select(F.from_json("doc", source.schema).alias("r")).select("r.*")
        assert sorted(map(repr, parsed.collect())) == sorted(map(repr, source.collect()))
    line_docs = [r.doc for r in docs.where(F.col("relation") == "lines").collect()]
    assert any('"mode":null' in d for d in line_docs)
    board = [r.doc for r in docs.where(F.col("key") == "2").collect()][0]
    assert '"departures":null' in board and '"status":"unknown_station"' in board
