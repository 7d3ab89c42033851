"""Streams over the request log equal their batch counterparts, across restarts and late files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_root
from transit_spark import jobs
from transit_spark.feed import Feed
from transit_spark.operators import board as B
from transit_spark.operators import network as N
from transit_spark.operators.requests import dedup_requests, request_volume
from transit_spark.sources.tables import read_requests
from transit_spark.streaming import jobs as T
from transit_spark.streaming.sources import request_stream


@pytest.fixture(scope="module")
def split_requests(spark):
    """The sf0.001 request log cut into four files in arrival order; retries and late rows stay where they are."""
    root = data_root("sf0.001")
    requests = read_requests(spark, root)
    ordered = requests.withColumn("_i", F.monotonically_increasing_id())
    parts = ordered.withColumn("_part", F.ntile(4).over(__import__("pyspark.sql").sql.Window.orderBy("_i")))
    folder = tempfile.mkdtemp(prefix="requests-")
    files = []
    for p in range(1, 5):
        path = os.path.join(folder, f"part{p}")
        parts.where(F.col("_part") == p).drop("_i", "_part").coalesce(1).write.parquet(path)
        files.append(path)
    return requests, files


def land(files, upto, landing):
    os.makedirs(landing, exist_ok=True)
    for i, src in enumerate(files[:upto]):
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                dst = os.path.join(landing, f"f{i}-{name}")
                if not os.path.exists(dst):
                    with open(os.path.join(src, name), "rb") as a, open(dst, "wb") as b:
                        b.write(a.read())


def test_dedup_stream_equals_batch_across_restart(spark, split_requests):
    requests, files = split_requests
    work = tempfile.mkdtemp(prefix="dedup-")
    landing, sink, ck = (os.path.join(work, x) for x in ("in", "out", "ck"))
    land(files, 2, landing)
    T.dedup_stream(request_stream(spark, landing, 1), sink, ck)
    land(files, 4, landing)
    T.dedup_stream(request_stream(spark, landing, 1), sink, ck)
    T.dedup_stream(request_stream(spark, landing, 1), sink, ck)
    got = T.read_dedup_sink(spark, sink)
    assert spark_rows(got) == spark_rows(dedup_requests(requests))


def test_volume_stream_equals_batch(spark, split_requests):
    requests, files = split_requests
    work = tempfile.mkdtemp(prefix="volume-")
    landing, sink, ck = (os.path.join(work, x) for x in ("in", "out", "ck"))
    land(files, 1, landing)
    T.volume_stream(request_stream(spark, landing, 1), sink, ck)
    land(files, 4, landing)
    T.volume_stream(request_stream(spark, landing, 1), sink, ck)
    assert spark_rows(T.read_volume_sink(spark, sink)) == spark_rows(request_volume(requests))


def test_board_stream_equals_bulk_boards(spark, split_requests):
    requests, files = split_requests
    root = data_root("sf0.001")
    feed = Feed.from_dir(spark, root)
    bands = B.line_stop_bands(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times, feed.dim_routes)
    stations = N.station_rollup(feed.dim_stops)
    work = tempfile.mkdtemp(prefix="boards-")
    landing, sink, ck = (os.path.join(work, x) for x in ("in", "out", "ck"))
    land(files, 3, landing)
    T.board_stream(spark, request_stream(spark, landing, 1), bands, feed.dim_calendar, stations, sink, ck)
    land(files, 4, landing)
    T.board_stream(spark, request_stream(spark, landing, 1), bands, feed.dim_calendar, stations, sink, ck)
    got = T.read_board_sink(spark, sink)
    assert got.count() == requests.select("request_id").distinct().count()
    assert spark_rows(got) == spark_rows(jobs.bulk_boards(spark, root))
