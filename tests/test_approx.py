"""Approximate queries stay within their stated error of the exact answers."""

import math
from collections import defaultdict

import pytest

from tests.conftest import data_root
from transit_spark import jobs
from transit_spark.feed import Feed
from transit_spark.operators import service as V
from transit_spark.operators import schedule as S

LINE_KEY = ["_category", "route_id", "short_name", "long_name", "mode", "color", "text_color", "status"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_line_summary_within_five_percent(spark, scale):
    root = data_root(scale)
    exact = {tuple(r[k] for k in LINE_KEY): r.num_stations for r in jobs.line_summary(spark, root).collect()}
    approx = {tuple(r[k] for k in LINE_KEY): r.num_stations_approx for r in jobs.approx_line_summary(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


def test_approx_wait_quantiles_rank_window(spark):
    root = data_root("sf0.001")
    feed = Feed.from_dir(spark, root)
    deps = V.departures_on(S.stop_bands(feed.fact_frequencies, feed.dim_trips, feed.fact_stop_times),
                           feed.dim_calendar, jobs.DAY)
    seconds = defaultdict(set)
    for r in deps.select("_category", "stop_id", "predicted_seconds").collect():
        if r.predicted_seconds is not None:
            seconds[(r._category, r.stop_id)].add(r.predicted_seconds)
    got = {(r._category, r.stop_id): r for r in V.approx_wait_quantiles(deps).collect()}
    expected_keys = {k for k, v in seconds.items() if len(v) >= 2}
    assert set(got) == expected_keys
    for key in expected_keys:
        values = sorted(seconds[key])
        gaps = sorted(b - a for a, b in zip(values, values[1:]))
        row = got[key]
        assert row.n_gaps == len(gaps)
        for q, value in ((0.5, row.p50_gap), (0.9, row.p90_gap)):
            target, slack = math.ceil(q * len(gaps)), math.ceil(0.01 * len(gaps))
            ranks = [i + 1 for i, g in enumerate(gaps) if g == value]
            assert ranks and any(abs(r - target) <= slack for r in ranks), (key, q, value)
