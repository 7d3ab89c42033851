"""Physical plans: filters reach the scan, no Cartesian products, no Python called for single rows or columns."""

import pytest

from tests.conftest import data_root
from transit_spark import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_snapshot_filter_reaches_parquet_scan(spark, root):
    text = plan(jobs.latest_snapshot(spark, root))
    assert "PushedFilters" in text and "_batch_id" in text.split("PushedFilters")[1][:600]


def test_column_pruning_on_line_summary(spark, root):
    text = plan(jobs.line_summary(spark, root))
    assert "geometry" not in text and "search" not in text


@pytest.mark.parametrize("name", ["bulk_boards", "next_departures_bulk", "scheduled_departures", "line_summary",
                                  "station_rollup", "band_anomalies", "departures_by_hour", "stop_headway_stats"])
def test_no_cartesian_or_python(spark, root, name):
    text = plan(getattr(jobs, name)(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, (name, bad)


@pytest.fixture
def no_broadcast(spark):
    """Plans as for tables that are too large to be broadcast by their size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_version_diff_shuffles_rows_only_by_value(spark, root, no_broadcast):
    assert plan(jobs.feed_version_diff(spark, root)).count("SortMergeJoin") == 1


def test_forecast_joins_no_grid_of_hours(spark, root, no_broadcast):
    assert "Join" not in plan(jobs.request_demand_forecast(spark, root))


@pytest.mark.parametrize("name", ["approx_wait_quantiles", "stop_headway_stats"])
def test_gaps_shuffle_bands_and_not_departures(spark, root, name):
    above, runs, _ = plan(getattr(jobs, name)(spark, root)).partition("Generate explode")
    assert runs and "Exchange" not in above
