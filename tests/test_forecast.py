"""Held-out accuracy of the hourly demand forecast against a one-week-earlier baseline."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from transit_spark.operators.requests import hourly_counts, request_demand_forecast
from transit_spark.sources.tables import read_requests


def mean_abs_errors(spark, root):
    requests = read_requests(spark, root)
    forecast = request_demand_forecast(requests)
    counts = hourly_counts(requests)
    start = dt.date(2024, 6, 24)
    actual = counts.where(F.col("local_date") >= F.lit(start)).select(
        "category", "stop_id", "local_date", "hour", F.col("n").alias("actual"))
    previous = counts.select("category", "stop_id", F.date_add("local_date", 7).alias("local_date"), "hour",
                             F.col("n").alias("naive"))
    scored = (forecast.join(actual, ["category", "stop_id", "local_date", "hour"], "left")
              .join(previous, ["category", "stop_id", "local_date", "hour"], "left")
              .select(F.abs(F.col("predicted_requests") - F.coalesce("actual", F.lit(0))).alias("e_model"),
                      F.abs(F.coalesce("naive", F.lit(0)) - F.coalesce("actual", F.lit(0))).alias("e_naive")))
    row = scored.agg(F.avg("e_model"), F.avg("e_naive"), F.count(F.lit(1))).first()
    return row[0], row[1], row[2]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, scale):
    model, naive, cells = mean_abs_errors(spark, data_root(scale))
    assert cells > 0
    assert model <= 0.95 * naive, (model, naive)


def test_forecast_cells_are_complete(spark):
    root = data_root("sf0.01")
    forecast = request_demand_forecast(read_requests(spark, root))
    stops = forecast.select("category", "stop_id").distinct().count()
    assert forecast.count() == stops * 7 * 24
    assert forecast.where(F.col("predicted_requests") < 0).count() == 0
