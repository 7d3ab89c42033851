"""Strict typing of raw values."""

import pytest
from pyspark.sql import functions as F

from transit_spark.functions.casts import is_valid


@pytest.mark.parametrize("kind, good", [("int", "12"), ("double", "3.5"), ("boolean", "TRUE"), ("date", "20240614"),
                                        ("clock", "06:00:00")])
def test_trailing_line_break_is_not_part_of_a_value(spark, kind, good):
    rows = spark.createDataFrame([(good,), (good + "\n",)], "value string")
    assert [bool(r[0]) for r in rows.select(is_valid(F.col("value"), kind)).collect()] == [True, False]
