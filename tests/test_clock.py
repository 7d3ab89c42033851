"""Service clock and clock formatting."""

import datetime as dt

from pyspark.sql import functions as F

from transit_spark.functions.clock import format_hhmm, format_hhmmss, local_parts, minutes_away


def test_named_zone_matches_fixed_offset_and_ignores_session_zone(spark):
    rows = [(dt.datetime(2024, 6, 13, 23, 30, 0, 999999, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 6, 14, 15, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 6, 16, 16, 0, 0, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    fixed = [tuple(r) for r in df.select(*local_parts(F.col("ts"), "+08:00")).collect()]
    assert fixed == [(dt.date(2024, 6, 14), 4, 27000), (dt.date(2024, 6, 14), 4, 86399), (dt.date(2024, 6, 17), 0, 0)]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        named = [tuple(r) for r in df.select(*local_parts(F.col("ts"), "Asia/Kuala_Lumpur")).collect()]
        shifted = [tuple(r) for r in df.select(*local_parts(F.col("ts"), "+08:00")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert named == fixed and shifted == fixed


def test_clock_formats_do_not_wrap_hours(spark):
    df = spark.createDataFrame([(88200, 27000), (21630, 21600), (None, 0)], "p long, now long")
    got = [tuple(r) for r in df.select(format_hhmm(F.col("p")), format_hhmmss(F.col("p")),
                                       minutes_away(F.col("p"), F.col("now"))).collect()]
    assert got == [("24:30", "24:30:00", 1020), ("06:00", "06:00:30", 0), (None, None, None)]
    halves = spark.createDataFrame([(150,), (90,), (210,)], "d long").select(minutes_away(F.col("d"), F.lit(0)))
    assert [r[0] for r in halves.collect()] == [2, 2, 4]


def test_batch_id_is_utc_text(spark):
    from transit_spark.functions.clock import batch_id_of
    df = spark.createDataFrame([(dt.datetime(2024, 1, 8, 1, 2, 3, tzinfo=dt.timezone.utc),)], "ts timestamp")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(batch_id_of(F.col("ts"))).first()[0] == "20240108T010203Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
