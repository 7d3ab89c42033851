"""Numbering of lines and stations across ranges of one feed."""

from pyspark.sql import functions as F

from transit_spark.operators import network


def test_a_large_feed_is_numbered_in_many_tasks(spark):
    ids = spark.range(4000).select(
        F.when(F.col("id") < 10, "small").otherwise("large").alias("_category"), F.format_string("%05d", "id").alias("stop_id"),
        F.when(F.col("id") % 7 > 0, F.format_string("%05d", 9999 - F.col("id"))).alias("name"),
        *[F.lit(None).cast("double").alias(x) for x in ("lat", "lon")],
        *[F.lit("x").alias(x) for x in ("mode", "wheelchair_accessible", "status")], F.array(F.lit("A")).alias("route_ids"))
    # Small ranges would be merged into one.
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = network.list_stations(ids).collect()
        ranges = network._numbered(ids, [F.col("stop_id").asc()], "stations").where("_category = 'large'")
        assert ranges.select("_range").distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    for feed in ("small", "large"):
        inside = [r for r in rows if r["_category"] == feed]
        wanted = sorted(inside, key=lambda r: (r["name"] is None, r["name"] or "", r["stop_id"]))
        assert [r["position"] for r in wanted] == list(range(1, len(inside) + 1))
