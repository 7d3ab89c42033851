"""Lines and stations: the serving tables and the listings built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.session import stored_once

c = F.col

LINE_FIELDS = ["route_id", "short_name", "long_name", "mode", "color", "text_color", "status"]
STATION_FIELDS = ["stop_id", "name", "lat", "lon", "mode", "wheelchair_accessible", "status"]


def route_stops(routes: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every line paired with the stops its stop times visit.

    Stop times name a line by its *short name*; a line with no match keeps one
    row with a null stop. Repeats on either side multiply. Lines without a match
    are added apart, so that the join is an inner one: a busy line's stop times
    then need not be sorted in one task.
    """
    visits = stop_times.select("_category", c("route_id").alias("_line"), "stop_id")
    lines = routes.select("_category", "route_id", "short_name")
    cond = (lines["_category"] == visits["_category"]) & (lines["short_name"] == visits["_line"])
    served = visits.join(lines, cond).select(lines["_category"], lines["route_id"], lines["short_name"], visits["stop_id"])
    named = visits.groupBy("_category", "_line").agg(F.count(F.lit(1)).alias("_n"))
    unserved = (lines.join(named, (lines["_category"] == named["_category"]) & (lines["short_name"] == named["_line"]), "left")
                .where(named["_n"].isNull()).select(lines["*"], F.lit(None).cast("string").alias("stop_id")))
    return served.unionByName(unserved)


def _line_stop_pairs(stop_times: DataFrame) -> DataFrame:
    # Distinct (line short name, stop) pairs; the partial aggregate runs before
    # the shuffle, so a line that holds a large share of stop times sends only
    # its distinct stops.
    return (stop_times.where(c("route_id").isNotNull() & c("stop_id").isNotNull())
            .select("_category", c("route_id").alias("_line"), "stop_id").distinct())


def line_summary(routes: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Serving line table: distinct display fields and the distinct stations their stop times visit."""
    lines = routes.select("_category", *LINE_FIELDS).distinct()
    pairs = _line_stop_pairs(stop_times)
    cond = (lines["_category"] == pairs["_category"]) & (lines["short_name"] == pairs["_line"])
    joined = lines.join(pairs, cond, "left").select(lines["*"], pairs["stop_id"])
    return (joined.groupBy("_category", *LINE_FIELDS)
            .agg(F.count("stop_id").cast("long").alias("num_stations")))


def approx_line_summary(routes: DataFrame, stop_times: DataFrame, log_size: int = 14) -> DataFrame:
    """Line table with an estimated station count, for feeds too large for exact distinct counts.

    Each line's stops are counted by a HyperLogLog sketch of ``2 ** log_size``
    registers merged from per-partition partials, so no stop id is shuffled.
    Its relative standard error is 1.04 / 2 ** (log_size / 2); small sketches
    list their values, so lines of few stations are counted exactly.
    """
    lines = routes.select("_category", *LINE_FIELDS).distinct()
    estimates = (stop_times.where(c("route_id").isNotNull())
                 .groupBy("_category", c("route_id").alias("_line"))
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("stop_id", log_size)).alias("_n")))
    cond = (lines["_category"] == estimates["_category"]) & (lines["short_name"] == estimates["_line"])
    return (lines.join(estimates, cond, "left")
            .select(lines["*"], F.coalesce(estimates["_n"], F.lit(0)).cast("double").alias("num_stations_approx")))


def sorted_distinct_with_null(col: str) -> Column:
    """Distinct values of a column, null kept as an element, sorted by code points with null last."""
    return F.array_sort(F.transform(F.collect_set(F.struct(c(col).alias("v"))), lambda s: s["v"]))


def station_rollup(stops: DataFrame) -> DataFrame:
    """Serving station table: stop rows merged when all seven display fields agree exactly."""
    return (stops.groupBy("_category", *STATION_FIELDS)
            .agg(sorted_distinct_with_null("primary_route_id").alias("route_ids")))


def serving_counts(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows of the serving line and station tables per feed (0 when a feed has none)."""
    n_lines = lines.groupBy("_category").agg(F.count(F.lit(1)).alias("n_lines"))
    n_stations = stations.groupBy("_category").agg(F.count(F.lit(1)).alias("n_stations"))
    return (n_lines.join(n_stations, "_category", "full")
            .select("_category", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations")))


def _numbered(rows: DataFrame, order: list[Column], purpose: str) -> DataFrame:
    """Rows with their ``position`` within their feed, counted without bringing a whole feed into one task.

    Rows are dealt out by ranges of the display order and numbered within each
    range, after the rows of their feed in earlier ranges. They are stored in
    between, as ranges come from samples and could differ when computed again.
    """
    ranged = stored_once(rows.repartitionByRange(c("_category").asc(), *order)
               .withColumn("_range", F.spark_partition_id()), purpose)
    # One row per feed and range.
    sizes = ranged.groupBy("_category", "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_category").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(c("_category").alias("_feed"), c("_range").alias("_at"),
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_category", "_range").orderBy(*order))
    return (ranged.withColumn("_number", within)
            .join(F.broadcast(starts), c("_category").eqNullSafe(c("_feed")) & (c("_range") == c("_at")))
            .withColumn("position", (c("_start") + c("_number")).cast("int")))


def list_lines(lines: DataFrame) -> DataFrame:
    """Lines of every feed in display order (mode, then short name; nulls last), numbered per feed."""
    order = [c(x).asc_nulls_last() for x in ["mode", "short_name", "route_id", "long_name", "color",
                                              "text_color", "status", "num_stations"]]
    return _numbered(lines, order, "lines").select("position", "_category", *LINE_FIELDS, "num_stations")


def stations_on_route(stations: DataFrame, route_id: str | None) -> DataFrame:
    """Stations whose line list holds ``route_id`` exactly; a null or empty id keeps every station."""
    if route_id is None or route_id == "":
        return stations
    return stations.where(F.array_contains("route_ids", route_id))


def list_stations(stations: DataFrame, route_id: str | None = None) -> DataFrame:
    """Stations in display order by name (nulls last), numbered per feed, optionally of one line."""
    chosen = stations_on_route(stations, route_id)
    order = [c(x).asc_nulls_last() for x in ["name", "stop_id", "lat", "lon", "mode",
                                              "wheelchair_accessible", "status"]]
    return _numbered(chosen, order, "stations").select("position", "_category", *STATION_FIELDS, "route_ids")


def station_names(stations: DataFrame) -> DataFrame:
    """One row per (feed, stop_id) of the station table with its least name (code-point order)."""
    return stations.groupBy("_category", "stop_id").agg(F.min("name").alias("name"))


def station_lookup(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve each distinct (category, stop_id) asked for; ids are matched exactly, null matches nothing."""
    asked = requests.select("category", "stop_id").distinct()
    known = station_names(stations).withColumn("_found", F.lit(True))
    cond = (asked["category"] == known["_category"]) & (asked["stop_id"] == known["stop_id"])
    return (asked.join(known, cond, "left")
            .select(asked["category"], asked["stop_id"],
                    F.coalesce(known["_found"], F.lit(False)).alias("found"), known["name"]))


def interchange_stations(stops: DataFrame) -> DataFrame:
    """Stops listed with two or more distinct lines, with those lines sorted by code points."""
    return (stops.where(c("stop_id").isNotNull())
            .groupBy("_category", "stop_id")
            .agg(F.array_sort(F.collect_set("primary_route_id")).alias("route_ids"))
            .select("_category", "stop_id", F.size("route_ids").cast("long").alias("n_lines"), "route_ids")
            .where(c("n_lines") >= 2))
