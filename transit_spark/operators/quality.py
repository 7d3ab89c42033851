"""Data-quality reports over raw history and typed snapshots.

These report problems instead of failing: values the strict typing would
reject, repeated intended keys, references to nothing, surprising headway bands
and stop times that run backwards. All are grouped aggregates or equi-joins on
``(_category, ...)`` keys; none compares all pairs within a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.contracts import COLUMNS, KEYS, WEEKDAYS
from transit_spark.functions.casts import is_valid

c = F.col

# Typed raw columns and the shape each must have.
TYPED_COLUMNS = {
    "routes": [("route_type", "int")],
    "stops": [("stop_lat", "double"), ("stop_lon", "double"), ("isOKU", "boolean")],
    "calendar": [(d, "boolean") for d in WEEKDAYS] + [("start_date", "date"), ("end_date", "date")],
    "trips": [("direction_id", "int")],
    "stop_times": [("direction_id", "int"), ("stop_sequence", "int"), ("arrival_time", "clock"),
                   ("departure_time", "clock")],
    "frequencies": [("headway_secs", "int"), ("start_time", "clock"), ("end_time", "clock")],
    "shapes": [("shape_pt_lat", "double"), ("shape_pt_lon", "double"), ("shape_pt_sequence", "int")],
}


def cast_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw value, in any batch and load, that strict typing would reject, with its row count."""
    parts = []
    for table, columns in TYPED_COLUMNS.items():
        checks = F.array(*[F.struct(F.lit(name).alias("column_name"), c(name).alias("value"),
                                    is_valid(c(name), kind).alias("ok")) for name, kind in columns])
        cells = raw[table].select("_category", "_batch_id", F.inline(checks))
        parts.append(cells.where(c("value").isNotNull() & ~c("ok"))
                     .groupBy("_category", "_batch_id", "column_name", "value")
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .withColumn("table_name", F.lit(table)))
    return reduce(DataFrame.unionByName, parts).select(
        "_category", "_batch_id", "table_name", "column_name", "value", "n_rows")


def duplicate_keys(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Intended keys held by two or more rows of a latest snapshot, and whether those rows are exact copies."""
    parts = []
    for table, key in KEYS.items():
        key_value = F.concat_ws("|", *[F.coalesce(c(k), F.lit("")) for k in key])
        data = F.struct(*[c(x) for x in COLUMNS[table]])
        parts.append(snapshots[table].groupBy("_category", key_value.alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(data).alias("_variants"))
                     .where(c("n_rows") >= 2)
                     .select("_category", F.lit(table).alias("table_name"), "key_value", "n_rows",
                             (c("_variants") == 1).alias("identical")))
    return reduce(DataFrame.unionByName, parts)


# References by check: the referring table and column, and the table and column that they name.
REFERENCES = {
    "stop_time_trip": ("stop_times", "trip_id", "trips", "trip_id"),
    "stop_time_stop": ("stop_times", "stop_id", "stops", "stop_id"),
    "stop_time_line": ("stop_times", "route_id", "routes", "short_name"),
    "trip_route": ("trips", "route_id", "routes", "route_id"),
    "trip_service": ("trips", "service_id", "calendar", "service_id"),
    "trip_shape": ("trips", "shape_id", "shapes", "shape_id"),
    "frequency_trip": ("frequencies", "trip_id", "trips", "trip_id"),
}


def orphan_references(routes: DataFrame, stops: DataFrame, calendar: DataFrame, trips: DataFrame,
                      stop_times: DataFrame, frequencies: DataFrame, shapes: DataFrame) -> DataFrame:
    """References in a feed's typed tables that point at nothing in the same feed.

    Referring and defining rows of a value are counted together, each table in
    one pass. Rows are counted before they are shuffled, so a value that many
    rows name costs no more than any other.
    """
    tables = {"routes": routes, "stops": stops, "calendar": calendar, "trips": trips, "stop_times": stop_times,
              "frequencies": frequencies, "shapes": shapes}
    parts = []
    for name, table in tables.items():
        uses = [(check, column, 1, 0) for check, (source, column, _, _) in REFERENCES.items() if source == name]
        uses += [(check, column, 0, 1) for check, (_, _, target, column) in REFERENCES.items() if target == name]
        values = F.array(*[F.struct(F.lit(check).alias("check"), c(column).alias("value"), F.lit(refers).alias("refers"),
                                    F.lit(defines).alias("defines")) for check, column, refers, defines in uses])
        parts.append(table.select("_category", F.inline(values)).where(c("value").isNotNull()))
    return (reduce(DataFrame.unionByName, parts).groupBy("_category", "check", "value")
            .agg(F.sum("refers").alias("n_rows"), F.max("defines").alias("_defined"))
            .where(c("_defined") == 0).select("_category", "check", "value", "n_rows"))


def _counts(df: DataFrame, anomaly: str, n: str = "n") -> DataFrame:
    return df.select("_category", "trip_id", F.lit(anomaly).alias("anomaly"), c(n).cast("long").alias("n")) \
        .where(c("n") > 0)


def band_anomalies(frequencies: DataFrame) -> DataFrame:
    """Per trip, counts of null, reversed, non-positive, repeated, touching and overlapping headway bands.

    Bands count as equal when their seconds and headway are. Pairs are counted
    by a sweep over the instants at which a trip's distinct valid bands start
    or end, so no pair list is built.
    """
    key = ["_category", "trip_id"]
    s, e, h = c("start_seconds"), c("end_seconds"), c("headway_secs")
    null_field = s.isNull() | e.isNull() | h.isNull()
    bands = frequencies.groupBy(*key, "start_seconds", "end_seconds", "headway_secs").agg(
        F.count(F.lit(1)).alias("copies"))
    simple = bands.groupBy(*key).agg(
        F.sum(F.when(null_field, c("copies")).otherwise(0)).alias("null_field"),
        F.sum(F.when(~null_field & (e < s), c("copies")).otherwise(0)).alias("reversed"),
        F.sum(F.when(h <= 0, c("copies")).otherwise(0)).alias("bad_headway"),
        F.sum(c("copies") - 1).alias("repeated"))
    pairs = _band_pairs(bands.where(~null_field & (e >= s) & (h > 0)))
    return reduce(DataFrame.unionByName, [
        *[_counts(simple, name, name) for name in ("null_field", "reversed", "bad_headway", "repeated")],
        *[_counts(pairs, name, name) for name in ("touching", "overlap")]])


def _band_pairs(valid: DataFrame) -> DataFrame:
    """Touching pairs (one ends where the other starts) and overlapping pairs (they share a positive length)."""
    key = ["_category", "trip_id"]
    is_point = (c("start_seconds") == c("end_seconds")).cast("long")
    events = valid.select(*key, F.inline(F.array(
        F.struct(c("start_seconds").alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends"),
                 is_point.alias("points")),
        F.struct(c("end_seconds").alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends"),
                 F.lit(0).cast("long").alias("points")))))
    instants = events.groupBy(*key, "t").agg(*[F.sum(n).alias(n) for n in ("starts", "ends", "points")])
    upto = Window.partitionBy(*key).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    # Bands that started before this instant and end after it.
    running = (F.sum("starts").over(upto) - c("starts")) - (F.sum("ends").over(upto) - c("points"))
    fresh = c("starts") - c("points")
    return instants.select(*key, (c("starts") * c("ends") - c("points")).alias("touching"),
                           (fresh * running + F.floor(fresh * (fresh - 1) / 2)).alias("overlap")) \
        .groupBy(*key).agg(F.sum("touching").alias("touching"), F.sum("overlap").alias("overlap"))


def trip_time_anomalies(stop_times: DataFrame) -> DataFrame:
    """Per trip, rows with blank times, repeated sequences, times running backwards, or departing before arriving.

    One pass over each trip's rows in sequence order finds all of them. The rows
    are dealt out by trip to a fixed number of tasks: small as they are when
    shuffled, they take much memory when sorted.
    """
    tasks = int(stop_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trip = Window.partitionBy("_category", "trip_id")
    order, arrival = c("stop_sequence").cast("long"), c("arrival_seconds")
    row = F.row_number().over(trip.orderBy(order))
    repeats = (row > 1) & F.lag(order).over(trip.orderBy(order)).eqNullSafe(order)
    # Greatest arrival among rows with a smaller sequence.
    before = F.max(F.when(order.isNotNull(), arrival)).over(trip.orderBy(order).rangeBetween(Window.unboundedPreceding, -1))
    found = {"null_time": arrival.isNull(), "repeated_sequence": c("_repeats"),
             "time_decreases": order.isNotNull() & (arrival < c("_before")),
             "departs_before_arrival": c("departure_seconds") < arrival}
    rows = (stop_times.where(c("trip_id").isNotNull())
            .select("_category", "trip_id", "stop_sequence", "arrival_seconds", "departure_seconds")
            .repartition(tasks, "_category", "trip_id").select("*", repeats.alias("_repeats"), before.alias("_before")))
    counts = rows.groupBy("_category", "trip_id").agg(*[F.count_if(test).alias(name) for name, test in found.items()])
    anomalies = F.array(*[F.struct(F.lit(name).alias("anomaly"), c(name).alias("n")) for name in found])
    return counts.select("_category", "trip_id", F.inline(anomalies)).where(c("n") > 0)
