"""The complete timetable: runs at headways and runs at listed times, at every stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.operators.schedule import TRIP_FIELDS, TRIP_KEY, run_index_range, trip_bands

c = F.col


def filled_visits(stop_times: DataFrame) -> DataFrame:
    """Stop times with blank arrivals filled in, the trip's origin and whether a time was filled.

    A blank arrival takes the least time listed at its own sequence; failing
    that, a time between the nearest timed sequences before and after, in equal
    steps per distinct sequence, rounded down. It stays blank if either side
    has none or its sequence is null. Repeated rows are kept. The rows are dealt
    out by trip to a fixed number of tasks: small as they are when shuffled, they
    take much memory when sorted.
    """
    tasks = int(stop_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trip = Window.partitionBy(*TRIP_KEY)
    forth, back = trip.orderBy("stop_sequence"), trip.orderBy(c("stop_sequence").desc())
    so_far = Window.unboundedPreceding, Window.currentRow
    timed = c("stop_sequence").isNotNull() & c("arrival_seconds").isNotNull()
    ranked = stop_times.where(c("trip_id").isNotNull()).select(
        *TRIP_KEY, "stop_id", "stop_sequence", "arrival_seconds").repartition(tasks, *TRIP_KEY).select(
        "*", F.min("arrival_seconds").over(trip).alias("origin_seconds"), F.dense_rank().over(forth).alias("_step"))
    # The greatest struct is the nearest earlier step and, within it, the least arrival.
    before = F.max(F.when(timed, F.struct("_step", (-c("arrival_seconds")).alias("late")))).over(forth.rangeBetween(*so_far))
    after = F.min(F.when(timed, F.struct("_step", c("arrival_seconds").alias("at")))).over(back.rangeBetween(*so_far))
    start, end = -c("_before.late").cast("long"), c("_after.at").cast("long")
    steps = c("_after._step") - c("_before._step")
    between = F.when(steps == 0, start).otherwise(
        F.floor((start * steps + (end - start) * (c("_step") - c("_before._step"))) / F.nullif(steps, F.lit(0))))
    fill = F.when(c("arrival_seconds").isNull() & c("stop_sequence").isNotNull(), between)
    return ranked.select("*", before.alias("_before"), after.alias("_after")).select(
        *TRIP_KEY, "stop_id", "stop_sequence", "origin_seconds",
        F.coalesce(c("arrival_seconds").cast("long"), fill).alias("arrival_seconds"), fill.isNotNull().alias("is_filled"))


def full_timetable(frequencies: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every stop of every physical run on all service days.

    A trip with headway bands runs as they say, even if all of them are void; a
    trip that no band names runs once, at its listed times. Repeated trips and
    stop times repeat their rows. The runs are generated after the join, so
    only bands and stop times are shuffled.
    """
    bands = trip_bands(frequencies, trips).withColumn("is_listed", F.lit(False))
    listed = (trips.join(frequencies.select(*TRIP_KEY).distinct(), TRIP_KEY, "left_anti")
              .select(*TRIP_KEY, *TRIP_FIELDS, F.lit(True).alias("is_listed")))
    numbers = F.when(c("is_listed"), F.array(F.lit(0).cast("long"))).otherwise(
        run_index_range(c("start_seconds"), c("end_seconds"), c("headway_secs"), c("trip_id")))
    origin = F.when(c("is_listed"), c("origin_seconds").cast("long")).otherwise(
        c("start_seconds").cast("long") + c("n") * c("headway_secs"))
    visits = bands.unionByName(listed, allowMissingColumns=True).join(filled_visits(stop_times), TRIP_KEY)
    return (visits.withColumn("n", F.explode(numbers)).withColumn("run_origin_seconds", origin)
            .select("_category", "trip_id", "run_origin_seconds", *TRIP_FIELDS, "stop_id", "stop_sequence",
                    (c("run_origin_seconds") + c("arrival_seconds") - c("origin_seconds")).alias("predicted_seconds"),
                    "is_listed", "is_filled")
            .select("_category", "trip_id", "run_origin_seconds", "route_id", "service_id", "direction_id", "headsign",
                    "stop_id", "stop_sequence", "predicted_seconds", "is_listed", "is_filled"))
