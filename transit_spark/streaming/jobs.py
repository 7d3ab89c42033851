"""Streaming jobs with checkpointed progress and idempotent sinks.

Each job runs with ``trigger(availableNow=True)`` by default: it processes
everything present, in as many micro-batches as the source allows, and stops;
run it again later (or with a processing-time trigger) to pick up new input.
Sinks written from ``foreachBatch`` put each micro-batch in its own folder
named by the batch id and overwrite it, so a micro-batch replayed after a
failure replaces its own output and never duplicates it. Deduplication state
lives in the checkpoint (RocksDB state store when configured), so a retry that
arrives in a later micro-batch, however late, is still recognised.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transit_spark.functions.clock import DEFAULT_ZONE
from transit_spark.operators import board as B
from transit_spark.operators.requests import WINDOW
from transit_spark.plans import warehouse as W

c = F.col
BATCH_COLUMN = "_micro_batch"


def _batch_folder(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"{BATCH_COLUMN}={batch_id}")


def _run(query_builder, checkpoint: str, trigger: dict | None = None):
    trigger = trigger or {"availableNow": True}
    query = query_builder.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    query.awaitTermination()
    return query


def dedup_stream(requests: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Write each distinct request once to a Parquet sink (exactly once through the file sink log)."""
    distinct = requests.dropDuplicates(["request_id"])
    return _run(distinct.writeStream.format("parquet").option("path", sink).outputMode("append"),
                checkpoint, trigger)


def read_dedup_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("request_id", "category", "stop_id", "requested_at", "max_rows",
                                          "channel")


def volume_stream(requests: DataFrame, sink: str, checkpoint: str, window: str = WINDOW,
                  trigger: dict | None = None):
    """Distinct requests per (category, stop_id, event-time window), updated as requests arrive.

    No watermark: a late request still lands in its own window. Each
    micro-batch writes the windows it changed; the current count of a window
    is its row from the latest micro-batch.
    """
    counts = (requests.dropDuplicates(["request_id"])
              .groupBy("category", "stop_id", F.window("requested_at", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("n_requests"))
              .select("category", "stop_id", c("w.start").alias("window_start"), "n_requests"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def read_volume_sink(spark: SparkSession, sink: str) -> DataFrame:
    updates = spark.read.parquet(sink)
    key = ["category", "stop_id", "window_start"]
    newest = updates.groupBy(*key).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    # Null category or stop ids are their own groups, so the match is null-safe.
    cond = [updates[k].eqNullSafe(newest[k]) for k in key] + [updates[BATCH_COLUMN] == newest[BATCH_COLUMN]]
    return updates.join(newest, cond, "left_semi").select(*key, "n_requests")


def board_stream(spark: SparkSession, requests: DataFrame, bands: DataFrame, calendar: DataFrame,
                 stations: DataFrame, sink: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                 trigger: dict | None = None):
    """Answer each distinct request once as it arrives, appending its board to ``sink``.

    The snapshot side (compact schedule, calendar, stations) is static input;
    it is written once to the shared checkpoint folder so every micro-batch
    reads a stored table instead of recomputing it.
    """
    static_root = os.path.join(checkpoint, "static")
    for name, df in (("bands", bands), ("calendar", calendar), ("stations", stations)):
        df.write.mode("overwrite").parquet(os.path.join(static_root, name))
    bands_s = spark.read.parquet(os.path.join(static_root, "bands"))
    calendar_s = spark.read.parquet(os.path.join(static_root, "calendar"))
    stations_s = spark.read.parquet(os.path.join(static_root, "stations"))
    distinct = requests.dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        boards = B.bulk_boards(batch, bands_s, calendar_s, stations_s, zone)
        boards.write.mode("overwrite").parquet(_batch_folder(sink, batch_id))

    return _run(distinct.writeStream.outputMode("append").foreachBatch(write),
                os.path.join(checkpoint, "stream"), trigger)


def read_board_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop(BATCH_COLUMN)


def ingest_stream(spark: SparkSession, archives: DataFrame, warehouse: str, audit_sink: str, checkpoint: str,
                  trigger: dict | None = None):
    """Load each newly landed archive into the raw history once, keeping a per-batch audit.

    A replayed micro-batch reloads the same archives, which replaces their
    batches in the raw history and rewrites the same audit folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        audit = W.ingest_archives(spark, batch, warehouse, dt.datetime.now(dt.timezone.utc))
        audit.write.mode("overwrite").parquet(_batch_folder(audit_sink, batch_id))

    return _run(archives.writeStream.foreachBatch(write), checkpoint, trigger)


def read_ingest_audit(spark: SparkSession, audit_sink: str) -> DataFrame:
    audit = spark.read.parquet(audit_sink)
    key = ["_category", "_batch_id", "table_name"]
    w = Window.partitionBy(*key).orderBy(c(BATCH_COLUMN).desc())
    return (audit.withColumn("_r", F.row_number().over(w)).where(c("_r") == 1)
            .select(*key, "n_rows"))
