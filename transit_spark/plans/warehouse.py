"""Writing the raw history, the typed snapshot tables and the serving tables.

Layout under a warehouse folder:

* ``raw_<table>.parquet/_category=<feed>/_batch_id=<batch>/`` — append-only history;
  a reload of a batch replaces that batch (dynamic partition overwrite).
* ``loaded_batches.parquet`` — the batches whose load has begun, and whether it was finished.
* ``<typed table>/_category=<feed>/`` — typed snapshot of each feed, replaced per feed.
* ``dim_lines/`` and ``dim_stations/`` — serving tables, replaced per feed.

Every write is repeatable: running a job twice on the same input leaves the
same tables.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.contracts import COLUMNS, TABLES, raw_schema, raw_table_name
from transit_spark.feed import Feed
from transit_spark.functions.casts import is_valid
from transit_spark.operators import network as N
from transit_spark.operators.conform import CONFORMERS, TYPED_NAMES
from transit_spark.operators.quality import TYPED_COLUMNS
from transit_spark.operators.schedule import scheduled_departures
from transit_spark.session import partition_folder, path_exists, scratch_path, stored_once
from transit_spark.sources import archives as A
from transit_spark.sources.tables import read_raw, table_path

c = F.col

LOADS = "loaded_batches"
LOADS_SCHEMA = "complete boolean, _category string, _batch_id string"


class StrictTypingError(ValueError):
    """A value of a chosen snapshot would not survive strict typing."""


def _write_partitioned(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def ingest_archives(spark: SparkSession, archives: DataFrame, warehouse: str,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load landed archives into the raw history and return the per-batch, per-table row audit.

    Members are parsed and aligned by header name on executors, staged once in
    the shared checkpoint folder (so the eight table writes do not re-read the
    archives), then appended per ``(_category, _batch_id)``; a batch that is
    loaded again replaces its earlier rows in all eight tables. A batch counts
    as loaded only once all of them are written.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    micros = int(loaded_at.timestamp() * 1_000_000)
    catalog = A.archive_catalog(archives)
    staging = scratch_path(spark, "ingest-staging")
    A.align_to_contract(archives).write.partitionBy("table_name").parquet(staging)
    staged = spark.read.schema(A.ALIGNED_SCHEMA).parquet(staging)
    batches = catalog.select("_category", "_batch_id").distinct()
    _record_loads(batches, warehouse, complete=False)
    for table in TABLES:
        rows = staged.where(c("table_name") == table).select(
            *[c("values")[i].alias(col) for i, col in enumerate(COLUMNS[table])],
            "_category", "_batch_id", F.timestamp_micros(F.lit(micros)).alias("_loaded_at"))
        _write_partitioned(rows, table_path(warehouse, raw_table_name(table)), ["_category", "_batch_id"])
    counts = staged.groupBy("_category", "_batch_id", "table_name").agg(F.count(F.lit(1)).alias("n_rows"))
    grid = batches.select("*", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table_name"))
    audit = (grid.join(counts, ["_category", "_batch_id", "table_name"], "left")
             .select("_category", "_batch_id", "table_name",
                     F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    for cat, batch, table, _ in audit.where("n_rows = 0").toLocalIterator():
        earlier = partition_folder(spark, table_path(warehouse, raw_table_name(table)), _category=cat, _batch_id=batch)
        if path_exists(spark, earlier):
            _empty(spark.createDataFrame([], raw_schema(table)).drop("_category", "_batch_id"), earlier)
    _record_loads(batches, warehouse, complete=True)
    return audit


def _empty(like: DataFrame, path: str) -> None:
    like.where(F.lit(False)).write.mode("overwrite").parquet(path)


def _record_loads(batches: DataFrame, warehouse: str, complete: bool) -> None:
    """Note that the load of these batches has begun, or that all their tables are written."""
    _write_partitioned(batches.withColumn("complete", F.lit(complete)), table_path(warehouse, LOADS),
                       ["_category", "_batch_id"])


def snapshot_violations(feed: Feed, limit: int = 20) -> list:
    """Up to ``limit`` values of the chosen snapshots that strict typing would reject (one job)."""
    parts = []
    for table, columns in TYPED_COLUMNS.items():
        checks = F.array(*[F.struct(F.lit(f"{table}.{name}").alias("column"), c(name).alias("value"),
                                    is_valid(c(name), kind).alias("ok")) for name, kind in columns])
        # Most rows have no such value and are passed over before any cells are made.
        faulty = reduce(Column.__or__, [~is_valid(c(name), kind) for name, kind in columns])
        parts.append(feed.snapshot(table).where(faulty).select("_category", F.inline(checks))
                     .where(c("value").isNotNull() & ~c("ok")))
    return reduce(DataFrame.unionByName, parts).limit(limit).collect()


def conform_feeds(spark: SparkSession, feed: Feed, warehouse: str) -> DataFrame:
    """Write every feed's eight typed tables from its latest snapshot; returns batch used and rows written.

    All batch choices are resolved, every feed is checked to have all eight
    tables and every chosen value is checked against strict typing *before*
    anything is written. Each typed table is partitioned by ``_category`` and
    only the partitions of the feeds being conformed are replaced.
    """
    feed.require(TABLES)
    bad = snapshot_violations(feed)
    if bad:
        listed = "; ".join(f"{r['_category']} {r['column']}={r['value']!r}" for r in bad)
        raise StrictTypingError(f"values fail strict typing: {listed}")
    for table in TABLES:
        typed = CONFORMERS[table](feed.snapshot(table))
        _write_partitioned(typed, os.path.join(warehouse, TYPED_NAMES[table]), ["_category"])
    return written_snapshot_counts(spark, feed, warehouse)


def written_snapshot_counts(spark: SparkSession, feed: Feed, warehouse: str) -> DataFrame:
    parts = []
    feeds = feed.feeds()
    for table in TABLES:
        written = (spark.read.parquet(os.path.join(warehouse, TYPED_NAMES[table]))
                   .where(c("_category").isin(feeds))
                   .groupBy("_category").agg(F.count(F.lit(1)).alias("n_rows")))
        chosen = spark.createDataFrame([(cat, batch) for cat, batch, _, _ in feed.table_choices(table)],
                                       "_category string, _batch_id string")
        parts.append(chosen.join(written, "_category", "left").select(
            "_category", F.lit(TYPED_NAMES[table]).alias("table_name"), "_batch_id",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    return reduce(DataFrame.unionByName, parts)


def read_typed(spark: SparkSession, warehouse: str, name: str, feeds: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(os.path.join(warehouse, name))
    return df.where(c("_category").isin(feeds)) if feeds is not None else df


def _replace_per_feed(spark: SparkSession, df: DataFrame, path: str, feeds: list[str]) -> None:
    # Feeds with rows are replaced by a dynamic partition overwrite; a feed that
    # now has no rows gets its partition folder overwritten with an empty result.
    df = stored_once(df, "serving")
    _write_partitioned(df, path, ["_category"])
    present = {r[0] for r in df.select("_category").distinct().collect()}
    for cat in feeds:
        if cat not in present:
            _empty(df.drop("_category"), partition_folder(spark, path, _category=cat))


def build_serving(spark: SparkSession, warehouse: str, feeds: list[str] | None = None) -> DataFrame:
    """Rebuild dim_lines and dim_stations per feed from the typed tables and return their row counts.

    Scheduled departures are not stored; they stay a derived relation,
    registered as the temporary view ``v_scheduled_departures``.
    """
    routes = read_typed(spark, warehouse, "dim_routes", feeds)
    stop_times = read_typed(spark, warehouse, "fact_stop_times", feeds)
    stops = read_typed(spark, warehouse, "dim_stops", feeds)
    if feeds is None:
        feeds = sorted({r[0] for r in routes.select("_category").union(stops.select("_category"))
                        .distinct().collect()})
    lines = N.line_summary(routes, stop_times)
    stations = N.station_rollup(stops)
    _replace_per_feed(spark, lines, os.path.join(warehouse, "dim_lines"), feeds)
    _replace_per_feed(spark, stations, os.path.join(warehouse, "dim_stations"), feeds)
    register_views(spark, warehouse)
    return serving_table_counts(spark, warehouse, feeds)


def serving_table_counts(spark: SparkSession, warehouse: str, feeds: list[str]) -> DataFrame:
    parts = []
    names = spark.createDataFrame([(f,) for f in feeds], "_category string")
    for name in ("dim_lines", "dim_stations"):
        n = (read_typed(spark, warehouse, name, feeds).groupBy("_category")
             .agg(F.count(F.lit(1)).alias("n_rows")))
        parts.append(names.join(n, "_category", "left").select(
            "_category", F.lit(name).alias("relation"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    return reduce(DataFrame.unionByName, parts)


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Expose the typed and serving tables, and the departures view, by name for SQL."""
    for name in list(TYPED_NAMES.values()) + ["dim_lines", "dim_stations"]:
        path = os.path.join(warehouse, name)
        if path_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
    departures = scheduled_departures(spark.table("fact_frequencies"), spark.table("dim_trips"),
                                      spark.table("fact_stop_times"))
    departures.createOrReplaceTempView("v_scheduled_departures")


def refresh_feeds(spark: SparkSession, archives: DataFrame, warehouse: str,
                  categories: list[str] | None = None, loaded_at: dt.datetime | None = None,
                  history_roots: list[str] | None = None) -> DataFrame:
    """Archives to raw history, typed snapshots and serving tables in one run.

    The raw history is the warehouse's own raw tables plus any read-only
    ``history_roots`` (earlier histories in the same layout). Only archives
    whose (feed, batch) is in none of them are loaded, so a rerun adds no raw
    rows and repeats a load that was interrupted; then the chosen feeds (default: every feed in the history) are
    conformed and their serving tables rebuilt. Batch choices and strict
    typing are checked before any typed table is written.
    """
    roots = list(history_roots or [])
    catalog = A.archive_catalog(archives)
    if categories is not None:
        catalog = catalog.where(c("_category").isin(list(categories)))
    known = _loaded_batches(spark, roots, warehouse)
    if known is not None:
        catalog = catalog.join(known, ["_category", "_batch_id"], "left_anti")
    # Settled before loading, which changes the record that the choice was made by.
    paths = scratch_path(spark, "new-archives")
    catalog.select("path").write.parquet(paths)
    fresh = archives.join(spark.read.schema("path string").parquet(paths), "path", "left_semi")
    if fresh.limit(1).count():
        ingest_archives(spark, fresh, warehouse, loaded_at)
    feed = Feed(spark, read_history(spark, roots + [warehouse]), categories)
    conform_feeds(spark, feed, warehouse)
    return build_serving(spark, warehouse, feed.feeds())


def read_history(spark: SparkSession, roots: list[str]) -> dict[str, DataFrame]:
    """Raw tables as the union of every history folder that has them."""
    out = {}
    for table in TABLES:
        frames = [read_raw(spark, root, table) for root in roots
                  if path_exists(spark, table_path(root, raw_table_name(table)))]
        if not frames:
            frames = [spark.createDataFrame([], raw_schema(table))]
        out[table] = reduce(DataFrame.unionByName, frames)
    return out


def _loaded_batches(spark: SparkSession, roots: list[str], warehouse: str) -> DataFrame | None:
    """Batches found in earlier histories, and those that the warehouse records as complete."""
    frames = []
    if path_exists(spark, table_path(warehouse, LOADS)):
        frames.append(spark.read.schema(LOADS_SCHEMA).parquet(table_path(warehouse, LOADS))
                      .where("complete").select("_category", "_batch_id"))
    for root in roots:
        for table in TABLES:
            if path_exists(spark, table_path(root, raw_table_name(table))):
                frames.append(read_raw(spark, root, table).select("_category", "_batch_id"))
    if not frames:
        return None
    return reduce(DataFrame.unionByName, frames).distinct()
