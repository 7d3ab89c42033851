"""Shrinking the raw history without changing the timetable in force at any batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.contracts import COLUMNS, TABLES, raw_table_name
from transit_spark.session import stored_once
from transit_spark.sources.tables import table_path

c = F.col
LOAD = ["_category", "_batch_id", "_loaded_at"]


def _content(columns: list[str]) -> list[Column]:
    """Aggregates that are equal for loads holding the same rows equally often, in any order.

    Each row has a SHA-256 digest, of which two parts of 60 bits are summed, so
    no row is shuffled and loads that differ have equal sums only by a chance
    of about 2^-120.
    """
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    return [F.sum(F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(20,0)")).alias(name)
            for name, at in (("_sum_a", 1), ("_sum_b", 16))]


def load_status(raw: dict[str, DataFrame]) -> DataFrame:
    """Every load of every raw table with its rows and whether a compacted history needs it.

    ``superseded``: its batch was loaded again later; ``unchanged``: its rows
    equal those of the newest load of the batch before it; else ``kept``.
    """
    loads = reduce(DataFrame.unionByName, [
        raw[table].groupBy(*LOAD).agg(F.count(F.lit(1)).alias("n_rows"), *_content(COLUMNS[table]))
        .withColumn("table_name", F.lit(table)) for table in TABLES])
    table = ["_category", "table_name"]
    newest = F.max("_loaded_at").over(Window.partitionBy(*table, "_batch_id")) == c("_loaded_at")
    by_batch = Window.partitionBy(*table, "_newest").orderBy("_batch_id")
    content = F.struct("n_rows", "_sum_a", "_sum_b")
    same = F.coalesce(F.lag(content).over(by_batch) == content, F.lit(False))
    return loads.withColumn("_newest", newest).withColumn("_same", same).select(
        "_category", "table_name", "_batch_id", "_loaded_at", "n_rows",
        F.when(~c("_newest"), "superseded").when(c("_same"), "unchanged").otherwise("kept").alias("status"))


def compact_history(raw: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the raw tables with the rows of kept loads only to the new folder ``target``; returns :func:`load_status`.

    The source is left as it is. For every feed, table and batch id, the newest
    load of the greatest batch up to it holds the same data in both histories.
    """
    status = stored_once(load_status(raw), "load-status")
    for table in TABLES:
        kept = status.where((c("table_name") == table) & (c("status") == "kept")).select(*LOAD)
        rows = raw[table].join(kept, LOAD, "left_semi").select(*raw[table].columns)
        # Rebalancing gives each feed's batch few files, and several where it is large.
        (rows.hint("rebalance", "_category", "_batch_id").write.partitionBy("_category", "_batch_id")
         .parquet(table_path(target, raw_table_name(table))))
    return status
