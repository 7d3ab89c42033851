"""Choosing the batch each typed snapshot is built from.

For every feed and raw table the snapshot is the greatest ``_batch_id`` in text
order, and within it only the newest load (``_loaded_at``): a batch loaded
twice counts once, and an old batch loaded late is still old. Tables are chosen
independently, so a batch that lacks a file falls back to an older batch of
that table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.contracts import TABLES

# Above this many chosen loads a snapshot filter is a join instead of a literal predicate.
LITERAL_FILTER_LIMIT = 256


def loads(raw: DataFrame) -> DataFrame:
    """Rows per load (``_category``, ``_batch_id``, ``_loaded_at``); reads only lineage columns."""
    return raw.groupBy("_category", "_batch_id", "_loaded_at").agg(F.count(F.lit(1)).alias("n_rows"))


def latest_batch(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per feed and table: the chosen batch, its newest load and that load's row count.

    Feeds are all ``_category`` values of any raw table; a table with no rows for
    a feed gets a null batch and 0 rows.
    """
    per_table = []
    for table in TABLES:
        best = (loads(raw[table])
                .groupBy("_category")
                .agg(F.max(F.struct("_batch_id", "_loaded_at", "n_rows")).alias("best"))
                .select("_category", F.lit(table).alias("table_name"),
                        F.col("best._batch_id").alias("_batch_id"),
                        F.col("best._loaded_at").alias("_loaded_at"),
                        F.col("best.n_rows").alias("n_rows")))
        per_table.append(best)
    chosen = reduce(DataFrame.unionByName, per_table)
    feeds = chosen.select("_category").distinct()
    grid = feeds.select("_category", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table_name"))
    return (grid.join(chosen, ["_category", "table_name"], "left")
            .select("_category", "table_name", "_batch_id", "_loaded_at",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def choice_predicate(choices: list[tuple[str, str, int]]):
    """Literal predicate keeping exactly the chosen loads; parquet receives it as pushed filters."""
    if not choices:
        return F.lit(False)
    terms = [
        (F.col("_category") == F.lit(cat)) & (F.col("_batch_id") == F.lit(batch))
        & (F.col("_loaded_at") == F.timestamp_micros(F.lit(micros)))
        for cat, batch, micros in choices
    ]
    return reduce(lambda a, b: a | b, terms)


def select_loads(raw: DataFrame, choices: list[tuple[str, str, int]], chosen: DataFrame | None = None) -> DataFrame:
    """Rows of ``raw`` belonging to the chosen loads, repeated rows kept.

    A short list becomes a literal filter (partition pruning and parquet
    pushdown); a long one is an equi-join on the three lineage columns, which
    adaptive execution broadcasts once it has measured the choice table.
    """
    if len(choices) <= LITERAL_FILTER_LIMIT or chosen is None:
        return raw.where(choice_predicate(choices))
    keys = chosen.select("_category", "_batch_id", "_loaded_at")
    return raw.join(keys, ["_category", "_batch_id", "_loaded_at"], "left_semi").select(*raw.columns)


def load_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per (feed, batch, load) and each of the eight tables over the whole history, 0 when absent."""
    counted = reduce(DataFrame.unionByName, [
        loads(raw[t]).withColumn("table_name", F.lit(t)) for t in TABLES])
    groups = counted.select("_category", "_batch_id", "_loaded_at").distinct()
    grid = groups.select("*", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table_name"))
    return (grid.join(counted, ["_category", "_batch_id", "_loaded_at", "table_name"], "left")
            .select("_category", "_batch_id", "_loaded_at", "table_name",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
