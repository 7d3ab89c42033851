"""Dropping repeated lines with levelled sorted runs of line hashes.

The store keeps every line hash seen so far in runs, each sorted by hash. A new
batch is merge-joined against the runs: hashes found there belong to an earlier
document, the others are written as a new run of level 0. When a level is full
its runs are merged into one run of the next level, so that a store of n
batches has only a few runs to join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.llm.text import UPPER, stored, whole_text

MIN_KEY_CHARS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3


class LineHashRuns:
    """Levels of sorted runs; a run is a table of distinct line hashes in the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark = spark
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def mark_seen(self, hashes: DataFrame) -> DataFrame:
        """``hashes`` with a column ``seen``: whether any run already holds the ``line_hash``."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return hashes.withColumn("seen", F.lit(False))
        known = reduce(DataFrame.unionByName, runs).withColumn("known", F.lit(True))
        return (hashes.join(known.hint("merge"), "line_hash", "left")
                .withColumn("seen", F.col("known").isNotNull()).drop("known"))

    def add(self, hashes: DataFrame) -> None:
        """Add a run of hashes that no other run holds, and compact every level that is full."""
        self._write(hashes, 0)
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            full = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            level += 1
            self._write(full, level)

    def _write(self, hashes: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        run = hashes.select("line_hash").repartition("line_hash").sortWithinPartitions("line_hash")
        self.levels[level].append(stored(run, f"line-run-{level}"))


def _row_key(text: str) -> Column:
    # With the document id this tells apart rows that repeat an id with another text.
    return F.xxhash64(whole_text(text))


def line_hashes(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """Hash and position of every line that is long enough to count, with its document."""
    lines = docs.select(F.col(doc_id).alias("doc"), _row_key(text).alias("row_key"),
                        F.posexplode(F.split(whole_text(text), "\n")).alias("position", "line"))
    trimmed = F.btrim("line", F.lit(" \t\n\x0b\f\r"))
    keyed = lines.withColumn("trimmed", trimmed).where(F.length("trimmed") >= min_chars)
    key = F.translate("trimmed", UPPER, UPPER.lower())
    return keyed.select("doc", "row_key", "position", F.unhex(F.md5(key.cast("binary"))).alias("line_hash"))


def _batch_number(docs: DataFrame, doc_id: str, batches: int) -> Column:
    """Batch of a document: ranges of ascending ids with about equal row counts, null ids in the last one."""
    cuts = F.array(*[F.lit(i / batches) for i in range(1, batches)])
    edges = sorted(set(docs.agg(F.percentile_approx(doc_id, cuts).alias("edges")).first()["edges"] or []))
    number = reduce(lambda a, b: a + b, [(F.col("doc") > edge).cast("int") for edge in edges], F.lit(0))
    return F.coalesce(number, F.lit(len(edges)))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_KEY_CHARS,
                   batches: int = BATCHES) -> DataFrame:
    """Lines to drop: ``doc``, ``row_key`` and the array ``dropped`` of 0-based line positions.

    Documents pass through the store in batches of ascending id, so a hash that
    is already in a run belongs to a smaller id. Within a batch the smallest id
    holding a line keeps it. Null ids come after all others and count as one document.
    """
    if batches < 2:
        raise ValueError("line deduplication needs at least two batches")
    hashed = line_hashes(docs, doc_id, text, min_chars).withColumn("batch", _batch_number(docs, doc_id, batches))
    lines = stored(hashed, "line-hashes", ("batch",))
    runs = LineHashRuns(docs.sparkSession)
    marks = []
    for batch in range(batches):
        holders = lines.where(F.col("batch") == batch).groupBy("line_hash").agg(
            F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"),
            F.max(F.col("doc").isNull()).alias("has_null"))
        marked = stored(runs.mark_seen(holders), "line-holders")
        if batch < batches - 1:
            runs.add(marked.where(~F.col("seen")))
        shared = (F.col("first_doc") < F.col("last_doc")) | (F.col("has_null") & F.col("first_doc").isNotNull())
        marks.append(marked.where(F.col("seen") | shared).select("line_hash", "first_doc", "seen",
                                                                 F.lit(batch).alias("batch")))
    repeated = reduce(DataFrame.unionByName, marks)
    return (lines.join(repeated, ["batch", "line_hash"])
            .where(F.col("seen") | ~F.col("doc").eqNullSafe(F.col("first_doc")))
            .groupBy("doc", "row_key").agg(F.collect_set("position").alias("dropped")))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = MIN_KEY_CHARS, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that a document of smaller id already holds.

    Lines are compared without surrounding blanks and with A-Z lower-cased; lines
    shorter than ``min_chars`` always stay. Adds ``n_lines`` (before dropping) and
    ``n_dropped``; columns of those names are replaced. A null text counts as one
    empty line and becomes empty. Repeated rows each keep their row and, having
    one id, do not drop each other's lines.
    """
    gone = repeated_lines(docs, doc_id, text, min_chars, batches)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(doc_id).alias("doc_key"), _row_key(text).alias("text_key"))
    joined = whole.join(gone, F.col("doc_key").eqNullSafe(F.col("doc")) & (F.col("text_key") == F.col("row_key")), "left")
    cut = joined.select("row", "dropped", F.split(F.coalesce(F.col(f"row.`{text}`"), F.lit("")), "\n").alias("lines"))
    kept = F.when(F.col("dropped").isNull(), F.coalesce(F.col(f"row.`{text}`"), F.lit(""))).otherwise(
        F.array_join(F.filter("lines", lambda line, at: ~F.array_contains("dropped", at)), "\n"))
    columns = [kept.alias(c) if c == text else F.col(f"row.`{c}`")
               for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return cut.select(*columns, F.size("lines").cast("long").alias("n_lines"),
                      F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
