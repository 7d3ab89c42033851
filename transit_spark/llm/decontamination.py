"""Finding and removing benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words. The set
of window hashes is broadcast, every word window of every document is looked up
in it, and each hit is confirmed word by word. Only hits are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import ascii_lower, whole_text

SEPARATOR = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]"
WINDOW = 13
# A larger benchmark is looked up in several slices of this size, each with its own scan.
BROADCAST_BYTES = 64 << 20


def normalised_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(text), f"{SEPARATOR}+"), "")


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct word windows with the ids of the items that hold them.

    An item shorter than the window is one window of its own length; an item
    without words (or a null text) has none.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"),
                             normalised_words(whole_text(text)).alias("words")).where(F.size("words") > 0)
    width = F.least(F.lit(window), F.size("words"))
    cut = items.select("item", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - width + 1), lambda at: F.slice("words", at, width))).alias("passage"))
    return (cut.groupBy("passage").agg(F.collect_set("item").alias("items"))
            .select(_window_hash(F.transform("passage", lambda w: F.xxhash64(w))).alias("window_hash"),
                    F.size("passage").alias("width"), "passage", "items"))


def _window_hash(word_hashes: Column) -> Column:
    return F.xxhash64(word_hashes)


def _document_key(doc_id: str, text: str) -> Column:
    # Equal texts have equal hits, so rows may share a key; the id only spreads copies over tasks.
    return F.concat_ws(":", F.md5(whole_text(text).cast("binary")), F.col(doc_id).cast("string"))


def window_hits(docs: DataFrame, windows: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Hit word positions and item ids for each document key with at least one benchmark window."""
    size = windows.agg(
        F.collect_set("width").alias("widths"),
        F.sum(F.length(F.array_join("passage", " ")) + F.length(F.array_join("items", " ")) + 64).alias("n")).first()
    widths = sorted(size["widths"]) or [WINDOW]
    slices = max(1, math.ceil((size["n"] or 0) / BROADCAST_BYTES))
    worded = (docs.select(_document_key(doc_id, text).alias("key"), normalised_words(whole_text(text)).alias("words"))
              .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).where(F.size("words") > 0))
    starts = worded.select("key", "words", "hashes", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("start"))
    if len(widths) == 1:
        placed = starts.withColumn("span", F.lit(widths[0]))
    else:
        placed = starts.select("*", F.explode(F.array(*[F.lit(w) for w in widths])).alias("span"))
    placed = (placed.where(F.col("start") + F.col("span") - 1 <= F.size("words"))
              .withColumn("at_hash", _window_hash(F.slice("hashes", F.col("start"), F.col("span")))))
    found = None
    for part in range(slices):
        some = windows if slices == 1 else windows.where(F.pmod("window_hash", F.lit(slices)) == part)
        # array_contains keeps the word comparison out of the join key, which stays one long value.
        hits = (placed.join(F.broadcast(some), F.col("at_hash") == F.col("window_hash"))
                .where(F.array_contains(F.array("passage"), F.slice("words", F.col("start"), F.col("span"))))
                .select("key", "start", "span", "items"))
        found = hits if found is None else found.unionByName(hits)
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "span")),
                                    lambda h: F.sequence(h["start"], h["start"] + h["span"] - 1)))
    return found.groupBy("key").agg(F.array_sort(F.array_distinct(covered)).alias("positions"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("found"))


def mark_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document with its word count, the positions of its hit words and the items found in it.

    Adds ``n_words``, ``hit_words`` (1-based word positions inside any benchmark
    window) and ``hit_items`` (ids as sorted strings); columns of those names
    are replaced. A null or wordless text has no words and no hits. Repeated
    rows and null ids each keep their row. An empty benchmark hits nothing.
    """
    windows = benchmark_windows(benchmark, item_id, item_text, window)
    hits = window_hits(docs, windows, doc_id, text)
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.size(normalised_words(whole_text(text))).cast("long").alias("words"),
                        _document_key(doc_id, text).alias("key"))
    joined = keyed.join(hits, "key", "left")
    none = F.array().cast("array<int>")
    return joined.select(
        *[F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("n_words", "hit_words", "hit_items")],
        F.col("words").alias("n_words"), F.coalesce("positions", none).alias("hit_words"),
        F.coalesce("found", F.array().cast("array<string>")).alias("hit_items"))


def is_contaminated(min_percent: int = 5) -> Column:
    """True where at least ``min_percent`` of a marked document's words are hit."""
    hit = F.size("hit_words")
    return (hit > 0) & (100 * hit >= min_percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5, doc_id: str = "doc_id",
                      text: str = "text", **names) -> DataFrame:
    """The documents that are not contaminated, unchanged whatever their other columns are called.

    A text that is null or has no words is never contaminated, an empty benchmark drops nothing.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("doc_id"),
                       F.col(text).alias("text"))
    return mark_contamination(rows, benchmark, **names).where(~is_contaminated(min_percent)).select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **names) -> DataFrame:
    """All documents, with the hit words and the separators after them cut from the text."""
    marked = mark_contamination(docs, benchmark, text=text, **names)
    whole = whole_text(text)
    lead = F.regexp_extract(whole, f"^{SEPARATOR}*", 0)
    pieces = F.split(F.substr(whole, F.length(lead) + 1), f"(?<={SEPARATOR})(?!{SEPARATOR})")
    left = F.filter(pieces, lambda piece, at: ~F.array_contains("hit_words", at + 1))
    cleaned = F.when(F.size("hit_words") > 0, F.concat(lead, F.array_join(left, ""))).otherwise(F.col(text))
    return marked.withColumn(text, cleaned).select(*[F.col(f"`{c}`") for c in docs.columns])
