"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Every rule compares one feature with a cutoff. For each stratum of documents,
the rules are tightened one step at a time, in a fixed order from lenient to
strict. A step passes while an exact binomial test on labelled good documents
shows that all rules together, with the cutoffs reached so far, truly reject
fewer of them than allowed; the first failure ends the search. Testing in a
fixed order needs no correction within a stratum, and a Bonferroni correction
covers the strata.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import space_words, stored, whole_text

WINDOW = 5
LANGUAGES = ("en", "de", "fr", "es")
# Feature name -> cutoffs from lenient to strict; a document is rejected at or above the cutoff.
CUTOFFS = {
    "symbol_rate": (2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25),
    "shout_rate": (2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25),
    "repeat_rate": (0.9, 0.7, 0.5, 0.35, 0.2, 0.1),
    "line_repeat_rate": (0.9, 0.7, 0.5, 0.35, 0.2),
}
# The order in which cutoffs are tightened. Good prose repeats itself more often than it is full of marks, so the rules on
# marks come first; within a pair the rules take turns, so that both have lenient cutoffs before either gets a strict one.
TIGHTENING = tuple((rule, CUTOFFS[rule][turn])
                   for pair in (("symbol_rate", "shout_rate"), ("line_repeat_rate", "repeat_rate"))
                   for turn in range(max(len(CUTOFFS[rule]) for rule in pair))
                   for rule in pair if turn < len(CUTOFFS[rule]))
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95


def _repeat_words(words: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                          lambda at: F.struct(F.array_join(F.slice(words, at, WINDOW), " ").alias("words"),
                                              at.alias("at")))
    ordered = F.array_sort(windows)
    # After sorting, equal windows are neighbours, so pairing the list with itself shifted by one finds every repeat.
    shifted = F.slice(ordered, 2, F.greatest(F.size(words) - WINDOW, F.lit(0)))
    repeated = F.flatten(F.zip_with(ordered, shifted, lambda a, b: F.when(
        a["words"] == b["words"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    covered = F.flatten(F.transform(F.array_distinct(repeated), lambda at: F.sequence(at, at + WINDOW - 1)))
    return F.size(F.array_distinct(covered))


def text_features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang",
                  strata: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Counts and rates of each whole text; a null text has no words and zero rates.

    ``stratum`` values outside ``strata``, and nulls, share the stratum ``other``.
    Repeated rows and null ids each keep their row.
    """
    group = F.when(F.col(stratum).isin(*strata), F.col(stratum)).otherwise(F.lit("other"))
    base = docs.select(F.col(doc_id).alias("doc_id"), group.alias("stratum"), whole_text(text).alias("text"))
    split = base.select("*", space_words(F.col("text")).alias("words"), F.filter(
        F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0).alias("lines"))
    hashes = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1))),
                         lambda at: F.xxhash64(F.slice("words", at, WINDOW)))
    counted = split.select(
        "doc_id", "stratum", "words", "text", F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).alias("n_shouts"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        hashes.alias("hashes"))
    # Equal windows have equal hashes, so texts whose window hashes all differ skip the exact search.
    repeats = F.when((F.size("words") > WINDOW) & (F.size(F.array_distinct("hashes")) < F.size("hashes")),
                     _repeat_words(F.col("words"))).otherwise(0)
    counted = counted.select("doc_id", "stratum", "n_words", "n_lines", "word_chars", "n_symbols", "n_shouts",
                             "n_dup_lines", repeats.alias("n_repeat_words"))
    words = F.greatest("n_words", F.lit(1))
    return counted.select(
        "doc_id", "stratum", *[F.col(c).cast("long").alias(c) for c in
                               ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (F.col("n_symbols") / words).alias("symbol_rate"), (F.col("n_shouts") / words).alias("shout_rate"),
        (F.col("n_repeat_words") / words).alias("repeat_rate"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("line_repeat_rate"))


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), summed exactly in logarithms so that large n do not underflow."""
    odds = F.log(F.lit(rate / (1 - rate)))
    first = n * F.log1p(F.lit(-rate))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.least(F.exp(F.aggregate(steps, start, add, lambda state: state["total"])), F.lit(1.0))


def choose_cutoffs(features: DataFrame, labels: DataFrame, strata: tuple[str, ...] = LANGUAGES,
                   max_false_rejection: float = MAX_FALSE_REJECTION, confidence: float = CONFIDENCE,
                   doc_id: str = "doc_id", label: str = "quality") -> DataFrame:
    """One row per stratum with labelled good documents: the chosen cutoff of every rule, null where none passed.

    With the given confidence, no stratum loses more than ``max_false_rejection``
    of its good documents to all rules together. A document counts as good if
    all its labels say 1; null ids and null labels are not used.
    """
    good = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
            .groupBy(F.col(doc_id).alias("doc_id")).agg(F.min(label).alias("quality")).where("quality = 1"))
    significance = (1 - confidence) / (len(strata) + 1)
    # The cutoffs in force after each step; later steps reject whatever earlier ones do.
    steps = [dict(TIGHTENING[:n]) for n in range(1, len(TIGHTENING) + 1)]
    rejected = [F.count_if(reduce(or_, [F.col(rule) >= cutoff for rule, cutoff in step.items()])) for step in steps]
    counts = (features.join(good, "doc_id", "left_semi").groupBy("stratum")
              .agg(F.count(F.lit(1)).alias("n_good"), F.array(*rejected).alias("rejected")))
    # Above the allowed rate no test can pass, which also bounds the sum.
    passes = F.transform("rejected", lambda k: F.when(k > max_false_rejection * F.col("n_good"), F.lit(False)).otherwise(
        binomial_tail(F.col("n_good"), k, max_false_rejection) <= significance))
    failed = F.array_position(passes, F.lit(False))
    passed = counts.select("stratum", "n_good", F.when(failed == 0, F.lit(len(steps))).otherwise(failed - 1)
                           .cast("int").alias("passed"))

    def reached(rule: str) -> Column:
        return F.when(F.col("passed") > 0, F.element_at(
            F.array(*[F.lit(step.get(rule)).cast("double") for step in steps]), F.col("passed")))
    return passed.select("stratum", "n_good", *[reached(rule).alias(f"{rule}_cutoff") for rule in CUTOFFS])


def apply_rules(features: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Features with ``base_failed`` and ``kept``; a rule without a cutoff rejects nothing.

    ``cutoffs`` has at most one row per configured stratum, so it is broadcast.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    hit = F.lit(False)
    for rule in CUTOFFS:
        hit = hit | F.coalesce(F.col(rule) >= F.col(f"{rule}_cutoff"), F.lit(False))
    return (features.join(F.broadcast(cutoffs), "stratum", "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~hit))
