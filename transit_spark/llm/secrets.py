"""Finding credentials in documents through a trigram inverted index.

Each rule's regular expression yields a Boolean query over the trigrams that
every match must hold. The index lists, for each such trigram, the documents
that contain it; intersecting those lists leaves the candidates whose text the
expression then verifies. A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as regex_tree
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import stored, whole_text

# Literal alternatives followed at once while deriving a query; more of them only make the query less selective.
MAX_ALTERNATIVES = 64
# Pieces of a text whose lengths are added up together; see _placed.
PIECES_PER_BLOCK = 128


@dataclass(frozen=True)
class SecretRule:
    """One kind of credential: matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    ignore_case: bool = False

    @property
    def java_pattern(self) -> str:
        return f"(?i){self.pattern}" if self.ignore_case else self.pattern


BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               min_length=6, group=2, ignore_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]+", min_length=24),
)
# Public token formats with a fixed prefix.
PREFIX_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("maps_key", r"AIza[A-Za-z0-9_-]+", min_length=39),
)
RULES = BASE_RULES + PREFIX_RULES

# A query is a list of clauses that must all hold; a clause holds if all trigrams of any one of its sets occur.
Query = list[frozenset[frozenset[str]]]


def _literals(node) -> set[str] | None:
    """The strings a parsed element can match, or None when they are not a short list."""
    op, value = node
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in value) and len(value) <= 4:
        return {chr(code).lower() for _, code in value}
    if op is ops.SUBPATTERN:
        return _joined(value[-1])
    if op is ops.BRANCH:
        options = [_joined(branch) for branch in value[1]]
        return set().union(*options) if all(o is not None for o in options) else None
    if op is ops.MAX_REPEAT and value[1] == 1:
        once = _joined(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def _joined(nodes: Iterable) -> set[str] | None:
    whole = {""}
    for node in nodes:
        part = _literals(node)
        if part is None or len(whole) * len(part) > MAX_ALTERNATIVES:
            return None
        whole = {a + b for a, b in product(whole, part)}
    return whole


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that any match of ``pattern`` must hold; an empty query demands nothing."""
    clauses: Query = []

    def close(run: set[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            clauses.append(frozenset(sets))

    run = {""}
    for node in regex_tree.parse(pattern):
        part = _literals(node)
        if part is not None and len(run) * len(part) <= MAX_ALTERNATIVES:
            run = {a + b for a, b in product(run, part)}
            continue
        close(run)
        run = part or {""}
    close(run)
    return clauses


def build_trigram_index(docs: DataFrame, trigrams: Iterable[str], doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Posting lists (``trigram``, ``doc_key``) of the given lower-case trigrams over whole texts.

    Long lists are split over several files, each sorted by trigram, so that a
    search reads only the row groups of the trigrams it asks for.
    """
    folded = docs.select(document_key(doc_id, text).alias("doc_key"), F.lower(whole_text(text)).alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in sorted(trigrams)]))
    postings = folded.select("doc_key", F.explode(held).alias("trigram"))
    spread = postings.repartition("trigram", F.pmod("doc_key", F.lit(64)))
    return stored(spread.sortWithinPartitions("trigram", "doc_key"), "trigram-index")


def document_key(doc_id: str, text: str) -> Column:
    """Key of a row in the index. Two texts that happen to share one are merely both verified."""
    return F.xxhash64(F.col(doc_id).cast("string"), F.col(text))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``doc_key`` and the kinds whose trigram query its posting lists satisfy."""
    wanted = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
    held = index.where(F.col("trigram").isin(wanted)).groupBy("doc_key").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: Query) -> Column:
        def option_holds(option: frozenset[str]) -> Column:
            return reduce(lambda a, b: a & b, [F.array_contains("held", t) for t in sorted(option)])
        return reduce(lambda a, b: a & b, [reduce(lambda a, b: a | b, [option_holds(o) for o in sorted(clause, key=sorted)])
                                           for clause in query])
    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("doc_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _placed(rule: SecretRule, order: int, secrets: Column) -> Column:
    """Start and end (code points, end exclusive) of every match that is long enough.

    Matches and the gaps between them alternate, so the lengths before a match
    add up to its position. They are added per block of pieces and then within
    the block, as one running sum would copy all spans found so far at each match.
    """
    matches = F.regexp_extract_all(whole_text("text"), F.lit(rule.java_pattern), F.lit(0))
    parts = F.arrays_zip(F.split(whole_text("text"), rule.java_pattern, -1).alias("gap"), matches.alias("hit"),
                         secrets.alias("secret"))
    pieces = F.transform(parts, lambda p: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["hit"]), F.lit(0)).alias("hit"),
        F.coalesce(F.length(p["secret"]) >= rule.min_length, F.lit(False)).alias("keep")))

    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0), lambda done, p: done + p["gap"] + p["hit"])

    def blocks_of(all_pieces: Column) -> Column:
        last = F.floor((F.size(all_pieces) - 1) / PIECES_PER_BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(
            all_pieces, b * PIECES_PER_BLOCK + 1, F.lit(PIECES_PER_BLOCK)))

    def in_block(block: Column, before: Column) -> Column:
        begun = F.transform(block, lambda p, i: F.struct(
            F.when(p["keep"], before + total(F.slice(block, F.lit(1), i)) + p["gap"]).alias("start"), p["hit"].alias("hit")))
        return F.transform(F.filter(begun, lambda p: p["start"].isNotNull()), lambda p: F.struct(
            p["start"].alias("start"), F.lit(order).alias("kind_order"), (p["start"] + p["hit"]).alias("end"),
            F.lit(rule.kind).alias("kind")))

    def placed(blocks: Column) -> Column:
        return _bound(F.transform(blocks, total), lambda totals: F.flatten(F.transform(blocks, lambda block, b: _bound(
            F.aggregate(F.slice(totals, F.lit(1), b), F.lit(0), lambda done, n: done + n),
            lambda before: in_block(block, before)))))
    return _bound(_bound(pieces, blocks_of), placed)


def find_secrets(docs: DataFrame, rules: Iterable[SecretRule] = RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id`` and ``secrets``: all spans (start, kind_order, end, kind) of each document, by start, then rule.

    Matches of one kind do not overlap; spans of different kinds may. A null
    text is empty and has no spans. Repeated rows and null ids each keep their
    row; other columns are not read.
    """
    rules = list(rules)
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("doc_key", document_key("doc_id", "text"))
    if indexed:
        trigrams = {t for q in indexed.values() for clause in q for option in clause for t in option}
        found = candidates(build_trigram_index(docs, trigrams, doc_id, text), indexed)
        rows = rows.join(found, "doc_key", "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<string>")
    checked = rows.select("doc_id", "text", *[
        F.when(F.array_contains("kinds", r.kind) if r.kind in indexed else F.lit(True),
               F.regexp_extract_all(whole_text("text"), F.lit(r.java_pattern), F.lit(r.group)))
        .otherwise(none).alias(f"secret_{i}") for i, r in enumerate(rules)])
    spans = []
    for i, rule in enumerate(rules):
        long_enough = F.exists(f"secret_{i}", lambda s: F.length(s) >= rule.min_length)
        spans.append(F.when(long_enough, _placed(rule, i, F.col(f"secret_{i}")))
                     .otherwise(F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string>>")))
    return checked.select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

