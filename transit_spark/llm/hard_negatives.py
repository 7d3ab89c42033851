"""Mining hard negatives: rows of another label that score almost as high as an anchor's best rows of its own label.

Vectors become whole numbers, and a score is their exact inner product. It is
computed in residues: the matrices modulo several small primes are multiplied in
float32, where every sum stays exact, and the Chinese remainder theorem gives
the signed score back. Anchors and rows meet block by block, so no task holds
more than one block of each.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transit_spark.llm.text import stored

# Primes below 256: their centred residues are at most 125, so sums of 1024 products stay below 2^24.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
EXACT_TERMS = 1024
ROW_BLOCK = 65_536
ANCHOR_BLOCK = 8_192
# Scores held at once within a task.
TILE_SCORES = 1 << 22
NONE = np.iinfo(np.int64).min
BLOCK = ["row_block", "anchor_block"]


def primes_for(bound: int) -> tuple[int, ...]:
    """As many primes as tell apart all whole numbers from ``-bound`` to ``bound``, three at least."""
    for n in range(3, len(PRIMES) + 1):
        if prod(PRIMES[:n]) > 2 * bound:
            return PRIMES[:n]
    raise ValueError("vector components are too large for exact scores")


def residues(values: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """The matrix modulo every prime, as float32 numbers around zero."""
    return [((values + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Signed inner products of all rows of two matrices given by their residues."""
    score, modulus = np.int64(0), 1
    for a, b, p in zip(left, right, primes):
        product = np.int64(0)
        for low in range(0, max(a.shape[1], 1), EXACT_TERMS):
            product = product + (a[:, low:low + EXACT_TERMS] @ b[:, low:low + EXACT_TERMS].T).astype(np.int64)
        score = score + modulus * ((product - score) * pow(modulus, -1, p) % p)
        modulus *= p
    return np.where(score > modulus // 2, score - modulus, score)


def whole_vectors(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """Components as ``floor(scale * x)``; a shorter vector counts as ending in zeros."""
    lists = column.combine_chunks()
    values = np.zeros((len(lists), width))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    values = np.floor(scale * values)
    if np.abs(values).max(initial=0) >= 2 ** 30:
        raise ValueError("vector components are too large for exact scores")
    return values.astype(np.int64)


class ScoreBlock:
    """Scores of a block of anchors against a block of rows, in tiles of whole anchors.

    A score and its row share one number (``key``) that is larger for higher
    scores and, among equal ones, for smaller ids.
    """

    def __init__(self, anchors: pa.Table, rows: pa.Table, scale: int, tile_scores: int):
        self.anchors, self.rows, self.tile_scores = anchors, rows.sort_by("id"), tile_scores
        width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (anchors, rows))
        left, right = (whole_vectors(t["vector"], scale, width) for t in (self.anchors, self.rows))
        longest = [int((m.astype(float) ** 2).sum(axis=1).max()) + 1 for m in (left, right)]
        self.primes = primes_for(ceil((longest[0] * longest[1]) ** 0.5) + 1)
        self.left, self.right = residues(left, self.primes), residues(right, self.primes)
        codes = pa.chunked_array([*anchors["label"].chunks, *self.rows["label"].chunks]).combine_chunks()
        codes = codes.dictionary_encode().indices.to_numpy()
        self.anchor_labels, self.row_labels = codes[:len(anchors)], codes[len(anchors):]

    def tiles(self):
        """Positions of anchors, their keys for all rows, and whether the labels agree."""
        n = self.rows.num_rows
        step = max(1, self.tile_scores // n)
        for low in range(0, self.anchors.num_rows, step):
            at = np.arange(low, min(low + step, self.anchors.num_rows))
            scores = exact_scores([m[at] for m in self.left], self.right, self.primes)
            yield at, scores * n + np.arange(n - 1, -1, -1), self.anchor_labels[at, None] == self.row_labels

    def best(self, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tile row, row of the block and score of the ``k`` largest keys of every anchor, ``NONE`` left out."""
        n = self.rows.num_rows
        top = np.partition(keys, n - k, axis=1)[:, n - k:] if k < n else keys
        anchor, place = np.nonzero(top != NONE)
        score, back = np.divmod(top[anchor, place], n)
        return anchor, n - 1 - back, score


def _blocked(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
    """Rows dealt to blocks by their id and copied once to every block of the other side."""
    # New names for the columns, as both sides come from one table.
    return side.select(*[F.col(name).alias(name) for name in side.columns], F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
                       F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)).groupBy(*BLOCK)


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", tile_scores: int = TILE_SCORES) -> DataFrame:
    """The best ``negatives`` of every anchor and each of its best ``positives``.

    A positive is another row of the anchor's label; a negative has another label
    and a score between ``least_percent`` of the positive's and the positive's own.
    Higher scores come first, equal ones by smaller id. ``is_anchor`` tells from an
    id whether its row is an anchor. A task holds ``tile_scores`` scores at a time.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id, a label or a
    vector, or with a null or non-finite component, take no part; rows that repeat
    an id count as one, that of the smallest label and vector. An empty table, or
    one without negatives in range, gives no rows. Components of 2^30 or more after
    scaling stop the job, as their scores would not be exact.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
              .groupBy(F.col(vec_id).alias("id")).agg(F.min(F.struct(F.col(label).alias("label"),
                                                                     F.col(vector).alias("vector"))).alias("row")))
    rows = stored(usable.select("id", "row.*", F.coalesce(is_anchor(F.col("id")), F.lit(False)).alias("is_anchor")),
                  "vectors")
    counts = rows.agg(F.count("id").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_blocks = max(ceil(counts["rows"] / ROW_BLOCK), spread)
    anchor_blocks = max(ceil(counts["anchors"] / ANCHOR_BLOCK), 1)
    anchors = rows.where("is_anchor").drop("is_anchor")
    others = _blocked(rows.drop("is_anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks)
    id_type = rows.schema["id"].dataType

    def nearest(anchor_part: pa.Table, row_part: pa.Table) -> pa.Table:
        found = []
        if anchor_part.num_rows and row_part.num_rows:
            block = ScoreBlock(anchor_part, row_part, scale, tile_scores)
            for at, keys, same in block.tiles():
                same &= block.anchors["id"].to_numpy()[at, None] != block.rows["id"].to_numpy()
                anchor, row, score = block.best(np.where(same, keys, NONE), positives)
                found.append([block.anchors["id"].take(at[anchor]), block.rows["id"].take(row), pa.array(score)])
        return _table(found, near_schema)

    near_schema = T.StructType([T.StructField("anchor_id", id_type), T.StructField("positive_id", id_type),
                                T.StructField("positive_score", T.LongType())])
    near = (_blocked(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
            .cogroup(others).applyInArrow(nearest, near_schema))
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    goals = stored(best.groupBy(F.col("anchor_id").alias("id"))
                     .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("targets")), "positives")

    def window(anchor_part: pa.Table, row_part: pa.Table) -> pa.Table:
        found = []
        if anchor_part.num_rows and row_part.num_rows:
            block = ScoreBlock(anchor_part, row_part, scale, tile_scores)
            n = row_part.num_rows
            targets = block.anchors["targets"].combine_chunks()
            owner = pc.list_parent_indices(targets).to_numpy()
            target_id, target = pc.struct_field(targets.flatten(), 0), pc.struct_field(targets.flatten(), 1).to_numpy()
            low = -(-target * least_percent // 100)
            for at, keys, same in block.tiles():
                keys = np.where(same, NONE, keys)
                # The targets of these anchors, one row of keys each, a few at a time.
                for part in np.array_split(np.flatnonzero((owner >= at[0]) & (owner <= at[-1])), positives):
                    if len(part):
                        own = keys[owner[part] - at[0]]
                        inside = (own >= (low[part] * n)[:, None]) & (own < ((target[part] + 1) * n)[:, None])
                        one, row, score = block.best(np.where(inside, own, NONE), negatives)
                        picked = part[one]
                        found.append([block.anchors["id"].take(owner[picked]), target_id.take(picked),
                                      pa.array(target[picked]), block.rows["id"].take(row), pa.array(score)])
        return _table(found, hard_schema)

    hard_schema = T.StructType([*near_schema.fields, T.StructField("negative_id", id_type),
                                T.StructField("negative_score", T.LongType())])
    hard = (_blocked(anchors.join(goals, "id"), "anchor_block", anchor_blocks, "row_block", row_blocks)
            .cogroup(others).applyInArrow(window, hard_schema))
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first(found: DataFrame, group: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """The ``k`` highest scores of every group over all blocks, ranked from 1."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(row_id))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _table(found: list[list], schema: T.StructType) -> pa.Table:
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    parts = [pa.table(columns, names=schema.names).cast(arrow) for columns in found]
    return pa.concat_tables(parts) if parts else arrow.empty_table()
