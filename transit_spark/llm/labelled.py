"""Bounded, repeatable training samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import whole_text


def id_remainder(doc_id: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int,
                   doc_id: str = "doc_id", text: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``max_rows`` labelled documents chosen by a hash of their id.

    ``usable`` decides from the id which labels may be learned. Rows that repeat
    an id or disagree about it count once, with the smaller label.
    """
    chosen = (labels.where(usable & F.col(label).isNotNull())
              .groupBy(F.col(doc_id).alias("labelled_id")).agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    # The sample has at most max_rows narrow rows, so it can always be broadcast.
    texts = docs.select(F.col(doc_id).alias("text_id"), whole_text(text).alias("text"))
    rows = (texts.join(F.broadcast(chosen), F.col("text_id") == F.col("labelled_id"))
            .groupBy("labelled_id").agg(F.max(F.struct("text", "label")).alias("row"))
            .select("labelled_id", "row.text", "row.label").collect())
    rows.sort(key=lambda r: r["labelled_id"])
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], dtype=np.float64)
