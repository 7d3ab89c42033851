"""From raw documents to packed training sequences, one written table per stage.

Every stage takes ``(spark, docs, root)`` and works on all rows that the stage
before it kept; ``root`` is the folder with the ``labels`` and ``benchmark``
tables. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.llm import decontamination, labelled, line_dedup, near_dedup, packing, quality_model
from transit_spark.llm.queries import TRAINING_ROWS
from transit_spark.llm.text import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier finds more likely bad than good."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    texts, marks = labelled.training_texts(docs, labels, "quality", F.lit(True), TRAINING_ROWS)
    scored = quality_model.score_quality(docs.select(F.struct("*").alias("row"), "text"),
                                         quality_model.train_quality_model(texts, marks))
    return scored.where("score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that a document of smaller id already holds, and recount the characters.

    A document of which no visible character remains was a copy of earlier ones
    and goes as a whole; one that was blank before stays.
    """
    kept = line_dedup.drop_repeated_lines(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.where(~emptied).select(*[new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing and rereading the table between them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
