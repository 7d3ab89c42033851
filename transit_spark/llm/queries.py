"""Corpus jobs over a folder of tables: each applies one text operator to a whole table and returns a digest of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.llm import (centroids, decontamination, labelled, line_dedup, near_dedup, packing, quality_model,
                               quality_rules, secrets, token_files, toxicity, warc)
from transit_spark.session import scratch_path

# Labelled documents that a classifier is trained on at most.
TRAINING_ROWS = 4000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and whether they are a twentieth of it or more."""
    marked = decontamination.mark_contamination(
        _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return marked.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                         F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                         decontamination.is_contaminated().alias("contaminated"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts and digest of the base kinds, and the spans of all kinds."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in base]
    spans = secrets.span_text(F.filter("secrets", lambda s: s["kind"].isin(*base)))
    return found.select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the fixed and the risk-controlled rules keep it."""
    features = quality_rules.stored(quality_rules.text_features(_table(spark, root, "documents")), "text-features")
    cutoffs = quality_rules.choose_cutoffs(features, _table(spark, root, "labels"))
    return quality_rules.apply_rules(features, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and after dropping those that an earlier document holds, with a digest of the remaining text."""
    kept = line_dedup.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a classifier trained on two thirds of the labelled ids."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    remainder = labelled.id_remainder("doc_id", 3)
    texts, marks = labelled.training_texts(docs, _table(spark, root, "labels"), "quality", remainder != 1, TRAINING_ROWS)
    scored = quality_model.score_quality(docs, quality_model.train_quality_model(texts, marks))
    return scored.select("doc_id", (remainder == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity probability of every document by a classifier trained on three quarters of the labelled ids."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    remainder = labelled.id_remainder("doc_id", 4)
    texts, marks = labelled.training_texts(docs, _table(spark, root, "labels"), "toxic", remainder != 2, TRAINING_ROWS)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(texts, marks))
    return scored.select("doc_id", (remainder == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every token piece of every document in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, root, "documents"), tokenizer)
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(light)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to, and whether it stands for its group."""
    return near_dedup.near_duplicates(_table(spark, root, "documents")).select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("doc").eqNullSafe(F.col("component")).alias("kept"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in seekable bundles and return what reading them back gives."""
    index = warc.write_archives(_table(spark, root, "pages"), scratch_path(spark, "archives"))
    return warc.read_records(index, with_payload=False).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, its distance from the centroid, and a digest of the centroid."""
    placed = centroids.cluster_vectors(_table(spark, root, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as sequence files and return what reading them back gives."""
    docs = _table(spark, root, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, tokenizer, scratch_path(spark, "token-files"))
    return token_files.read_token_files(manifest, docs.schema["doc_id"].dataType).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
