"""Stages of the corpus pipeline on tables with unusual columns and rows, all made up for the tests."""

import os

import numpy as np
import pytest

import corpus_pipeline
from transit_spark.llm import toxicity
from transit_spark.session import scratch_path

DOCS = ("doc_id long, text string, lang string, source string, n_chars int, label string, n_words string, n_lines string, "
        "score string, key string, words string, hit_words string")
LINES = [f"This is made-up line number {i} of some length" for i in range(30)]
ITEM = " ".join(f"question{i}" for i in range(20))


def document(doc_id, text):
    return (doc_id, text, "en", "web", len(text or ""), *[f"own {i}" for i in range(7)])


@pytest.fixture(scope="module")
def root(spark):
    folder = scratch_path(spark, "corpus")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([("q", ITEM)], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_stages_keep_all_columns_whatever_their_names(spark, root):
    good = [document(i, " ".join(LINES[i % 20:i % 20 + 5])) for i in range(1, 40, 2)]
    bad = [document(i, "## $$ buy || now " * 9) for i in range(0, 40, 2)]
    docs = spark.createDataFrame([*good, *bad, document(50, ITEM), document(None, None)], DOCS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, root)
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert rows and all(tuple(r)[5:] == tuple(f"own {i}" for i in range(7)) for r in rows), name
        assert stage(spark, docs.limit(0), root).count() == 0, name
    assert 50 not in {r.doc_id for r in rows}


def test_copies_leave_no_remains(spark, root):
    whole = "\n".join(LINES[:10])
    texts = {1: whole, 2: whole, 3: whole + "\n" + LINES[11], 4: "", 5: None, 6: "\n".join(LINES[20:])}
    docs = spark.createDataFrame([document(i, text) for i, text in texts.items()], DOCS)
    left = {r.doc_id: r for r in corpus_pipeline.drop_repeated_lines(spark, docs, root).collect()}
    assert left.keys() == {1, 3, 4, 5, 6} and left[1].text == whole
    assert left[3].text == LINES[11] and left[3].n_chars == len(LINES[11])


def test_toxicity_without_labels_is_constant(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [1.0], [0.0, 1.0]):
        model = toxicity.train_toxicity_model(["made up"] * len(labels), np.array(labels))
        scores = {r.score for r in toxicity.score_toxicity(docs, model).collect()}
        assert scores == {sum(labels) / max(len(labels), 1)}
