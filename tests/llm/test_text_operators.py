"""Text operators on small tables built here. All texts, names and credentials are made up for the tests."""

import os
import pkgutil

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transit_spark.llm import (components, decontamination, labelled, licenses, line_dedup, near_dedup, packing,
                               quality_model, quality_rules, secrets, toxicity, warc)
from transit_spark.session import scratch_path

WORDS = [f"word{i}" for i in range(400)]
DOCS = "doc_id long, text string, n_hit string"


def test_benchmark_passages_are_marked_and_removed(spark):
    item = " ".join(WORDS[:15])
    docs = spark.createDataFrame([
        (1, "Start, " + item.upper().replace(" ", "; ") + " end", "x"), (2, " ".join(WORDS[:12]), "x"), (3, None, "x"),
        (None, "tiny item!", "x"), (None, "tiny item!", "x"), (5, "", "x")], DOCS)
    bench = spark.createDataFrame([(7, item), (8, "Tiny item"), (9, None), (10, "...")], "item_id long, text string")
    marked = decontamination.mark_contamination(docs, bench).collect()
    got = sorted(((r.doc_id or 0, r.n_words, len(r.hit_words), r.hit_items) for r in marked))
    assert got == [(0, 2, 2, ["8"]), (0, 2, 2, ["8"]), (1, 17, 15, ["7"]), (2, 12, 0, []), (3, 0, 0, []), (5, 0, 0, [])]
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 5]
    cut = {r.doc_id: r.text for r in decontamination.cut_passages(docs, bench).collect()}
    assert cut[1] == "Start, end" and cut[2] == " ".join(WORDS[:12]) and cut[3] is None
    assert decontamination.mark_contamination(docs, bench.limit(0)).where(F.size("hit_words") > 0).count() == 0


def test_trigram_queries_follow_the_patterns():
    query = secrets.trigram_query(secrets.BASE_RULES[1].pattern)
    assert query == [frozenset({frozenset({"aki", "kia"})})]
    assert secrets.trigram_query("[0-9a-f]+") == []


def test_secret_spans(spark):
    key = "AKIA" + "Q" * 16
    docs = spark.createDataFrame([(1, f"é Token = 'abcdef1' and {key}"), (2, "secret=token: abcdefgh"), (3, None),
                                  (4, "0123456789abcdef01234567 " * 2), (4, "AKIA1")], "doc_id long, text string")
    found = secrets.find_secrets(docs).select("doc_id", secrets.span_text(F.col("secrets")).alias("s")).collect()
    assert sorted((r.doc_id, r.s) for r in found) == [
        (1, "assign:2:18,access:24:44"), (2, ""), (3, ""), (4, ""), (4, "hex:0:24,hex:25:49")]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_text_with_very_many_secrets(spark):
    """The credentials are made up for the test; the work must grow no faster than their number."""
    n = 100_000
    docs = spark.createDataFrame([(1, "é token=abcdef1 tokens=x" * n)], "doc_id long, text string")
    spans = secrets.find_secrets(docs).selectExpr("explode(secrets) AS s").select("s.start", "s.end").collect()
    assert [tuple(s) for s in spans] == [(24 * i + 2, 24 * i + 15) for i in range(n)]


def test_binomial_tail_is_exact(spark):
    from math import comb
    rows = spark.createDataFrame([(50, 0), (50, 3), (5000, 10)], "n long, k long")
    for n, k, p in rows.select("n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.01)).collect():
        assert np.isclose(p, sum(comb(n, i) * 0.01 ** i * 0.99 ** (n - i) for i in range(k + 1)), rtol=1e-9)


def test_quality_rules_spare_good_documents(spark):
    good = [(i, " ".join(WORDS[i % 300:i % 300 + 40]), "en") for i in range(2500)]
    bad = [(i, " ".join(w + "###" for w in WORDS[:40]), "en") for i in range(2500, 2600)]
    docs = spark.createDataFrame(good + bad + [(None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 2500)) for i in range(0, 2600)], "doc_id long, quality int")
    features = quality_rules.text_features(docs)
    kept = {r.doc_id: r.kept for r in quality_rules.apply_rules(
        features, quality_rules.choose_cutoffs(features, labels)).collect()}
    assert all(kept[i] for i in range(2500)) and not any(kept[i] for i in range(2500, 2600)) and kept[None] is False
    # Too few labelled documents prove nothing, so the learned rules reject nothing.
    few = quality_rules.choose_cutoffs(features, labels.where("doc_id < 20"))
    assert quality_rules.apply_rules(features, few).where("doc_id >= 2500 and not kept").count() == 0


def test_quality_rules_learn_from_a_few_hundred_documents(spark):
    # Made-up texts: 300 labelled good ones in a rare language, and bad ones full of marks.
    good = [(i, " ".join(WORDS[i:i + 40]), "fi") for i in range(300)]
    bad = [(i, " ".join(w + mark for w in WORDS[:40]), "fi") for i, mark in ((300, "###"), (301, "!!!"))]
    features = quality_rules.text_features(spark.createDataFrame(good + bad, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    verdicts = quality_rules.apply_rules(features, quality_rules.choose_cutoffs(features, labels))
    assert sorted(r.doc_id for r in verdicts.where("not kept").collect()) == [300, 301]


def test_repeated_lines_stay_in_the_smallest_document(spark):
    docs = spark.createDataFrame([
        (3, "A shared LINE here\nown line of three", "x"), (1, "  a shared line here\nshort\na shared line here", "x"),
        (2, "short\nA shared line here\t", "x"), (2, "short\nA shared line here\t", "x"), (None, None, "x"),
        (None, "own line of three", "x")], "doc_id long, text string, n_lines string")
    got = sorted((r.doc_id or 99, r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert got == [(1, 3, 0, "  a shared line here\nshort\na shared line here"), (2, 2, 1, "short"), (2, 2, 1, "short"),
                   (3, 2, 1, "own line of three"), (99, 1, 0, ""), (99, 1, 1, "")]


def test_pieces_fill_sequences_under_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    limit = packing.Capacity(tokens=100, documents=4, attention=6000)
    lengths[lengths > 77] = 77
    bins, offsets = packing.vector_best_fit(lengths, limit)
    for b in range(bins.max() + 1):
        inside = np.flatnonzero(bins == b)
        inside = inside[np.argsort(offsets[inside])]
        assert 0 < len(inside) <= 4 and (lengths[inside] ** 2).sum() <= 6000 and lengths[inside].sum() <= 100
        assert (offsets[inside] == np.concatenate([[0], lengths[inside].cumsum()[:-1]])).all()


def test_near_duplicates_match_all_pairs(spark):
    random = np.random.default_rng(5)
    rows = [(0, None), (1, ""), (2, "Two words"), (3, "two WORDS"), (None, "two words")]
    for i in range(4, 60):
        words = list(WORDS[(i % 4) * 90:(i % 4) * 90 + 80])
        for at in random.integers(0, 80, i % 7):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    hashes = near_dedup.WordHashes()
    sets = {i: set(near_dedup.shingle_set(t or "", hashes).tolist()) for i, t in rows}
    group = {i: i for i in sets if i is not None}
    for a in group:
        for b in group:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_texts in (1000, 5):
        found = near_dedup.near_duplicates(docs, block_texts=block_texts).collect()
        assert {r.doc: r.component for r in found} == group | {None: 2}
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(group.values())) + 1


def test_weakly_similar_texts_are_not_compared(spark):
    # Each text shares about half of its shingles with the next one, so bands link all of them in a chain.
    rows = [(i, " ".join(f"chain{at}" for at in range(i * 30, i * 30 + 100))) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, rows[7][1] + " more")], "doc_id long, text string")
    words = near_dedup.WordHashes()
    least = [near_dedup.minima(near_dedup.shingle_set(text, words)) for _, text in rows]
    keys = [set(near_dedup.band_keys(one).tolist()) for one in least]
    assert sum(bool(a & b) for a, b in zip(keys, keys[1:])) > 100
    links = near_dedup.link_signatures(np.stack([near_dedup.packed_bits(one) for one in least]))
    assert len(links) < 100
    got = {r.doc: r.component for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: i for i, _ in rows} | {900: 7}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None),
                                   (None, "u", "<p>é</p>"), (4, "u", "\r\n\r\nbody")], "page_id long, url string, html string")
    index = warc.write_archives(pages, scratch_path(spark, "test-archives"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("response", None), None: ("revisit", "2"),
        "4": ("response", None)}
    assert bytes(got["2"].payload).decode() == "<p>é</p>" and bytes(got["4"].payload) == b"\r\n\r\nbody"
    assert got["1"].payload_bytes == 9 and bytes(got["3"].payload) == b""
    bundle = index.first()["bundle"]
    frames = {r.frame: r.frame_bytes for r in index.where(F.col("bundle") == bundle).collect()}
    assert [size for size, _ in warc.read_seek_table(bundle)] == [frames[i] for i in sorted(frames)]


def test_licences_come_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        (1, "LICENSE", "Released under the MIT License."), (2, "a/LICENSE.txt", "x\nLicensed under CC BY-NC 4.0."),
        (3, "a/b/code.py", "nothing"), (4, "c/code.py", None), (5, "a/own.py", "Licensed under the Apache License, Version 2.0."),
        (6, None, "nothing")], "id long, path string, text string")
    got = {r.id: (r.license, r.origin, r.directory) for r in licenses.scan_licenses(files, "id").collect()}
    assert got == {1: ("MIT", "own", ""), 2: ("CC-BY-NC-4.0", "own", "a/"), 3: ("CC-BY-NC-4.0", "inherited", "a/"),
                   4: ("MIT", "inherited", ""), 5: ("Apache-2.0", "own", "a/"), 6: (None, None, None)}


def test_licences_are_found_in_whole_texts_and_headers():
    matcher = licenses.LicenseMatcher({"": 9.0, "the": 1.5, "with": 2.0, "under": 4.0, "of": 1.5, "and": 1.5, "to": 1.5})
    for name in ("MIT", "Apache-2.0", "GPL-3.0", "BSD-3-Clause", "MPL-2.0"):
        text = pkgutil.get_data("transit_spark.llm", f"license_texts/{name}.txt").decode()
        assert matcher.match("Copyright (c) 2024 Jane Doe\n\n" + text)[0] == name
    header = """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation, either version 3 of the License, or"""
    assert matcher.match(header)[0] == "GPL-3.0"
    assert matcher.match("// Copyright (c) 2024 Jane Doe. Licensed under the MIT License.") == ("MIT", 1.0)
    assert matcher.match("It works with the MIT License and permission of the owner.") == (None, None)


def test_relatives_of_a_licence_are_told_apart():
    matcher = licenses.LicenseMatcher({"": 9.0})
    for notice, name in {
            "This program is free software under the GNU General Public License version 2.": "GPL-2.0",
            "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
            "Licensed under the GNU Lesser General Public License v3.0": "LGPL-3.0",
            "Licensed under the GNU Library General Public License version 2": None,
            "Licensed under the GNU Affero General Public License version 3": "AGPL-3.0",
            "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-ND 4.0.": None}.items():
        assert matcher.match(notice)[0] == name, notice
    for name in ("GPL-2.0", "LGPL-2.1", "LGPL-3.0", "CC-BY-SA-4.0"):
        assert matcher.match(pkgutil.get_data("transit_spark.llm", f"license_texts/{name}.txt").decode())[0] == name
    bsd = pkgutil.get_data("transit_spark.llm", "license_texts/BSD-3-Clause.txt").decode()
    two_clauses = bsd[:bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE"):]
    assert matcher.match(bsd)[0] == "BSD-3-Clause" and matcher.match(two_clauses)[0] == "BSD-2-Clause"


def test_classifiers_separate_held_out_documents(spark):
    random = np.random.default_rng(3)
    texts, marks = [], []
    for i in range(400):
        words = list(random.choice(WORDS, 60))
        if i % 4 == 0:
            words[10:13] = ["you", "idiot", "scum"]
        texts.append(" ".join(words))
        marks.append(float(i % 4 == 0))
    marks = np.array(marks)
    model = toxicity.train_toxicity_model(texts[:300], marks[:300])
    docs = spark.createDataFrame([(i, texts[i]) for i in range(300, 400)] + [(None, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.3) == bool(marks[i]) for i in range(300, 400)) and 0 <= scores[None] <= 1
    shouted = [t.upper() + " !!" if m else t for t, m in zip(texts, marks)]
    quality = quality_model.train_quality_model(shouted[:300], 1 - marks[:300])
    assert all((quality.scorer().score(shouted[i]) < 0.5) == bool(marks[i]) for i in range(300, 400))


def test_quality_of_a_text_without_blanks_depends_on_all_of_it():
    # Made-up texts of one long word each, alike in their first 60 characters.
    texts = ["漢字" * 30 + ending * 30 for ending in ("良い", "悪い")] * 20
    model = quality_model.train_quality_model(texts, np.array([1.0, 0.0] * 20))
    unseen = ["漢字" * 30 + ending * 29 for ending in ("良い", "悪い")]
    good, bad = map(model.scorer().score, unseen)
    assert good > 0.5 > bad


def test_training_rows_ignore_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, 1), (3, 1)], "doc_id long, quality int")
    texts, marks = labelled.training_texts(docs, labels, "quality", F.lit(True), 10)
    assert texts == ["a", ""] and marks.tolist() == [0, 1]


def test_token_pieces_equal_the_tokenizer_on_odd_words(spark):
    # Made-up words: stops, contractions, capitals, accents (composed and not), other scripts, control characters.
    texts = ["Hello, WORLD!? don't l'été... a.b (see), x).", "Ünï été Σίσυφος ΟΔΟΣ İstanbul ǅ", "漢字, かな; 12,5 3rd²",
             "a\0b\tc d\r\ne f", "", None, "word " * 3000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found: dict[int, bytes] = {}
    for row in packing.token_pieces(docs, path).orderBy("doc_id", "piece").collect():
        assert row.start == len(found.get(row.doc_id, b"")) // 4 and row.length == len(row.ids) // 4 <= 2048
        found[row.doc_id] = found.get(row.doc_id, b"") + bytes(row.ids)
    whole = Tokenizer.from_file(path)
    assert found == {n: np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
                     for n, text in enumerate(texts)}
