"""Vector search, clustering and token files against plain versions. All rows are made up for the tests."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transit_spark.llm import centroids, hard_negatives, token_files
from transit_spark.session import scratch_path

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def made_up_vectors(n: int, width: int, seed: int) -> list[tuple]:
    numbers = np.random.default_rng(seed).normal(size=(n, width)).round(1) / 4
    rows = [(i, row.tolist(), i % 3, "x") for i, row in enumerate(numbers)]
    # Ties, and rows that take no part.
    rows[7] = (7, rows[3][1], 1, "x")
    odd = [(n, None, 1, "x"), (n + 1, [float("nan")] * width, 1, "x"), (n + 2, [None] * width, 2, "x"),
           (n + 3, [float("-inf")] * width, 0, "x")]
    return rows + odd


def test_residues_give_exact_products():
    rng = np.random.default_rng(5)
    for width, size in ((3, 200), (1500, 100), (64, 2 ** 20)):
        left, right = rng.integers(-size, size, (5, width)), rng.integers(-size, size, (7, width))
        want = left @ right.T
        primes = hard_negatives.primes_for(int(np.abs(want).max()))
        got = hard_negatives.exact_scores(*(hard_negatives.residues(m, primes) for m in (left, right)), primes)
        assert (got == want).all()
    with pytest.raises(ValueError):
        hard_negatives.primes_for(2 ** 63)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 4)
    rows = made_up_vectors(150, 6, 1)
    table = spark.createDataFrame([*rows, rows[10], (200, rows[5][1], None, "x"), (None, rows[5][1], 1, "x")], VECTORS)
    got = hard_negatives.hard_negatives(table, lambda i: i % 10 == 0, tile_scores=50).collect()
    whole = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label, _ in rows[:150]]
    want = []
    for anchor, vector, label in whole[::10]:
        scores = sorted((-int(vector @ v), i, other) for i, v, other in whole if i != anchor)
        for best, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and -80 * best <= -100 * s[0] <= -100 * best][:5]
            want += [(anchor, positive, rank, i, -best, -s) for rank, (s, i, _) in enumerate(near, 1)]
    assert want and sorted(map(tuple, got)) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), lambda i: i % 10 == 0).count() == 0


def test_clusters_match_all_distances(spark):
    rows = made_up_vectors(120, 5, 2)
    table = spark.createDataFrame([*rows, (500, [1.0], 1, "x"), rows[9]], VECTORS)
    got = centroids.cluster_vectors(table, clusters=6, dimensions=5).collect()
    kept = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, *_ in [*rows[:120], rows[9]]]
    points = np.array([v for _, v in kept])
    first = sorted({i for i, _ in kept}, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:6]
    centres = np.array([dict(kept)[i] for i in first])
    for moves in range(4):
        distance = ((points[:, None] - centres) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if moves < 3:
            centres = np.array([points[near == c].sum(axis=0) // (near == c).sum() if (near == c).any() else centres[c]
                                for c in range(6)])
    least = distance.min(axis=1)
    want = [(i, c, d, least[near == c].sum(), least.sum(), centres[c].tolist()) for (i, _), c, d in zip(kept, near, least)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert centroids.cluster_vectors(table.limit(0)).count() == 0
    assert {r.distance for r in centroids.cluster_vectors(table.where("vec_id < 3"), dimensions=5).collect()} == {0}


def test_orchard_search_of_equal_centroids():
    centres = np.array([[0, 0], [4, 0], [4, 0], [2, 2]])
    near, distance = centroids.Neighbours(centres).nearest(np.array([[4, 0], [2, 0], [2, 2], [100, 0]]))
    assert near.tolist() == [1, 0, 3, 1] and distance.tolist() == [0, 4, 0, 96 ** 2]


def test_token_files_round_trip(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {5: "A text, with  blanks \n\n and 'quotes'!", 1: "", 2: None, 9: "词" * 3000, 3: "long words " * 900,
             4: "<|endoftext|> # \x00"}
    rows = [(i, text, "x") for i, text in texts.items()] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    manifest = token_files.write_token_files(docs, tokenizer, scratch_path(spark, "files"), length=100,
                                            batch_sequences=2)
    got = token_files.read_token_files(manifest).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 2, 3, 3, 3, 4, 5, 9]
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    seen, at = [], 0
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens) == (at, len(ids)) and ids[-1] == 2
        at += len(ids)
        seen.append((row.doc_id, ids[:-1]))
    want = [(i, plain.encode(text or "", add_special_tokens=False).ids) for i, text, _ in rows]
    assert sorted(seen, key=str) == sorted(want, key=str)
    # Every sequence can be read on its own, and the unmasked ones join up to the whole.
    joined = []
    for file in manifest.orderBy("first_token").collect():
        sequences = token_files.SequenceFile(file.path)
        assert file.n_tokens <= len(sequences) * 100 < file.n_tokens + 100
        joined += [i for ids, mask in (sequences[n] for n in range(len(sequences))) for i in ids[mask].tolist()]
    assert joined == [i for row in got for i in np.frombuffer(row.ids, "<u4").tolist()]
    empty = token_files.write_token_files(docs.limit(0), tokenizer, scratch_path(spark, "files"))
    assert token_files.read_token_files(empty).count() == 0
