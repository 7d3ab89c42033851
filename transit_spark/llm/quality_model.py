"""A document quality classifier on averaged subword embeddings.

Every word stands for itself and its character n-grams, all hashed into one
table of learned vectors; a word pair that repeats one word shares a vector. A document is the average of its vectors, and a
softmax layer turns that into class probabilities. Both are trained together by
stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import with_columns

BUCKETS = 1 << 17
DIMENSIONS = 8
NGRAMS = (3, 4)
CACHED_WORDS = 300_000
# Longer words, such as texts without blanks, hardly ever return and would fill the cache.
MAX_CACHED_CHARS = 40
# Stands for any word that follows itself; no text word holds a blank.
REPEATED = b"= ="


def subword_grams(word: str) -> list[bytes]:
    """The character n-grams of a whole word with marked ends."""
    marked = f"<{word}>".encode()
    return [marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]


def subword_buckets(word: str) -> list[int]:
    return [crc32(part) % BUCKETS for part in (word.encode(), *subword_grams(word))]


@dataclass
class QualityModel:
    """The trained layers, folded into one weight per bucket.

    Averaging and the softmax's class difference are both linear in the vectors,
    so the weight is the vector's contribution to the log-odds of class 1.
    """

    weights: np.ndarray
    bias: float

    def scorer(self) -> WordWeights:
        return WordWeights(self)


class GramWeights(dict):
    """Weight of a hashed n-gram, looked up once per distinct n-gram."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, gram: bytes) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[gram] = value = float(self.weights[crc32(gram) % BUCKETS])
        return value


class WordWeights(dict):
    """Summed weight and number of buckets per word, computed when a word is first seen."""

    def __init__(self, model: QualityModel):
        super().__init__()
        self.model = model
        self.grams = GramWeights(model.weights)

    def __missing__(self, word: str) -> complex:
        if len(self) >= CACHED_WORDS:
            self.clear()
        grams = subword_grams(word)
        own = float(self.model.weights[crc32(word.encode()) % BUCKETS])
        # One complex number carries the sum and the count, so that a text needs a single pass.
        value = complex(own + sum(map(self.grams.__getitem__, grams)), 1 + len(grams))
        if len(word) <= MAX_CACHED_CHARS:
            self[word] = value
        return value

    def score(self, text: str) -> float:
        """Probability of class 1; a text without words has the score of the bias alone."""
        words = text.split()
        repeats = sum(map(eq, words, words[1:]))
        total = sum(map(self.__getitem__, words)) + repeats * complex(self.grams[REPEATED], 1)
        mean = total.real / total.imag if total else 0.0
        return float(1 / (1 + np.exp(-(mean + self.model.bias))))


def train_quality_model(texts: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 0.5,
                        seed: int = 7) -> QualityModel:
    """Fit vectors and softmax by one-document steps with a falling learning rate."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    bags = []
    for text in texts:
        words = text.split()
        counts = Counter({crc32(REPEATED) % BUCKETS: sum(map(eq, words, words[1:]))})
        for word, times in Counter(words).items():
            for bucket in subword_buckets(word):
                counts[bucket] += times
        share = np.fromiter(counts.values(), np.float32, len(counts))
        bags.append((np.fromiter(counts, np.int32, len(counts)), share / max(share.sum(), 1)))
    steps = epochs * len(bags)
    for step in range(steps):
        if step % len(bags) == 0:
            order = random.permutation(len(bags))
        which = order[step % len(bags)]
        buckets, share = bags[which]
        document = share @ vectors[buckets]
        logits = document @ output + bias
        odds = np.exp(logits - logits.max())
        error = odds / odds.sum()
        error[int(labels[which])] -= 1
        pace = rate * (1 - step / steps)
        # A document's gradient spreads over many buckets; scaling by their number keeps steps of like size.
        vectors[buckets] -= pace * np.outer(share * min(len(share), 200), output @ error)
        output -= pace * np.outer(document, error)
        bias -= pace * 0.1 * error
    folded = vectors @ (output[:, 1] - output[:, 0])
    return QualityModel(folded.astype(np.float64), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Documents with ``score``, the probability of good quality of the whole text; null reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for batch in batches:
            yield pd.Series([scorer.score(t or "") for t in batch], dtype="float64")
    return with_columns(docs, docs, {"score": score(F.col(text))})
