"""A toxicity classifier: boosted trees over a few dense text features, with calibrated probabilities.

The features are densities of insults (a short fixed list and word starts
learned from labelled documents), how near they stand to a second-person word,
and rates of capitals, punctuation and disguised spellings. An isotonic fit on
documents that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import with_columns

INSULTS = ("clown", "disgusting", "dumb", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
SECOND_PERSON = frozenset(("you", "your", "yours", "yourself", "u", "du", "dich", "dir", "dein", "deine", "ihr",
                           "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "vosotros"))
FEATURES = ("insult_density", "insult_count", "learned_density", "learned_count", "strongest", "near_second_person",
            "capital_rate", "punctuation_rate", "disguised_rate", "log_words")
NEAR_WORDS = 5
STEM_CHARS = (4, 5, 6, 7)
MIN_STEM_DOCUMENTS = 4
MIN_LOG_ODDS = 1.6
CACHED_WORDS = 300_000
# Longer words, such as encoded data, are rated anew each time, so that the cache stays small.
MAX_CACHED_CHARS = 40

# Common stand-ins for letters in disguised spellings.
LOOKALIKES = str.maketrans("013457@$!", "oleastasi")
DISGUISED = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")
CAPITAL, PUNCTUATION = (np.isin(np.arange(256), list(chars)) for chars in
                        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?*#$%&@|"))


def stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_CHARS if len(word) >= n]


def learn_stems(texts: list[str], labels: np.ndarray) -> dict[str, float]:
    """Word starts much more frequent in toxic documents, with their smoothed log-odds."""
    found = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels):
        found[int(label)].update({s for w in set(text.lower().split()) for s in stems(w)})
    toxic, clean = max(labels.sum(), 1), max(len(labels) - labels.sum(), 1)
    odds = {s: np.log((n + 0.5) / toxic) - np.log((found[0][s] + 0.5) / clean)
            for s, n in found[1].items() if n >= MIN_STEM_DOCUMENTS}
    return {s: float(v) for s, v in odds.items() if v > MIN_LOG_ODDS}


class WordTraits(dict):
    """Per word, its learned weight, plus an imaginary part: 1 for a listed insult, 1000 for a disguised spelling."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> complex:
        if len(self) >= CACHED_WORDS:
            self.clear()
        lower = word.lower()
        disguised = DISGUISED.search(lower) is not None
        plain = lower.translate(LOOKALIKES) if disguised else lower
        insult = plain.strip(".,;:!?*#$%&\"'()|").startswith(INSULTS)
        weight = max((self.learned.get(s, 0.0) for s in stems(lower)), default=0.0)
        value = complex(weight, insult + 1000 * disguised)
        if len(word) <= MAX_CACHED_CHARS:
            self[word] = value
        return value


def text_features(text: str, traits: WordTraits) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all zero for one without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    found = np.array(list(map(traits.__getitem__, words)))
    insults, disguised = found.imag % 1000, found.imag >= 1000
    at = np.flatnonzero((insults > 0) | (found.real > 0))
    near = sum(any(w.lower().strip(".,!?") in SECOND_PERSON for w in words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1])
               for i in at)
    raw = np.frombuffer(text.encode(), np.uint8)
    return [insults.mean(), insults.sum(), found.real.mean(), float((found.real > 0).sum()), found.real.max(),
            near / len(words), CAPITAL[raw].mean(), PUNCTUATION[raw].mean(), disguised.mean(), np.log(len(words))]


@dataclass
class BoostedTrees:
    """Gradient-boosted trees of fixed depth on binned features, for the logistic loss."""

    rounds: int = 60
    depth: int = 3
    rate: float = 0.2
    bins: int = 32
    edges: list[np.ndarray] = field(default_factory=list)
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    base: float = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) for column in rows.T]
        binned = self._binned(rows)
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        margin = np.full(len(rows), self.base)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-margin))
            tree = self._grow(binned, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            margin += self._leaf_values(tree, binned)
        return self

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="left") for e, column in zip(self.edges, rows.T)], axis=1)

    def _grow(self, binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> tuple:
        """Split every node of a level at its best (feature, bin); nodes are numbered as in a heap."""
        inner = 2 ** self.depth - 1
        feature, cut = np.zeros(inner, int), np.full(inner, self.bins)
        node = np.zeros(len(binned), int)
        for parent in range(inner):
            rows = np.flatnonzero(node == parent)
            best = 1e-6
            for f in range(binned.shape[1]):
                g = np.bincount(binned[rows, f], gradient[rows], self.bins).cumsum()
                h = np.bincount(binned[rows, f], hessian[rows], self.bins).cumsum()
                gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                if gain.max() > best:
                    best, feature[parent], cut[parent] = gain.max(), f, int(gain.argmax())
            node[rows] = 2 * parent + 1 + (binned[rows, feature[parent]] > cut[parent])
        leaves = 2 ** self.depth
        total = np.bincount(node - inner, gradient, leaves)
        value = self.rate * total / (np.bincount(node - inner, hessian, leaves) + 1)
        return feature, cut, value

    def _leaf_values(self, tree: tuple, binned: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(binned), int)
        for _ in range(self.depth):
            node = 2 * node + 1 + (binned[np.arange(len(binned)), feature[node]] > cut[node])
        return value[node - len(feature)]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        binned = self._binned(rows)
        return sum((self._leaf_values(tree, binned) for tree in self.trees), np.full(len(rows), self.base))


def isotonic_fit(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: block midpoints and the rising share of label 1 in them."""
    order = np.argsort(values, kind="stable")
    blocks: list[list[float]] = []
    for value, label in zip(values[order], labels[order]):
        blocks.append([value, label, 1])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    table = np.array([[v / n, (s + 0.1) / (n + 0.5)] for v, s, n in blocks])
    return table[:, 0], np.maximum.accumulate(table[:, 1])


@dataclass
class ToxicityModel:
    learned: dict[str, float]
    trees: BoostedTrees
    knots: np.ndarray
    levels: np.ndarray

    def scores(self, texts: list[str], traits: WordTraits) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        rows = np.array([text_features(t, traits) for t in texts])
        return np.clip(np.interp(self.trees.margin(rows), self.knots, self.levels), 0, 1)


def train_toxicity_model(texts: list[str], labels: np.ndarray, folds: int = 4) -> ToxicityModel:
    """Fit stems, trees and calibration.

    A document's features use stems learned without its fold, and its margin for
    the calibration comes from trees fitted without it, so neither is flattered.
    Fewer texts than folds teach nothing: every score is then their share of
    toxic ones, 0 without any text.
    """
    if len(texts) < folds:
        nothing = BoostedTrees(edges=[np.zeros(0)] * len(FEATURES))
        return ToxicityModel({}, nothing, np.zeros(1), np.array([labels.mean() if len(texts) else 0.0]))
    fold = np.random.default_rng(7).permutation(len(texts)) % folds
    rows = np.zeros((len(texts), len(FEATURES)))
    for k in range(folds):
        rest = np.flatnonzero(fold != k)
        traits = WordTraits(learn_stems([texts[i] for i in rest], labels[rest]))
        for i in np.flatnonzero(fold == k):
            rows[i] = text_features(texts[i], traits)
    margins = np.zeros(len(texts))
    for k in range(folds):
        margins[fold == k] = BoostedTrees().fit(rows[fold != k], labels[fold != k]).margin(rows[fold == k])
    knots, levels = isotonic_fit(margins, labels)
    return ToxicityModel(learn_stems(texts, labels), BoostedTrees().fit(rows, labels), knots, levels)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Documents with ``score``, the calibrated probability that the whole text is toxic; null reads as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        traits = WordTraits(shared.value.learned)
        for batch in batches:
            yield pd.Series(shared.value.scores([t or "" for t in batch], traits), dtype="float64")
    return with_columns(docs, docs, {"score": score(F.col(text))})
