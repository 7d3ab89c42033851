"""Packing tokenised documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths). Pieces are placed largest first into the open
sequence that the piece fills best under all three.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 2048
# Pieces packed together; a part ends with a few open sequences, so larger parts waste less and cost more time.
PART_PIECES = 20_000
CACHED_WORDS = 400_000
CACHED_CHARS = 20_000_000
WORD_END = "\0"


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence and the weight of each in the choice; None sets no limit beyond the tokens'."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


class WordTokens:
    """Token ids of blank-separated words as little-endian 32-bit numbers, for lower-casing BPE tokenizers that drop
    white space and mark word ends.

    Rare words come and go while common ones recur, so known words are kept in
    two generations: when the recent one is full it becomes the older one, and
    words met again move back.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.merges = word_merges(vocabulary)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[rank for token, rank in vocabulary.items() if token.endswith("</w>")]] = True
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token bytes of every text; each different word of ``texts`` is looked up once."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        uses = words.flatten().dictionary_encode()
        codes = pa.array(self.codes(uses.dictionary.to_pylist()), pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, codes.take(uses.indices)), b"")

    def codes(self, words: list[str]) -> list[bytes]:
        """Token bytes of different words."""
        if len(self.recent) > CACHED_WORDS or self.chars > CACHED_CHARS:
            self.older, self.recent, self.chars = self.recent, {}, 0
        parts = {word: self.parts(word) for word in words if word not in self.recent and not self.recall(word)}
        self.chars += sum(map(len, parts))
        self.learn([part for part in set(chain.from_iterable(parts.values())) if not self.recall(part)])
        for word, (stem, stops) in parts.items():
            self.recent[word] = self.recent[stem] + self.recent[stops]
        return list(map(self.recent.__getitem__, words))

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """A word and the stops after its last letter, which the tokenizer never joins with letters."""
        stem = word.rstrip(".,;:!?")
        return (stem, word[len(stem):]) if stem[-1:].isalpha() else (word, "")

    def recall(self, word: str) -> bool:
        if word in self.recent:
            return True
        if word in self.older:
            self.recent[word] = self.older[word]
            return True
        return False

    def learn(self, words: list[str]) -> None:
        """Latin words take the fast merges, all others the tokenizer itself."""
        latin = {word: low for word in words if (low := word.lower()).isalpha() and max(low) < "\u0250"}
        if latin:
            ids = np.array(self.merges.encode_ordinary(WORD_END.join(latin.values()) + WORD_END), "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            code = ids.tobytes()
            for word, low, high in zip(latin, [0, *ends.tolist()], ends.tolist()):
                self.recent[word] = code[low:high]
        others = [word for word in words if word not in latin]
        for word, code in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.recent[word] = np.array(code.ids, "<u4").tobytes()


def word_merges(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """Byte-pair merges of a vocabulary whose words end in ``</w>``, over words that end in ``WORD_END``.

    The vocabulary spells bytes as letters: printable ones as themselves, the rest from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(byte): byte for byte in printable}
    spelled |= {chr(256 + n): byte for n, byte in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(spelled[letter] for letter in token.removesuffix("</w>"))
             + WORD_END.encode() * token.endswith("</w>"): rank for token, rank in vocabulary.items()}
    return tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})


@cache
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = SEQUENCE_TOKENS, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every document, followed by ``end_id`` and cut into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (binary,
    little-endian 32-bit). A null text is empty and gives the end id alone. The
    tokenizer file must be readable on every executor and hold a byte-pair
    tokenizer that lower-cases words, marks their ends by ``</w>``, drops white
    space and never joins letters with the stops after them.
    """
    kind = docs.schema[doc_id].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * max_tokens
        for batch in batches:
            # Small slices bound the memory that long texts need at once.
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                rows, ids = [], []
                for row, code in enumerate(tokens.encode(part.column(1)).to_pylist()):
                    whole = code + end
                    for piece, at in enumerate(range(0, len(whole), step)):
                        rows.append((row, piece, at // 4))
                        ids.append(whole[at:at + step])
                row, piece, start = (pa.array(c) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), piece.cast(pa.int32()), start,
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select(doc_id, text).mapInArrow(cut, schema)


def vector_best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and token offset of every piece.

    Of the sequences with room in every capacity, a piece goes to the one whose
    remaining room after it has the smallest weighted norm.
    """
    limits = capacity.vector()
    weights = np.array(capacity.weights) / limits ** 2
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1)
    if (need > limits).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    smallest = need.min(axis=0)
    room = np.empty((1024, 3))
    names = np.empty(1024, np.int64)
    n_open = n_bins = 0
    for item in order:
        left = room[:n_open] - need[item]
        fits = (left >= 0).all(axis=1)
        if fits.any():
            at = int(np.where(fits, left ** 2 @ weights, np.inf).argmin())
        else:
            if n_open == len(room):
                room, names = np.concatenate([room, np.empty_like(room)]), np.concatenate([names, np.empty_like(names)])
            at, n_open = n_open, n_open + 1
            room[at], names[at] = limits, n_bins
            n_bins += 1
        bins[item], offsets[item] = names[at], capacity.tokens - room[at, 0]
        room[at] -= need[item]
        if (room[at] < smallest).any():  # nothing fits any more
            n_open -= 1
            room[at], names[at] = room[n_open], names[n_open]
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), part_pieces: int = PART_PIECES) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``, gapless from 0 in every sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; other columns pass
    through. Pieces are dealt out at random by a hash, so every part holds the
    whole mix of lengths, and each part is packed on its own in bounded memory.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        held: list[pa.RecordBatch] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(held)
            bins, offsets = vector_best_fit(table["length"].to_numpy(), capacity)
            ids = pa.array(bins + first)
            first += int(bins.max()) + 1
            yield from table.append_column("sequence_id", ids).append_column("offset", pa.array(offsets)).to_batches()
            held.clear()
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= part_pieces:
                yield from packed()
        if held:
            yield from packed()
    mixed = F.xxhash64("doc_id", "piece", "length")
    return pieces.repartition(mixed).sortWithinPartitions(mixed, "doc_id", "piece").mapInArrow(place, schema)


def fill_rate(packed: DataFrame, capacity: Capacity = Capacity()) -> float:
    """Share of the sequences' tokens that is used."""
    used = packed.agg(F.sum("length").alias("tokens"), F.count_distinct("sequence_id").alias("sequences")).first()
    return (used["tokens"] or 0) / max(used["sequences"] * capacity.tokens, 1)
