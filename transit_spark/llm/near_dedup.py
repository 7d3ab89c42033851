"""Near-duplicate documents by b-bit MinHash over five-word shingles.

1. Every text gets 200 minima. Groups of five form 40 band keys; of each
   minimum two bits are kept in a packed signature, stored with the keys.
2. Texts that share a band key are candidates. A pair at the similarity bound
   misses all bands with a chance of about 2 in 100,000. Within each band the
   signatures, compared by counting bits and corrected for chance collisions,
   rule out clearly different pairs. The others join texts into neighbourhoods.
3. Only texts with neighbours are read again, and links are confirmed on the
   full shingle sets. Links that join two groups are emitted, never all pairs.

A neighbourhood of any size is compared part by part. A few landmark texts are in
every part, so the parts of one large group join at once; after that only the
texts outside the largest group still have to meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.components import connected_components
from transit_spark.llm.text import stored, whole_text, with_columns

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, BAND_ROWS = 40, 5
MINIMA = BANDS * BAND_ROWS
KEPT_BITS = 2
# Five standard deviations of the estimate below the bound.
LEAST_ESTIMATE = 0.57
BLOCK_TEXTS = 1000
# A band key held by more texts joins them all without a look at their signatures.
BAND_TEXTS = 5000
# Texts of a large neighbourhood that are in each of its parts, on average.
LANDMARKS = 16
CACHED_WORDS = 400_000
MAX_CACHED_BYTES = 60

_random = np.random.default_rng(20240614)
_FACTORS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= MAX_CACHED_BYTES:
            self[word] = value
        return value


def _fold(columns: list[np.ndarray]) -> np.ndarray:
    """One well-mixed 64-bit hash per row of the given columns; order matters."""
    total = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        total = (total ^ column) * _PRIME
        total ^= total >> np.uint64(29)
    return total


def shingle_set(text: str, words: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle, an empty one has none."""
    split = text.encode().lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    width = min(SHINGLE_WORDS, len(split))
    return np.unique(_fold([hashes[i:len(hashes) - width + 1 + i] for i in range(width)]))


def minima(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for low in range(0, len(short), 1024):
        np.minimum(least, (short[low:low + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    bands = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return _fold([np.arange(BANDS, dtype=np.uint64), *bands.T]).view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low two bits of every minimum: first all lowest bits, then all second bits."""
    return np.packbits(np.stack([least & 1, least >> 1 & 1]).astype(np.uint8), axis=1)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard estimates from packed bits: the share of equal minima beyond what equal bits arise by chance."""
    differ = np.bitwise_or.reduce(one ^ many, axis=-2)
    equal = 1 - np.bitwise_count(differ).sum(axis=-1) / MINIMA
    chance = 0.5 ** KEPT_BITS
    return (equal - chance) / (1 - chance)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = WordHashes()
    for batch in batches:
        sizes, keys, bits, bands = [], [], [], []
        for value in batch.column(2):
            shingles = shingle_set(value.as_py(), words)
            least = minima(shingles) if len(shingles) else None
            sizes.append(len(shingles))
            keys.append(None if least is None else blake2b(shingles.tobytes(), digest_size=16).digest())
            bits.append(None if least is None else packed_bits(least).tobytes())
            bands.append(None if least is None else band_keys(least))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bits, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc", "text_key", "n_shingles", "set_key", "bits", "bands"])


def _signatures(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), KEPT_BITS, -1)


def link_signatures(bits: np.ndarray) -> list[tuple[int, int]]:
    """Links that join signatures into groups: each one reached is compared with those not reached yet."""
    links, reached, rest = [], [], np.arange(len(bits))
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        one = reached.pop()
        near = estimated_similarity(bits[one], bits[rest]) >= LEAST_ESTIMATE
        found = rest[near].tolist()
        links += [(one, other) for other in found]
        reached += found
        rest = rest[~near]
    return links


def link_texts(texts: list[str], bits: np.ndarray, known: list[bytes], words: WordHashes) -> list[tuple[int, int]]:
    """Links that join the texts into their groups: a spanning forest of all pairs that are similar enough.

    Texts with an equal ``known`` group are joined already and not compared.
    """
    sets = [shingle_set(t, words) for t in texts]
    sizes = np.array([len(s) for s in sets])
    flat, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(inverse, np.cumsum(sizes)[:-1])
    held = np.zeros(len(flat), bool)
    numbers = {name: number for number, name in enumerate(dict.fromkeys(known))}
    group = np.array([numbers[name] for name in known])
    links = []
    for i in range(len(texts) - 1):
        open_pairs = group[i + 1:] != group[i]
        near = np.minimum(sizes[i], sizes[i + 1:]) * 100 >= MIN_PERCENT * np.maximum(sizes[i], sizes[i + 1:])
        others = i + 1 + np.flatnonzero(open_pairs & near)
        others = others[estimated_similarity(bits[i], bits[others]) >= LEAST_ESTIMATE]
        if not len(others):
            continue
        held[members[i]] = True
        for j in others:
            if group[j] == group[i]:
                continue
            common = int(held[members[j]].sum())
            if 100 * common >= MIN_PERCENT * (sizes[i] + sizes[j] - common):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
        held[members[i]] = False
    return links


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows with an equal first column, which they arrive sorted by; of rows with an equal second column one stays."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, run in groupby(rows, key=lambda row: row[0]):
        yield list({row[1]: row for row in run}.values())


def _link_batches(found: Iterator[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    while links := list(islice(found, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(side, kind) for side in zip(*links)], names=["a", "b"])


def _band_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between texts of one band whose signatures are close."""
    return _link_batches(((run[i][1], run[j][1]) for run in _runs(batches)
                          for i, j in link_signatures(_signatures([row[2] for row in run]))), pa.int64())


def _text_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links between texts of one block."""
    words = WordHashes()

    def found():
        for run in _runs(batches):
            if len(run) > 1:
                _, keys, bits, known, texts = zip(*run)
                for i, j in link_texts(texts, _signatures(bits), known, words):
                    yield keys[i], keys[j]
    return _link_batches(found(), pa.binary())


def _neighbourhoods(prints: DataFrame, classes: DataFrame) -> DataFrame:
    """``root`` and ``n_texts`` of the neighbourhood of every class of equal shingle sets that has neighbours."""
    # A short node id is enough here: a chance collision only adds texts to compare.
    node = F.xxhash64("set_key")
    banded = prints.select(node.alias("node"), F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"),
                                        F.count(F.lit(1)).alias("n_held"), F.bit_xor("node").alias("members"))
    # Near copies share many bands; of bands with the same members one is enough.
    shared = shared.where("hub < last").groupBy("hub", "last", "n_held", "members").agg(F.min("band").alias("band"))
    held = stored(banded.join(shared, "band").select("band", "node", "hub", "n_held"), "minhash-bands")
    signed = held.where(F.col("n_held") <= BAND_TEXTS).join(
        classes.select(node.alias("node"), F.col("sample.bits").alias("bits")), "node").select("band", "node", "bits")
    links = signed.repartition("band").sortWithinPartitions("band").mapInArrow(_band_links, "a bigint, b bigint")
    crowded = held.where(F.col("n_held") > BAND_TEXTS).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    around = connected_components(links.unionByName(crowded))
    sizes = around.groupBy("root").agg(F.count(F.lit(1)).alias("n_texts"))
    return classes.withColumn("node", node).join(around, "node").join(sizes, "root").select(
        "root", "n_texts", "set_key", "sample")


def _compare(keyed: DataFrame, dealt: DataFrame) -> DataFrame:
    """Confirmed links ``a``, ``b`` between the texts that ``dealt`` puts in one ``block``."""
    texts = keyed.join(dealt, F.col("doc").eqNullSafe(F.col("sample.doc"))
                       & (keyed["text_key"] == F.col("sample.text_key")))
    return (texts.select("block", "set_key", "sample.bits", "known", "text")
            .repartition("block").sortWithinPartitions("block").mapInArrow(_text_links, "a binary, b binary"))


def _own_part(texts: str, block_texts: int) -> tuple[Column, Column]:
    """Number of parts that so many texts are dealt into, and the part of a text."""
    parts = F.ceil(F.col(texts) / block_texts).cast("int")
    return parts, F.pmod(F.xxhash64("set_key"), parts).cast("int")


def _grouped(keyed: DataFrame, neighbours: DataFrame, block_texts: int) -> DataFrame:
    """``node`` and ``root`` for every shingle set that is linked with another."""
    parts, own = _own_part("n_texts", block_texts)
    landmark = (parts > 1) & (F.pmod(F.xxhash64("sample.text_key"), F.col("n_texts")) < LANDMARKS)
    part = F.explode(F.when(landmark, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(own)))
    first = neighbours.select("*", part.alias("part")).select(
        F.xxhash64("root", "part").alias("block"), "set_key", F.col("set_key").alias("known"), "sample")
    groups = connected_components(_compare(keyed, first))

    # In a neighbourhood of several parts, texts outside its largest group have not met all others.
    named = groups.select(F.col("node").alias("set_key"), F.col("root").alias("known"))
    large = neighbours.where(F.col("n_texts") > block_texts).join(named, "set_key", "left").withColumn(
        "known", F.coalesce("known", "set_key"))
    tally = large.groupBy("root", "known").agg(F.count(F.lit(1)).alias("n")).groupBy("root").agg(
        F.max_by("known", F.struct("n", "known")).alias("largest"), (F.sum("n") - F.max("n")).alias("n_strays"))
    open_texts = stored(large.join(tally.where("n_strays > 0"), "root"), "minhash-strays")
    if open_texts.isEmpty():
        return groups
    stray_parts, stray_own = _own_part("n_strays", block_texts)
    everyone = open_texts.select("*", own.alias("part"), F.explode(F.sequence(F.lit(0), stray_parts - 1)).alias("met"))
    strays = open_texts.where("known <> largest").select(
        "*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), stray_own.alias("met"))
    second = everyone.unionByName(strays).select(
        F.xxhash64("root", "part", "met").alias("block"), "set_key", "known", "sample")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
                                .unionByName(_compare(keyed, second)))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """``doc``, ``text_key``, ``n_shingles`` and ``component`` for every row of ``docs``.

    ``component`` is the smallest id reachable over links of at least 75 percent
    shared shingles. A text without words has no shingles and is its own
    component. Repeated rows share a component; a null id never names one unless
    all ids in it are null. A task compares about ``block_texts`` texts at once,
    twice as many where a neighbourhood falls into several groups.
    """
    keyed = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(whole_text(text)).alias("text_key"),
                        whole_text(text).alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    prints = stored(keyed.mapInArrow(
        _fingerprints,
        f"doc {kind}, text_key bigint, n_shingles bigint, set_key binary, bits binary, bands array<bigint>"), "minhash")
    classes = stored(prints.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc").alias("smallest"), F.min(F.struct("doc", "text_key", "bits")).alias("sample")), "minhash-classes")
    groups = _grouped(keyed, stored(_neighbourhoods(prints, classes), "minhash-neighbours"), block_texts)

    named = classes.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "smallest", F.coalesce("root", "set_key").alias("root"))
    least = named.groupBy("root").agg(F.min("smallest").alias("component"))
    found = named.join(least, "root").select("set_key", "component")
    return prints.select("doc", "text_key", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "doc", "text_key", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc")).otherwise(F.col("component")).alias("component"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest id of each group of near duplicates, unchanged."""
    rest = near_duplicates(docs, doc_id, text).where(F.col("doc").isNotNull() & (F.col("doc") != F.col("component")))
    gone = rest.select("doc", "text_key").distinct()
    keyed = with_columns(docs, docs, {})
    return keyed.join(gone, (keyed[doc_id] == gone["doc"]) & (F.xxhash64(whole_text(keyed[text])) == gone["text_key"]),
                      "left_anti")
