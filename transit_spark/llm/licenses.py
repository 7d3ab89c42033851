"""Finding the licence of every file by its own text or notice or that of the nearest directory above it.

Texts are compared with whole licence texts and with the phrases that put a
work under a licence, by the cosine of sparse TF-IDF vectors with term weights
from the whole corpus. Comparing runs of terms, not lines, makes line breaks,
comment marks and neighbouring sentences irrelevant. A match in a licence file
holds for its directory; files without one inherit from the nearest ancestor
directory that has one.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import stored, whole_text


def _gnu(kind: str, short: str, version: str) -> str:
    """Ways to name one version of a GNU licence."""
    full = rf"(?:gnu )?{kind} public license"
    return (rf"(?:{full}|(?:gnu )?{short})(?: {short})?(?: as published by the free software foundation(?: inc)?)?"
            rf"(?: either)? (?:version )?{version}|{short}[v-]{version}(?:-only|-or-later)?|version {version} of the {full}")


def _creative_commons(short: str, full: str) -> str:
    return (rf"(?:creative commons )?{full} 4\.0 international(?: public)?(?: license)?|cc[ -]{short}[ -]4\.0"
            r"(?: international)?(?: license)?")


# How files name each licence, by SPDX identifier, as patterns over terms with one blank between them. A name holds the
# version or clause count, so that a relative of a licence is not taken for it.
NAMES = {
    "MIT": r"(?:mit|expat)[ -]license|(?<=spdx-license-identifier )mit",
    "Apache-2.0": r"apache (?:software |public )?license (?:version )?2(?:\.0)?|apache(?:-| | version )2(?:\.0)?(?: license)?"
                  r"|version 2(?:\.0)? of the apache license",
    "GPL-2.0": _gnu("(?<!lesser )(?<!library )(?<!affero )general", "gpl", r"2(?:\.0)?"),
    "GPL-3.0": _gnu("(?<!lesser )(?<!library )(?<!affero )general", "gpl", r"3(?:\.0)?"),
    "LGPL-2.1": _gnu("lesser general", "lgpl", r"2\.1"),
    "LGPL-3.0": _gnu("lesser general", "lgpl", r"3(?:\.0)?"),
    "AGPL-3.0": _gnu("affero general", "agpl", r"3(?:\.0)?"),
    "BSD-2-Clause": r"(?:(?:2|two)-clause|simplified) bsd(?: license)?|bsd[ -](?:2|two)-clause(?: license)?",
    "BSD-3-Clause": r"(?:(?:3|three)-clause|new|modified|revised) bsd(?: license)?|bsd[ -](?:3|three)-clause(?: license)?",
    "MPL-2.0": r"mozilla public license (?:mpl )?(?:version )?2(?:\.0)?|mpl(?:-| | version )2(?:\.0)?",
    "CC-BY-4.0": _creative_commons("by", "attribution"),
    "CC-BY-SA-4.0": _creative_commons("by-sa", "attribution-share[ -]?alike"),
    "CC-BY-NC-4.0": _creative_commons("by-nc", "attribution-non-?commercial"),
}
# Phrases that, right before a licence's name, put a work under it.
GRANTS = (
    "licensed under", "licensed under the", "licensed under a", "licensed under the terms of the",
    "licensed under either of", "released under the", "released under", "distributed under the",
    "distributed under the terms of the", "available under the", "made available under the terms of the",
    "published under the", "provided under the", "this work is licensed under the", "this program is free software under the",
    "this project is under the", "redistribute it and/or modify it under the terms of the", "subject to the terms of the",
    "this source code form is subject to the terms of the", "use of this source code is governed by the",
    "spdx-license-identifier", "you accept and agree to be bound by the terms and conditions of this",
)


@dataclass(frozen=True)
class WholeText:
    """A licence text: its file, the pattern it opens with, and phrases that must or must not stand in it.

    Near relatives share one file, as their names or clauses tell them apart.
    """

    file: str
    opening: str
    holds: tuple[str, ...] = ()
    lacks: tuple[str, ...] = ()


BSD_OPENING = "redistribution and use in source and binary forms"
TEXTS = {
    "MIT": WholeText("MIT", "permission is hereby granted free of charge", ("shall be included in all",), ("good not evil",)),
    "BSD-2-Clause": WholeText("BSD-3-Clause", BSD_OPENING, lacks=("endorse or promote", "all advertising materials")),
    "BSD-3-Clause": WholeText("BSD-3-Clause", BSD_OPENING, ("endorse or promote",), ("all advertising materials",)),
    **{name: WholeText(file, NAMES[name]) for name, file in {
        "Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2.0", "GPL-3.0": "GPL-3.0", "LGPL-2.1": "LGPL-2.1",
        "LGPL-3.0": "LGPL-3.0", "AGPL-3.0": "GPL-3.0", "MPL-2.0": "MPL-2.0", "CC-BY-4.0": "CC-BY-SA-4.0",
        "CC-BY-SA-4.0": "CC-BY-SA-4.0", "CC-BY-NC-4.0": "CC-BY-SA-4.0"}.items()},
}
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
MIN_COSINE = 0.8
TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
VERSION = re.compile(r"(?<![a-z0-9])v(?:er(?:sion)?)?[.\s]*(?=[0-9])")
# Every name and every opening holds one of these, so other texts need no closer look.
HINT = re.compile(r"licen[cs]e|gpl|bsd|apache|mpl|attribution|permission|redistribution|(?<![a-z])cc[^a-z]")


def _terms(text: str) -> list[str]:
    """Terms in lower case, with one spelling of "license" and of version numbers."""
    return TERM.findall(VERSION.sub("version ", text.lower()).replace("licence", "license"))


def _pattern(alternatives: str) -> re.Pattern[str]:
    return re.compile(rf"(?<![\w.-])(?:{alternatives})(?![\w.-])")


@cache
def _text_terms(file: str) -> list[str]:
    return _terms(pkgutil.get_data(__package__, f"license_texts/{file}.txt").decode())


def vocabulary() -> frozenset[str]:
    """All terms of the known phrases and texts."""
    texts = {text.file for text in TEXTS.values()}
    return frozenset(t for terms in (*map(_terms, GRANTS), *map(_text_terms, texts)) for t in terms)


def term_weights(files: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse frequency, over all lines of all files, of every known term and (as ``""``) of an unseen term."""
    known = vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                lines = value.as_py().lower().split("\n")
                found[""] += len(lines)
                for line in lines:
                    found.update(known.intersection(TERM.findall(line)))
        yield pa.RecordBatch.from_pydict({"term": list(found), "n": list(found.values())})
    # One row per term of the fixed phrases and texts reaches the driver.
    rows = (files.select(whole_text(text)).mapInArrow(count, "term string, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    counts = {row["term"]: row["n"] for row in rows}
    total = counts.pop("", 0)
    return {term: math.log((total + 1) / (counts.get(term, 0) + 1)) + 1 for term in ("", *known)}


def _vector(terms: list[str], weights: dict[str, float]) -> dict[str, float]:
    vector = {term: n * weights.get(term, weights[""]) for term, n in Counter(terms).items()}
    norm = math.sqrt(sum(v * v for v in vector.values())) or 1.0
    return {term: v / norm for term, v in vector.items()}


def _cosine(a: dict[str, float], b: dict[str, float]) -> float:
    # Rounded so that equal phrases tie whatever the order of their terms.
    return round(sum(w * b.get(term, 0.0) for term, w in a.items()), 12)


class LicenseMatcher:
    """Finds the licence that a text states, with the given term weights."""

    def __init__(self, weights: dict[str, float], min_cosine: float = MIN_COSINE):
        self.weights, self.min_cosine = weights, min_cosine
        self.names = [(name, _pattern(pattern)) for name, pattern in NAMES.items()]
        self.grants = [(len(terms), _vector(terms, weights)) for terms in map(_terms, GRANTS)]
        self.texts = []
        for name, text in TEXTS.items():
            # A shared file opens with the name of the licence that it was written for.
            start = _pattern(TEXTS[text.file].opening).search(" ".join(_text_terms(text.file))).start()
            terms = " ".join(_text_terms(text.file))[start:].split(" ")
            self.texts.append((name, text, _pattern(text.opening), len(terms), _vector(terms, weights)))

    def match(self, text: str) -> tuple[str | None, float | None]:
        """The licence with the highest cosine; ties go to the first name in the alphabet.

        A whole licence text outranks notices, as such texts quote notices of their own and other licences.
        """
        if not HINT.search(text.lower()):
            return None, None
        joined = " ".join(_terms(text))
        for found in (self._whole_texts(joined), self._notices(joined)):
            best = min(((-cosine, name) for name, cosine in found if cosine >= self.min_cosine), default=None)
            if best:
                return best[1], -best[0]
        return None, None

    def _whole_texts(self, joined: str) -> Iterator[tuple[str, float]]:
        for name, text, opening, size, vector in self.texts:
            for at in opening.finditer(joined):
                terms = joined[at.start():].split(" ", size)[:size]
                part = " ".join(terms)
                if all(phrase in part for phrase in text.holds) and not any(phrase in part for phrase in text.lacks):
                    yield name, _cosine(vector, _vector(terms, self.weights))

    def _notices(self, joined: str) -> Iterator[tuple[str, float]]:
        longest = max(size for size, _ in self.grants)
        for name, pattern in self.names:
            for at in pattern.finditer(joined):
                before = joined[:at.start()].rsplit(None, longest)[-longest:]
                for size, vector in self.grants:
                    yield name, _cosine(vector, _vector(before[-size:], self.weights))


def scan_licenses(files: DataFrame, file_id: str, path: str = "path", text: str = "text",
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """``file_id``, ``path``, ``license``, ``cosine``, ``origin`` (own or inherited) and ``directory`` it comes from.

    Without any match these four are null. A null path stands in no directory; a
    null text states no licence. Repeated rows each keep their row.
    """
    weights = term_weights(files, text)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(weights, min_cosine)
        for batch in batches:
            found = [matcher.match(value.as_py()) for value in batch.column(2)]
            names, cosines = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()),
                                              pa.array(cosines, pa.float64())],
                                             names=["file", "path", "license", "cosine"])
    kind = files.schema[file_id].dataType.simpleString()
    rows = files.select(file_id, F.col(path).cast("string"), whole_text(text))
    own = stored(rows.mapInArrow(match, f"file {kind}, path string, license string, cosine double"), "licenses")
    name = F.element_at(F.split("path", "/"), -1)
    own = own.withColumn("folder", F.substr("path", F.lit(1), F.length("path") - F.length(name)))
    granted = (own.where(F.col("license").isNotNull() & name.rlike(LICENSE_FILE)).groupBy("folder")
               .agg(F.min(F.struct((-F.col("cosine")).alias("rank"), "license")).alias("best"))
               .select(F.col("folder").alias("directory"), "best.license", (-F.col("best.rank")).alias("cosine")))
    # Directories are far fewer than files, so the ancestors of each are looked up once per directory.
    parts = F.split("folder", "/")
    above = (own.select("folder").where("folder is not null").distinct()
             .select("folder", F.explode(F.sequence(F.lit(1), F.size(parts))).alias("depth"))
             .select("folder", "depth", F.when(F.col("depth") == 1, F.lit("")).otherwise(
                 F.concat(F.array_join(F.slice(parts, 1, F.col("depth") - 1), "/"), F.lit("/"))).alias("directory")))
    nearest = (above.join(granted, "directory").groupBy("folder")
               .agg(F.max_by(F.struct("license", "cosine", "directory"), "depth").alias("given")))
    stated = F.col("license").isNotNull()
    return own.join(nearest, "folder", "left").select(
        F.col("file").alias(file_id), "path", F.coalesce("license", "given.license").alias("license"),
        F.coalesce("cosine", "given.cosine").alias("cosine"),
        F.when(stated, "own").when(F.col("given").isNotNull(), "inherited").alias("origin"),
        F.when(stated, F.col("folder")).otherwise(F.col("given.directory")).alias("directory"))
