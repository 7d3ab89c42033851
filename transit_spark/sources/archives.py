"""Landed feed archives: catalog, unpacking and CSV parsing on executors.

An archive lands as ``<root>/<category>/<batch_id>.zip`` (plus a ``latest.zip``
byte copy of the newest one, which is skipped). Archives are rows shaped like
the ``binaryFile`` source (``path``, ``modification_time``, ``length``,
``content``). A ZIP cannot be split, so parallelism comes from the number of
archives: each task opens its archives with :mod:`zipfile` and streams every
member through ``pyarrow.csv`` in record batches, so no member is ever held as
one value. Only root-level members named after the eight tables are read.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.contracts import COLUMNS, TABLES

c = F.col

PATH_PATTERN = r"/([^/]+)/([^/]+)\.zip$"
LATEST_NAME = "latest"
BOM = "﻿"

UNPACK_SCHEMA = ("_category string, _batch_id string, table_name string, n_bytes bigint, content string")
SCAN_SCHEMA = ("_category string, _batch_id string, table_name string, line_no bigint, "
               "header array<string>, fields array<string>")
ALIGNED_SCHEMA = "_category string, _batch_id string, table_name string, line_no bigint, values array<string>"


class ContractError(ValueError):
    """A member file lacks contract columns, or a record has the wrong number of fields."""


def archive_catalog(archives: DataFrame) -> DataFrame:
    """Archives with feed, batch id and size; ``is_latest`` marks each feed's greatest batch id (text order)."""
    named = archives.select(
        F.regexp_extract("path", PATH_PATTERN, 1).alias("_category"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("_batch_id"),
        "path", c("length").cast("long").alias("bytes"))
    named = named.where((c("_batch_id") != "") & (c("_batch_id") != LATEST_NAME))
    newest = named.groupBy("_category").agg(F.max("_batch_id").alias("_newest"))
    return (named.join(newest, "_category")
            .select("_category", "_batch_id", "path", "bytes", (c("_batch_id") == c("_newest")).alias("is_latest")))


def member_table(name: str) -> str | None:
    """The table a ZIP member holds, when it is ``<table>.txt`` at the archive root."""
    if name.endswith("/") or "/" in name or not name.endswith(".txt"):
        return None
    table = name[:-4]
    return table if table in TABLES else None


def _members(content: bytes) -> Iterator[tuple[str, zipfile.ZipInfo, zipfile.ZipFile]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    for info in archive.infolist():
        table = member_table(info.filename)
        if table is not None and not info.is_dir():
            yield table, info, archive


def _catalog_rows(batch: pa.RecordBatch):
    """Feed, batch id, path and content of each archive; contents are copied out of the batch one at a time."""
    names = (batch[name].to_pylist() for name in ("_category", "_batch_id", "path"))
    return zip(*names, (content.as_py() for content in batch["content"]))


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Member files of the eight tables as text (for inspection; ingestion streams members instead)."""
    for batch in batches:
        out = {"_category": [], "_batch_id": [], "table_name": [], "n_bytes": [], "content": []}
        for cat, batch_id, path, content in _catalog_rows(batch):
            for table, info, archive in _members(content):
                raw = archive.read(info)
                try:
                    text = raw.decode("utf-8")
                except UnicodeDecodeError as err:
                    raise ContractError(f"{path}: {info.filename} is not UTF-8 text ({err})") from err
                out["_category"].append(cat)
                out["_batch_id"].append(batch_id)
                out["table_name"].append(table)
                out["n_bytes"].append(info.file_size)
                out["content"].append(text)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("_category", pa.string()), ("_batch_id", pa.string()), ("table_name", pa.string()),
            ("n_bytes", pa.int64()), ("content", pa.string())]))


def _header(stream) -> tuple[list[str] | None, int]:
    """Names of a member's first record, without a leading byte-order mark, and the number of lines it takes."""
    record, lines = b"", 0
    for line in stream:
        record += line
        lines += 1
        if record.count(b'"') % 2 == 0:
            break
    if not record:
        return None, 0
    text = record.decode("utf-8").removeprefix(BOM).rstrip("\r\n")
    return next(csv.reader(io.StringIO(text, newline="")), []), lines


def _rows_as_lists(columns: list[pa.Array]) -> pa.ListArray:
    """Row-major list<string> array from equal-length string columns."""
    k = len(columns)
    n = len(columns[0]) if k else 0
    if k == 0:
        return pa.ListArray.from_arrays(pa.array(np.zeros(n + 1, dtype=np.int32)), pa.array([], pa.string()))
    flat = pa.concat_arrays([col.cast(pa.string()) for col in columns])
    order = np.arange(n * k, dtype=np.int64).reshape(k, n).T.ravel()
    values = flat.take(pa.array(order))
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, values)


def _longest_record(archive: zipfile.ZipFile, info: zipfile.ZipInfo, n_fields: int, where: str) -> int:
    """Bytes of the longest record, which may span lines inside quotes; a blank record is one field too few."""
    longest = size = quotes = 0
    with archive.open(info) as stream:
        for line in stream:
            size += len(line)
            quotes += line.count(b'"')
            if quotes % 2 == 0:
                if size <= 2 and n_fields > 1 and not line.strip(b"\r\n"):
                    raise ContractError(f"{where}: malformed CSV record (a blank line)")
                longest, size = max(longest, size), 0
    return max(longest, size)


def parse_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo, where: str,
                 block_size: int = 1 << 22) -> tuple[list[str] | None, Iterator[list[pa.Array]]]:
    """Header and a stream of record batches (as lists of string columns) of one member.

    RFC 4180 records: quoted fields may hold commas, line breaks and ``""``;
    an empty unquoted field is null; every value stays text.
    """
    with archive.open(info) as probe:
        header, header_lines = _header(probe)
    if header is None:
        return None, iter(())
    names = [f"f{i}" for i in range(len(header))]

    def batches():
        longest = _longest_record(archive, info, len(names), where)
        with archive.open(info) as stream:
            for _ in range(header_lines):
                stream.readline()
            if not stream.peek(1):
                return
            try:
                reader = pacsv.open_csv(
                    stream,
                    read_options=pacsv.ReadOptions(column_names=names, block_size=max(block_size, longest)),
                    parse_options=pacsv.ParseOptions(newlines_in_values=True, double_quote=True,
                                                     ignore_empty_lines=False),
                    convert_options=pacsv.ConvertOptions(
                        column_types={n: pa.string() for n in names}, strings_can_be_null=True,
                        null_values=[""], quoted_strings_can_be_null=False))
                for record_batch in reader:
                    yield [record_batch.column(i) for i in range(len(names))]
            except pa.ArrowInvalid as err:
                raise ContractError(f"{where}: malformed CSV record ({err})") from err
    return header, batches()


def _scan(batches: Iterator[pa.RecordBatch], aligned: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cat, batch_id, path, content in _catalog_rows(batch):
            for table, info, archive in _members(content):
                where = f"{path}: {info.filename}"
                header, stream = parse_member(archive, info, where)
                if header is None:
                    continue
                if aligned:
                    missing = [col for col in COLUMNS[table] if col not in header]
                    if missing:
                        raise ContractError(f"{where} lacks contract columns {missing}")
                    pick = [header.index(col) for col in COLUMNS[table]]
                line_no = 0
                for columns in stream:
                    n = len(columns[0]) if columns else 0
                    if n == 0:
                        continue
                    numbers = pa.array(np.arange(line_no + 1, line_no + n + 1, dtype=np.int64))
                    line_no += n
                    fixed = [pa.array([cat] * n, pa.string()), pa.array([batch_id] * n, pa.string()),
                             pa.array([table] * n, pa.string()), numbers]
                    if aligned:
                        lists = _rows_as_lists([columns[i] for i in pick])
                        yield pa.RecordBatch.from_arrays(
                            fixed + [lists], names=["_category", "_batch_id", "table_name", "line_no", "values"])
                    else:
                        header_lists = pa.array([header] * n, pa.list_(pa.string()))
                        yield pa.RecordBatch.from_arrays(
                            fixed + [header_lists, _rows_as_lists(columns)],
                            names=["_category", "_batch_id", "table_name", "line_no", "header", "fields"])


def scan_batches(batches):
    return _scan(batches, aligned=False)


def aligned_batches(batches):
    return _scan(batches, aligned=True)


def unpack_source(archives: DataFrame) -> DataFrame:
    """Archive rows with their feed and batch id, ``latest.zip`` copies dropped.

    Computed on the archive rows themselves (no join back to them), so the
    archive bytes are never shuffled; each task opens the archives of its own
    input split.
    """
    return (archives.select(F.regexp_extract("path", PATH_PATTERN, 1).alias("_category"),
                            F.regexp_extract("path", PATH_PATTERN, 2).alias("_batch_id"), "path", "content")
            .where((c("_batch_id") != "") & (c("_batch_id") != LATEST_NAME)))


def archive_unpack(archives: DataFrame) -> DataFrame:
    """Root-level member files of the eight tables, decoded as UTF-8 text, one row per archive and member."""
    return unpack_source(archives).mapInArrow(unpack_batches, UNPACK_SCHEMA)


def raw_csv_scan(archives: DataFrame) -> DataFrame:
    """Every data record of every member as text fields, with the member's header."""
    return unpack_source(archives).mapInArrow(scan_batches, SCAN_SCHEMA)


def align_to_contract(archives: DataFrame) -> DataFrame:
    """Records mapped onto their table's contract columns by exact header name (extras dropped)."""
    return unpack_source(archives).mapInArrow(aligned_batches, ALIGNED_SCHEMA)


def read_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """Archives landed as files under ``landing_root/<category>/<batch_id>.zip``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
            .option("recursiveFileLookup", "true").load(landing_root))
