"""Screening landed archives before they are loaded.

Loading stops at the first bad file. Screening reads every archive to its end
instead, never fails on what it finds, and names the fault of each file. Records
are read on executors, one at a time; their values are judged by the same
expressions as those of the stored history.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.contracts import COLUMNS, TABLES
from transit_spark.functions.casts import is_rejected
from transit_spark.operators.quality import TYPED_COLUMNS
from transit_spark.session import stored_once
from transit_spark.sources.archives import LATEST_NAME, PATH_PATTERN, member_table

c = F.col

# What can be said of a file; the first that holds counts.
STATUSES = ("unreadable", "absent", "missing_column", "bad_record", "bad_value", "empty", "ok")
HARMLESS = ("absent", "empty", "ok")
BATCH_RECORDS = 20_000
SCHEMA = pa.schema([("path", pa.string()), ("table_name", pa.string()), ("status", pa.string()), ("n_bad", pa.int64()),
                    ("values", pa.list_(pa.string()))])
# Follows a file's last line; inside a quoted field it becomes part of that field.
END = "\0end of file"


def read_file(archive: zipfile.ZipFile, member: zipfile.ZipInfo, table: str) -> Iterator[tuple[str, int] | list]:
    """Lists of the typed values of a file's sound records, and at last its status and number of bad records."""
    with archive.open(member) as stream:
        lines = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")

        records = csv.reader(chain(lines, [END]), quoting=csv.QUOTE_NOTNULL)
        header = next(records)
        if header == [END]:
            yield "missing_column", 0
            return
        if header and (header[-1] or "").endswith(END):
            yield "unreadable", 0
            return
        complete = set(COLUMNS[table]) <= set(header)
        places = [header.index(name) for name, _ in TYPED_COLUMNS.get(table, [])] if complete else []
        n = bad = 0
        values: list[list[str | None]] = []
        closed = False
        for record in records:
            if record == [END]:
                closed = True
                break
            n += 1
            if len(record) != len(header):
                bad += 1
            elif places:
                values.append([record[place] for place in places])
                if len(values) == BATCH_RECORDS:
                    yield values
                    values = []
        yield values
        yield ("unreadable" if not closed else "missing_column" if not complete else "bad_record" if bad
               else "ok" if n else "empty"), bad if closed and complete else 0


def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)

    def rows(path: str, table: str, status: str | None, n_bad: int, values: list) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.array([path] * n, pa.string()), pa.array([table] * n, pa.string()), pa.array([status] * n, pa.string()),
             pa.array([n_bad] * n, pa.int64()), pa.array(values, pa.list_(pa.string()))], schema=SCHEMA)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content.as_py() or b""))
                members = [(member_table(m.filename), m) for m in archive.infolist() if not m.is_dir()]
            except Exception:  # whatever zipfile raises, the content is no readable archive
                for table in TABLES:
                    yield rows(path, table, "unreadable", 0, [None])
                continue
            for table in TABLES:
                found = [member for name, member in members if name == table]
                if not found:
                    yield rows(path, table, "absent", 0, [None])
                for member in found:
                    try:
                        for part in read_file(archive, member, table):
                            yield rows(path, table, None, 0, part) if isinstance(part, list) else rows(path, table, *part, [None])
                    except Exception:  # damaged or encrypted data, unknown compression, text that is not UTF-8
                        yield rows(path, table, "unreadable", 0, [None])


def screen_archives(archives: DataFrame) -> DataFrame:
    """Status of each of the eight tables in every landed archive, with the number of records at fault.

    ``unreadable``: no ZIP, not UTF-8, or a quote that is never closed;
    ``absent``: no such file at the root; ``missing_column``: the header lacks a
    contract column; ``bad_record``: a record's field count differs from the
    header's; ``bad_value``: strict typing would reject a value; ``empty``: no
    record; else ``ok``. The first that holds counts. Copies named latest.zip are
    skipped.
    """
    named = (archives.select("path", "content", F.regexp_extract("path", PATH_PATTERN, 2).alias("batch"))
             .where((c("batch") != "") & (c("batch") != LATEST_NAME)).select("path", "content"))
    read = named.mapInArrow(screen_batches, "path string, table_name string, status string, n_bad bigint, values array<string>")
    # A record is at fault once, however many of its values are.
    wrong = reduce(lambda a, b: a | b, [
        (c("table_name") == table) & reduce(lambda a, b: a | b, [
            is_rejected(F.get("values", F.lit(i)), kind) for i, (_, kind) in enumerate(columns)])
        for table, columns in TYPED_COLUMNS.items()])
    wrong = c("values").isNotNull() & wrong
    order = F.array(*map(F.lit, STATUSES))
    place = F.array_position(order, F.when(wrong, F.lit("bad_value")).otherwise(c("status")))
    files = read.groupBy("path", "table_name").agg(
        F.element_at(order, F.min(F.when(place > 0, place)).cast("int")).alias("status"),
        F.sum("n_bad").alias("records"), F.count_if(wrong).alias("values"))
    return files.select(
        "path", F.regexp_extract("path", PATH_PATTERN, 1).alias("_category"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("_batch_id"), "table_name", "status",
        F.when(c("status") == "bad_record", c("records")).when(c("status") == "bad_value", c("values"))
        .otherwise(0).cast("long").alias("n_bad"))


def faulty_archives(screened: DataFrame) -> DataFrame:
    """Archives that would stop a load or bring nothing, with the files at fault.

    An archive is faulty if a file has a fault or if it holds none of the eight tables.
    """
    fault = ~c("status").isin(*HARMLESS)
    return (screened.groupBy("path", "_category", "_batch_id")
            .agg(F.sort_array(F.collect_list(F.when(fault, F.struct("table_name", "status", "n_bad")))).alias("faults"),
                 F.count_if(c("status") != "absent").alias("present"))
            .where((F.size("faults") > 0) | (c("present") == 0)).drop("present"))


def split_archives(archives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The screening result, the archives fit to load, and a written quarantine table of the faulty ones.

    The quarantine holds each faulty archive as it landed, with its ``faults``.
    """
    screened = stored_once(screen_archives(archives), "screened")
    faulty = faulty_archives(screened)
    quarantine = stored_once(archives.join(faulty.select("path", "faults"), "path"), "quarantined-archives")
    return screened, archives.join(faulty.select("path"), "path", "left_anti"), quarantine
