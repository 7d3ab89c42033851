"""Web archives in seekable Zstandard bundles.

Records are grouped into independently compressed frames, and every bundle ends
with the seek table of the Zstandard seekable format. The index maps a record to
its bundle, its frame and its place inside the frame, so that one record costs
one small read. Of pages with equal payloads one is stored whole; the others
are revisit records that refer to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.text import stored, whole_text

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Numbers of the seekable format: skippable frame, and end of the seek table.
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = pa.schema([("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()),
                   ("frame_start", pa.int64()), ("frame_bytes", pa.int64()), ("offset", pa.int64()),
                   ("length", pa.int64())])
INDEX_COLUMNS = ("record_id string, bundle string, frame int, frame_start bigint, frame_bytes bigint, "
                 "offset bigint, length bigint")


def _urn(page: str | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(urn: str | None) -> str | None:
    return (urn[len("<urn:page:"):-1] or None) if urn else None


def warc_record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                date: str) -> bytes:
    """One response record, or a revisit record without payload if ``refers_to`` names another page."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page), "WARC-Date": date,
            "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
            "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(payload)}
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = _urn(refers_to)
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


class BundleWriter:
    """Writes records into frames and closes the bundle with its seek table."""

    def __init__(self, folder: str):
        import zstandard
        # A repeated task writes under another name, and the index only names the files of the one that counted.
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        self.stream = system.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frame: list[bytes] = []
        self.places: list[tuple[str | None, int, int]] = []
        self.table: list[tuple[int, int]] = []
        self.filled = self.start = self.total = 0

    def add(self, record_id: str | None, record: bytes) -> list[dict]:
        """Append a record; returns the index rows of a frame that became full."""
        self.places.append((record_id, self.filled, len(record)))
        self.frame.append(record)
        self.filled += len(record)
        self.total += len(record)
        return self.flush() if self.filled >= FRAME_BYTES else []

    def flush(self) -> list[dict]:
        if not self.frame:
            return []
        packed = self.compressor.compress(b"".join(self.frame))
        self.stream.write(packed)
        rows = [{"record_id": name, "bundle": self.path, "frame": len(self.table), "frame_start": self.start,
                 "frame_bytes": len(packed), "offset": offset, "length": length}
                for name, offset, length in self.places]
        self.table.append((len(packed), self.filled))
        self.start += len(packed)
        self.frame, self.places, self.filled = [], [], 0
        return rows

    def close(self) -> list[dict]:
        rows = self.flush()
        entries = b"".join(struct.pack("<II", *entry) for entry in self.table)
        footer = struct.pack("<IBI", len(self.table), 0, SEEK_TABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.stream.close()
        return rows


def read_seek_table(bundle: str) -> list[tuple[int, int]]:
    """Compressed and plain size of every frame, read from the end of the bundle."""
    system, path = fs.FileSystem.from_uri(bundle)
    with system.open_input_file(path) as file:
        size = file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{bundle} has no seek table")
        return list(struct.iter_unpack("<II", file.read_at(8 * frames, size - 9 - 8 * frames)))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_revisit_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Write one record per page into bundles under ``folder`` and return their index.

    Among equal payloads of at least ``min_revisit_bytes`` the largest page id is
    the response; rows that repeat that id are responses too. A null payload is
    empty. A null id refers to the response of its payload, or is a response if
    no equal page has an id. ``folder`` must be reachable from every executor.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).cast("string").alias("url"),
                        whole_text(html).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.max("page").alias("response"))
    other = ~F.col("page").eqNullSafe(F.col("response")) & F.col("response").isNotNull()
    revisit = other & (F.length("payload") >= min_revisit_bytes)
    ready = rows.join(first, "digest").select(F.col("page").cast("string"), "url", "payload", "digest",
                                              F.when(revisit, F.col("response").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            found = []
            for page, link, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                writer = writer or BundleWriter(folder)
                name = b32encode(bytes.fromhex(digest)).decode()
                found += writer.add(page, warc_record(page, link, payload, name, refers_to, stamp))
                if writer.total >= BUNDLE_BYTES:
                    found += writer.close()
                    writer = None
            yield pa.RecordBatch.from_pylist(found, INDEX)
        if writer:
            yield pa.RecordBatch.from_pylist(writer.close(), INDEX)
    fs_root, path = fs.FileSystem.from_uri(folder)
    fs_root.create_dir(path, recursive=True)
    return stored(ready.mapInArrow(write, INDEX_COLUMNS), "archive-index")


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records named by any rows of an index, each frame decompressed once.

    Returns ``page_id`` and ``refers_to`` (as text), ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest`` and, if asked for, ``payload`` (null for
    revisits). A stored payload that does not match its digest fails the job.
    """
    schema = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        decompressor = zstandard.ZstdDecompressor()
        at, file, frame = (None, None), None, b""
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["bundle"], row["frame"]) != at:
                    if row["bundle"] != at[0]:
                        system, path = fs.FileSystem.from_uri(row["bundle"])
                        file = system.open_input_file(path)
                    frame = decompressor.decompress(file.read_at(row["frame_bytes"], row["frame_start"]))
                    at = row["bundle"], row["frame"]
                fields, payload = parse_record(frame[row["offset"]:row["offset"] + row["length"]])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                whole = fields["WARC-Type"] == "response"
                if whole and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {row['record_id']} in {row['bundle']}")
                found.append({"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                              "record_type": fields["WARC-Type"], "payload_digest": digest,
                              "payload_bytes": int(fields["X-Payload-Length"]),
                              "refers_to": _page(fields.get("WARC-Refers-To")),
                              "payload": payload if whole and with_payload else None})
            yield pa.RecordBatch.from_pylist(found, schema)
    ordered = index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
    records = ordered.mapInArrow(read, "page_id string, url string, record_type string, payload_bytes bigint, "
                                       "payload_digest string, refers_to string, payload binary")
    return records if with_payload else records.drop("payload")
