"""Archive ingestion on small hand-made ZIPs (all feeds made up for the tests)."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.micro import MICRO_FEED
from transit_spark.feed import Feed, MissingTableError
from transit_spark.plans import warehouse as W
from transit_spark.sources import archives as A
from transit_spark.sources.tables import ARCHIVE_SCHEMA, read_raw
from transit_spark.streaming import jobs as T
from transit_spark.streaming.sources import landing_stream


def make_zip(members: dict[str, bytes | str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data.encode("utf-8") if isinstance(data, str) else data)
    return buf.getvalue()


def archive_rows(spark, archives: dict[str, bytes]):
    rows = [(path, dt.datetime(2024, 1, 1), len(data), bytearray(data)) for path, data in archives.items()]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def plain_members():
    return {f"{t}.txt": text for t, text in MICRO_FEED.items()}


def reorder(text: str) -> str:
    import csv
    rows = list(csv.reader(io.StringIO(text)))
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n")
    for r in rows:
        w.writerow(list(reversed(r)) + (["extra"] if r is rows[0] else ["x"]))
    return out.getvalue()


ROOT = "file:/lake/landing/gtfs_static"


def test_catalog_skips_latest_copy_and_marks_newest(spark):
    data = make_zip(plain_members())
    df = archive_rows(spark, {f"{ROOT}/demo/20240101T000000Z.zip": data, f"{ROOT}/demo/20240201T000000Z.zip": data,
                              f"{ROOT}/demo/latest.zip": data, f"{ROOT}/other/007.zip": data,
                              f"{ROOT}/empty/latest.zip": data})
    got = sorted((r._category, r._batch_id, r.is_latest) for r in A.archive_catalog(df).collect())
    assert got == [("demo", "20240101T000000Z", False), ("demo", "20240201T000000Z", True), ("other", "007", True)]


def test_unpack_keeps_root_members_of_known_tables(spark):
    members = plain_members()
    members.update({"__MACOSX/._stops.txt": b"\x00\x05", "gtfs/": b"", "feed/stops.txt": "x\n", "feed_info.txt": "a\n"})
    df = archive_rows(spark, {f"{ROOT}/demo/b1.zip": make_zip(members),
                              f"{ROOT}/nested/b1.zip": make_zip({f"feed/{k}": v for k, v in plain_members().items()})})
    rows = A.archive_unpack(df).collect()
    assert sorted(r.table_name for r in rows) == sorted(MICRO_FEED)
    assert all(r._category == "demo" for r in rows)
    stops = [r for r in rows if r.table_name == "stops"][0]
    assert stops.content == MICRO_FEED["stops"] and stops.n_bytes == len(MICRO_FEED["stops"].encode())


def test_csv_scan_handles_bom_crlf_quotes_and_nulls(spark):
    text = "﻿a,b,c\r\n1,\"x, \"\"y\"\"\",\r\n2,\"multi\r\nline\",\"\"\r\n"
    df = archive_rows(spark, {f"{ROOT}/demo/b1.zip": make_zip({"agency.txt": text})})
    rows = A.raw_csv_scan(df).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2]
    assert rows[0].header == ["a", "b", "c"]
    assert rows[0].fields == ["1", 'x, "y"', None]
    assert rows[1].fields == ["2", "multi\r\nline", ""]


def test_csv_scan_rejects_ragged_record(spark):
    df = archive_rows(spark, {f"{ROOT}/demo/b1.zip": make_zip({"agency.txt": "a,b\n1,2,3\n"})})
    with pytest.raises(Exception, match="agency.txt"):
        A.raw_csv_scan(df).collect()


def test_align_by_header_name_per_file(spark):
    plain = make_zip(plain_members())
    shuffled = make_zip({k: reorder(v) for k, v in plain_members().items()})
    df = archive_rows(spark, {f"{ROOT}/demo/b1.zip": plain, f"{ROOT}/demo/b2.zip": shuffled})
    rows = A.align_to_contract(df).where(F.col("table_name") == "routes").collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r._batch_id, set()).add(tuple(r["values"]))
    assert by_batch["b1"] == by_batch["b2"]
    assert ("RA", "A1", "LA", "Alpha Line", 'North, then "east"', "1", "E57200", "FFFFFF", "LRT", "valid") in by_batch["b1"]


def test_missing_contract_column_names_file_and_columns(spark):
    members = plain_members()
    members["stops.txt"] = MICRO_FEED["stops"].replace(",isOKU", "").replace(",true,", ",").replace(",false,", ",") \
        .replace(",1,valid", ",valid").replace(",,,valid,depot", ",,valid,depot")
    df = archive_rows(spark, {f"{ROOT}/demo/b1.zip": make_zip(members)})
    with pytest.raises(Exception, match=r"stops\.txt.*isOKU"):
        A.align_to_contract(df).collect()


def test_ingest_audit_fallback_and_reload(spark):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    first = make_zip(plain_members())
    second_members = plain_members()
    del second_members["shapes.txt"]
    second_members["frequencies.txt"] = "trip_id,start_time,end_time,headway_secs\n"
    second_members["stops.txt"] = "﻿" + MICRO_FEED["stops"].replace("\n", "\r\n")
    second = make_zip(second_members)
    df = archive_rows(spark, {f"{ROOT}/demo/20240101T000000Z.zip": first,
                              f"{ROOT}/demo/20240201T000000Z.zip": second,
                              f"{ROOT}/nested/20240101T000000Z.zip": make_zip(
                                  {f"feed/{k}": v for k, v in plain_members().items()})})
    audit = {(r._category, r._batch_id, r.table_name): r.n_rows
             for r in W.ingest_archives(spark, df, warehouse).collect()}
    assert audit[("demo", "20240201T000000Z", "shapes")] == 0
    assert audit[("demo", "20240201T000000Z", "frequencies")] == 0
    assert audit[("demo", "20240201T000000Z", "stops")] == 6
    assert all(audit[("nested", "20240101T000000Z", t)] == 0 for t in MICRO_FEED)
    feed = Feed.from_dir(spark, warehouse)
    choices = {t: feed.table_choices(t) for t in ("shapes", "frequencies", "stops")}
    assert choices["shapes"][0][1] == "20240101T000000Z"
    assert choices["frequencies"][0][1] == "20240101T000000Z"
    assert choices["stops"][0][1] == "20240201T000000Z"
    assert {r.stop_id for r in feed.dim_stops.collect()} == {"S1", "S2", "S3", "S4"}
    # Reloading a batch replaces its rows instead of doubling them.
    W.ingest_archives(spark, df.where(F.col("path").endswith("20240101T000000Z.zip")), warehouse)
    stops = read_raw(spark, warehouse, "stops")
    assert stops.where(F.col("_batch_id") == "20240101T000000Z").where(F.col("_category") == "demo").count() == 6
    assert stops.select("_batch_id").where(F.col("_batch_id") == "20240101T000000Z").count() == 6


def test_conform_and_serving_keep_feeds_apart(spark):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    data = make_zip(plain_members())
    df = archive_rows(spark, {f"{ROOT}/alpha/b1.zip": data, f"{ROOT}/beta/b1.zip": data})
    W.ingest_archives(spark, df, warehouse)
    out = W.refresh_feeds(spark, df, warehouse)
    counts = {(r._category, r.relation): r.n_rows for r in out.collect()}
    assert counts == {("alpha", "dim_lines"): 3, ("alpha", "dim_stations"): 5,
                      ("beta", "dim_lines"): 3, ("beta", "dim_stations"): 5}
    before = sorted(map(tuple, spark.read.parquet(os.path.join(warehouse, "dim_lines")).collect()))
    again = {(r._category, r.relation): r.n_rows for r in W.refresh_feeds(spark, df, warehouse, ["alpha"]).collect()}
    assert again == {("alpha", "dim_lines"): 3, ("alpha", "dim_stations"): 5}
    after = sorted(map(tuple, spark.read.parquet(os.path.join(warehouse, "dim_lines")).collect()))
    assert before == after
    assert read_raw(spark, warehouse, "stops").count() == 12


def test_strict_typing_aborts_before_writing(spark):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    members = plain_members()
    members["routes.txt"] = MICRO_FEED["routes"].replace(",1,E57200", ",1.0,E57200")
    df = archive_rows(spark, {f"{ROOT}/demo/b1.zip": make_zip(members)})
    W.ingest_archives(spark, df, warehouse)
    with pytest.raises(W.StrictTypingError, match="route_type"):
        W.conform_feeds(spark, Feed.from_dir(spark, warehouse), warehouse)
    assert not os.path.exists(os.path.join(warehouse, "dim_routes"))


def test_incremental_ingest_loads_each_archive_once(spark):
    work = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(work, "landing")
    data = make_zip(plain_members())
    os.makedirs(os.path.join(landing, "demo"))
    with open(os.path.join(landing, "demo", "20240101T000000Z.zip"), "wb") as f:
        f.write(data)
    warehouse, audit, ck = (os.path.join(work, x) for x in ("wh", "audit", "ck"))
    T.ingest_stream(spark, landing_stream(spark, landing), warehouse, audit, ck)
    with open(os.path.join(landing, "demo", "20240201T000000Z.zip"), "wb") as f:
        f.write(data)
    T.ingest_stream(spark, landing_stream(spark, landing), warehouse, audit, ck)
    T.ingest_stream(spark, landing_stream(spark, landing), warehouse, audit, ck)
    stops = read_raw(spark, warehouse, "stops")
    assert sorted(r._batch_id for r in stops.select("_batch_id").distinct().collect()) == \
        ["20240101T000000Z", "20240201T000000Z"]
    assert stops.count() == 12
    rows = T.read_ingest_audit(spark, audit).collect()
    assert len(rows) == 16 and sum(r.n_rows for r in rows if r.table_name == "stops") == 12


def test_interrupted_load_is_repeated(spark, monkeypatch):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    df = archive_rows(spark, {f"{ROOT}/demo/b1.zip": make_zip(plain_members())})
    write = W._write_partitioned

    def stop_at_trips(rows, path, partitions):
        if "raw_trips" in path:
            raise OSError("disk lost")
        write(rows, path, partitions)
    monkeypatch.setattr(W, "_write_partitioned", stop_at_trips)
    with pytest.raises(OSError):
        W.refresh_feeds(spark, df, warehouse)
    monkeypatch.undo()
    W.refresh_feeds(spark, df, warehouse)
    feed = Feed.from_dir(spark, warehouse)
    assert feed.missing_tables() == [] and feed.dim_stops.count() == 6
    with pytest.raises(MissingTableError, match="typo"):
        W.refresh_feeds(spark, df, warehouse, categories=["demo", "typo"])


@pytest.mark.parametrize("batch", ["b1", "2024-01-05T02:15:00Z"])
def test_reload_without_a_file_clears_its_rows_and_empty_loads_pass(spark, batch):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    path = f"{ROOT}/demo/{batch}.zip"
    members = plain_members()
    W.ingest_archives(spark, archive_rows(spark, {path: make_zip(members)}), warehouse)
    assert read_raw(spark, warehouse, "shapes").count() > 0
    del members["shapes.txt"]
    W.ingest_archives(spark, archive_rows(spark, {path: make_zip(members)}), warehouse)
    assert read_raw(spark, warehouse, "shapes").count() == 0 and read_raw(spark, warehouse, "stops").count() == 6
    only_copy = archive_rows(spark, {f"{ROOT}/demo/latest.zip": make_zip(members)})
    assert W.ingest_archives(spark, only_copy, tempfile.mkdtemp(prefix="wh-")).count() == 0


def test_csv_scan_of_header_only_blank_and_very_long_records(spark):
    def scan(text):
        return A.raw_csv_scan(archive_rows(spark, {f"{ROOT}/demo/b1.zip": make_zip({"agency.txt": text})})).collect()
    assert scan("a,b") == scan("a,b\n") == []
    assert [(r.header, r.fields) for r in scan('\ufeff"a\r\n""x""",b\r\n1,\r\n')] == [(['a\r\n"x"', "b"], ["1", None])]
    with pytest.raises(Exception, match="agency.txt"):
        scan("a,b\n1,2\n\n3,4\n")
    long = "x,\n" * 3_000_000
    assert [r.fields for r in scan(f'a,b\n1,"{long}"\n2,y\n')] == [["1", long], ["2", "y"]]
