"""Screening of sound and damaged archives, all made up for the tests."""

import pytest

from tests.test_ingest import ROOT, archive_rows, make_zip, plain_members
from transit_spark.contracts import TABLES
from transit_spark.plans import warehouse
from transit_spark.session import scratch_path
from transit_spark.sources import screening


def archives(spark):
    sound, other = plain_members(), plain_members()
    odd = plain_members() | {"__MACOSX/stops.txt": "x", "feed/trips.txt": "x"}
    odd["agency.txt"] = "﻿" + odd["agency.txt"].replace("\n", "\r\n").rstrip()
    odd["routes.txt"] = odd["routes.txt"].replace("route_long_name", "long_name")
    odd["stops.txt"] += 'S5,"open quote,1,2\n'
    odd["trips.txt"] += "RA,WK\n\n"
    odd["stop_times.txt"] += "LA,0,T1,6:00,x,S1,1\nLA,0,T1,,,S1,1\n"
    odd["calendar.txt"] = odd["calendar.txt"].splitlines()[0]
    odd["frequencies.txt"] = b"trip_id,start_time,end_time,headway_secs\n\xff,,,\n"
    del odd["shapes.txt"]
    # A typed field that is quoted and empty holds a value, an unquoted one does not.
    other["routes.txt"] = other["routes.txt"].replace(",1,E57200", ',"",E57200').replace(",1,047940", ",,047940")
    other["shapes.txt"] = ""
    cut = bytearray(make_zip(plain_members()))
    cut[60:70] = bytes(10)
    return archive_rows(spark, {
        f"{ROOT}/a/sound.zip": make_zip(sound), f"{ROOT}/a/odd.zip": make_zip(odd), f"{ROOT}/a/other.zip": make_zip(other),
        f"{ROOT}/b/text.zip": b"no archive", f"{ROOT}/b/nothing.zip": make_zip({"readme.txt": "x"}), f"{ROOT}/b/none.zip": b"",
        f"{ROOT}/b/cut.zip": bytes(cut), f"{ROOT}/a/latest.zip": b"skipped"})


def test_every_file_gets_its_first_fault(spark):
    found = {}
    for row in screening.screen_archives(archives(spark)).collect():
        found.setdefault((row._category, row._batch_id), {})[row.table_name] = (row.status, row.n_bad)
    ok = dict.fromkeys(TABLES, ("ok", 0))
    assert found[("a", "sound")] == ok
    assert found[("a", "odd")] == {
        "agency": ("ok", 0), "routes": ("missing_column", 0), "stops": ("unreadable", 0), "trips": ("bad_record", 2),
        "stop_times": ("bad_value", 1), "calendar": ("empty", 0), "frequencies": ("unreadable", 0), "shapes": ("absent", 0)}
    assert found[("a", "other")] == ok | {"routes": ("bad_value", 1), "shapes": ("missing_column", 0)}
    assert found[("b", "text")] == found[("b", "none")] == dict.fromkeys(TABLES, ("unreadable", 0))
    assert found[("b", "nothing")] == dict.fromkeys(TABLES, ("absent", 0))
    assert found[("b", "cut")]["agency"] == ("unreadable", 0) and found[("b", "cut")]["stops"] == ("ok", 0)
    assert len(found) == 7 and screening.screen_archives(archives(spark).limit(0)).count() == 0


def test_only_sound_archives_are_loaded(spark):
    landed = archives(spark)
    with pytest.raises(Exception):
        warehouse.ingest_archives(spark, landed, scratch_path(spark, "warehouse"))
    _, sound, quarantine = screening.split_archives(landed)
    audit = warehouse.ingest_archives(spark, sound, scratch_path(spark, "warehouse"))
    assert {r._batch_id for r in audit.collect()} == {"sound"}
    kept = {r.path.rsplit("/", 1)[1]: (len(r.content), len(r.faults)) for r in quarantine.collect()}
    assert kept.keys() == {"odd.zip", "other.zip", "text.zip", "nothing.zip", "none.zip", "cut.zip"}
    assert kept["text.zip"] == (10, 8) and kept["nothing.zip"][1] == 0
