"""Alternate code paths give the same answers as the main ones."""

import os
import tempfile

from tests.compare import spark_rows
from tests.conftest import data_root
from tests.test_ingest import make_zip, plain_members
from transit_spark.feed import Feed
from transit_spark.operators import snapshot as snap
from transit_spark.sources import archives as A


def test_join_selection_equals_literal_filter(spark, monkeypatch):
    root = data_root("odd")
    literal = {t: spark_rows(Feed.from_dir(spark, root).snapshot(t)) for t in ("stop_times", "shapes")}
    monkeypatch.setattr(snap, "LITERAL_FILTER_LIMIT", 0)
    joined_feed = Feed.from_dir(spark, root)
    for table, rows in literal.items():
        assert spark_rows(joined_feed.snapshot(table)) == rows


def test_landing_folder_reads_like_archive_rows(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(landing, "demo"))
    data = make_zip(plain_members())
    for name in ("20240101T000000Z.zip", "latest.zip"):
        with open(os.path.join(landing, "demo", name), "wb") as f:
            f.write(data)
    archives = A.read_landing(spark, landing)
    catalog = A.archive_catalog(archives).collect()
    assert [(r._category, r._batch_id, r.is_latest) for r in catalog] == [("demo", "20240101T000000Z", True)]
    assert A.align_to_contract(archives).count() == sum(
        len(v.strip().splitlines()) - 1 for v in plain_members().values())
