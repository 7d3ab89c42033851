"""Reading the stored raw history and the request log.

A warehouse folder holds one Parquet table per raw GTFS table, named
``raw_<table>.parquet`` (a file, or a folder partitioned by ``_category`` and
``_batch_id``), plus ``feed_archives.parquet`` and ``board_requests.parquet``.
Raw tables are always read with their explicit schema so that batch ids stay
text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from transit_spark.contracts import TABLES, raw_schema, raw_table_name

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("stop_id", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("max_rows", T.IntegerType(), True),
    T.StructField("channel", T.StringType(), True),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One raw table of the history under ``root``."""
    return spark.read.schema(raw_schema(table)).parquet(table_path(root, raw_table_name(table)))


def read_all_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t) for t in TABLES}


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Landed archives stored as rows shaped like the ``binaryFile`` source."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(root, "feed_archives"))


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(root, "board_requests"))
