"""JSON documents for downstream consumers: one object per row, null fields kept."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

c = F.col


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object per row with every column as a key; nulls are written, arrays stay arrays.

    Files are gzipped: the same keys and lines return in every document.
    """
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("compression", "gzip").json(path)


def json_export(spark: SparkSession, lines: DataFrame, stations: DataFrame, boards: DataFrame,
                folder: str) -> DataFrame:
    """Write lines, stations and boards under ``folder`` and return the documents read back."""
    sources = {
        "lines": (lines, "$._category", "$.route_id"),
        "stations": (stations, "$._category", "$.stop_id"),
        "boards": (boards, "$.category", "$.request_id"),
    }
    parts = []
    for relation, (df, cat_path, key_path) in sources.items():
        path = os.path.join(folder, relation)
        write_json(df, path)
        docs = spark.read.text(path)
        parts.append(docs.select(F.lit(relation).alias("relation"),
                                 F.get_json_object("value", cat_path).alias("_category"),
                                 F.get_json_object("value", key_path).alias("key"),
                                 c("value").alias("doc")))
    return reduce(DataFrame.unionByName, parts)
