"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE = "\\x20\\x09-\\x0D"


def whole_text(text: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def space_words(text: Column) -> Column:
    """Maximal runs of characters other than blanks, tabs and line ends."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def with_columns(df: DataFrame, source: DataFrame, new: dict[str, Column]) -> DataFrame:
    """The columns of ``source`` followed by ``new`` ones; a new column replaces an old one of its name."""
    taken = {name.lower() for name in new}
    return df.select(*[F.col(f"`{c}`") for c in source.columns if c.lower() not in taken],
                     *[value.alias(name) for name, value in new.items()])


def stored(df: DataFrame, purpose: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back, so later steps and lost tasks reuse it."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
