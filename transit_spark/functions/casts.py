"""Strict typing of raw text.

Raw values are text. Typed snapshot tables accept only values of these shapes,
and a value of another shape stops the job (``strict_*``); the same predicates
drive the violation report, so both always agree. Nulls are always allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes, as regular expressions over the whole value; unlike $, \z does not skip a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOLEAN_PATTERN = r"^(?i)(true|false|1|0)\z"
DATE_PATTERN = r"^[0-9]{8}\z"
CLOCK_PATTERN = r"^[+-]?[0-9]+:[+-]?[0-9]+:[+-]?[0-9]+\z"

KINDS = ("int", "double", "boolean", "date", "clock")


def is_valid(col: Column, kind: str) -> Column:
    """Whether a non-null value has the accepted shape of ``kind``."""
    if kind == "int":
        return col.rlike(INTEGER_PATTERN) & col.try_cast("int").isNotNull()
    if kind == "double":
        return col.rlike(DECIMAL_PATTERN)
    if kind == "boolean":
        return col.rlike(BOOLEAN_PATTERN)
    if kind == "date":
        return col.rlike(DATE_PATTERN) & F.try_to_date(col, "yyyyMMdd").isNotNull()
    if kind == "clock":
        parts = F.split(col, ":")
        return (col.rlike(CLOCK_PATTERN)
                & parts.getItem(0).try_cast("int").isNotNull()
                & parts.getItem(1).try_cast("int").isNotNull()
                & parts.getItem(2).try_cast("int").isNotNull())
    raise ValueError(f"unknown kind {kind!r}")


def is_rejected(col: Column, kind: str) -> Column:
    """Whether strict typing would stop at a value; never true for null."""
    return col.isNotNull() & ~is_valid(col, kind)


def _fail(what: str, col: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"value does not cast in {what}: '"), col, F.lit("'")))


def strict_int(col: Column, what: str) -> Column:
    # One shape check and one cast per value; an overflowing value casts to
    # null and fails like any other bad value.
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.when(col.rlike(INTEGER_PATTERN), col.try_cast("int")), _fail(f"{what} (integer)", col)))


def strict_double(col: Column, what: str) -> Column:
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double")), _fail(f"{what} (double)", col)))


def strict_boolean(col: Column, what: str) -> Column:
    low = F.lower(col)
    return F.when(col.isNull(), F.lit(None).cast("boolean")) \
        .when(low.isin("true", "1"), F.lit(True)) \
        .when(low.isin("false", "0"), F.lit(False)) \
        .otherwise(_fail(f"{what} (boolean)", col))


def strict_date(col: Column, what: str) -> Column:
    """Parse ``yyyyMMdd``; an impossible date such as 20240230 stops the job."""
    return F.when(col.isNull(), F.lit(None).cast("date")) \
        .when(is_valid(col, "date"), F.try_to_date(col, "yyyyMMdd")) \
        .otherwise(_fail(f"{what} (yyyyMMdd date)", col))
