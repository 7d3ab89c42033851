"""Service-day clock arithmetic.

GTFS clock times are ``H:MM:SS`` and the hour may pass 23 for service after
midnight, so they are never parsed as timestamps: they become whole seconds
after the service day's midnight. Board times are printed back without
wrapping the hour (``24:20``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from transit_spark.functions.casts import CLOCK_PATTERN

DEFAULT_ZONE = "+08:00"
_OFFSET = re.compile(r"^([+-])(\d{2}):?(\d{2})$")


def clock_parts(col: Column) -> Column:
    """The ':'-separated parts of a clock value (compute once, then pass to :func:`clock_to_seconds`)."""
    return F.split(col, ":")


def clock_to_seconds(col: Column, what: str = "clock", parts: Column | None = None) -> Column:
    """``3600*H + 60*M + S`` of three ':'-separated integers, no range check; a bad value stops the job.

    ``parts`` may be a column already holding :func:`clock_parts` of ``col``,
    so the value is split once however often the parts are used.
    """
    parts = clock_parts(col) if parts is None else parts
    seconds = (parts.getItem(0).try_cast("int") * 3600 + parts.getItem(1).try_cast("int") * 60
               + parts.getItem(2).try_cast("int"))
    fail = F.raise_error(F.concat(F.lit(f"value does not cast in {what} (H:MM:SS): '"), col, F.lit("'")))
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.when(col.rlike(CLOCK_PATTERN), seconds.cast("int")), fail))


def try_clock_to_seconds(col: Column) -> Column:
    """As :func:`clock_to_seconds`, but null for a value that it would stop at."""
    hours, minutes, seconds = (clock_parts(col).getItem(i).try_cast("int").cast("long") for i in range(3))
    return F.when(col.rlike(CLOCK_PATTERN), (hours * 3600 + minutes * 60 + seconds).try_cast("int"))


def format_hhmm(seconds: Column) -> Column:
    """Seconds after midnight as ``HH:MM``; seconds are cut off and the hour is not wrapped."""
    s = seconds.cast("long")
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%02d:%02d", F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60)))


def format_hhmmss(seconds: Column) -> Column:
    s = seconds.cast("long")
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60),
                        F.pmod(s, F.lit(60))))


def minutes_away(predicted_seconds: Column, now_seconds: Column) -> Column:
    """Whole minutes until a departure, rounded half to even (150 s is 2 minutes)."""
    return F.bround((predicted_seconds - now_seconds) / F.lit(60.0), 0).cast("long")


def zone_offset_seconds(zone: str) -> int | None:
    """Seconds east of UTC for a fixed offset such as ``+08:00``; None for a named zone."""
    m = _OFFSET.match(zone.strip())
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def local_parts(instant: Column, zone: str = DEFAULT_ZONE) -> tuple[Column, Column, Column]:
    """(local date, weekday with Monday 0, whole seconds after local midnight) of an instant.

    A fixed offset is applied arithmetically on epoch seconds, so the session
    time zone never changes the result; a named zone goes through
    ``convert_timezone``.
    """
    offset = zone_offset_seconds(zone)
    if offset is not None:
        local_epoch = F.floor(F.unix_micros(instant) / F.lit(1_000_000)) + F.lit(offset)
        local_day = F.floor(local_epoch / F.lit(86400))
        local_date = F.date_from_unix_date(local_day.cast("int"))
        weekday = F.pmod(local_day + F.lit(3), F.lit(7)).cast("int")
        seconds = F.pmod(local_epoch, F.lit(86400)).cast("int")
        return local_date, weekday, seconds
    local = F.convert_timezone(None, F.lit(zone), instant)
    local_date = F.to_date(local)
    weekday = F.weekday(local)
    seconds = (F.hour(local) * 3600 + F.minute(local) * 60 + F.floor(F.second(local))).cast("int")
    return local_date, weekday, seconds


def batch_id_of(instant: Column) -> Column:
    """A batch id for a load instant: ``yyyyMMdd'T'HHmmss'Z'`` in UTC, which sorts by time as text."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), instant), "yyyyMMdd'T'HHmmss'Z'")
