"""Strict time parsing.

Times in the exports are text.  A value parses only when it has exactly the
documented shape and names a real instant: ``2024-04-31 00:00:00`` and
``2024-3-1 0:0:0`` are both rejected.  The shape is checked with a regular
expression and the calendar with ``try_to_timestamp``, which yields null
instead of failing the job.  Timestamps are read in the session time zone,
which the jobs pin to UTC.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DATETIME_FMT = "yyyy-MM-dd HH:mm:ss"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
COMPACT_FMT = "yyyyMMddHHmmss"
COMPACT_RE = r"^[0-9]{14}\z"
DAY_FMT = "yyyyMMdd"
DAY_RE = r"^[0-9]{8}\z"
DATE_FMT = "yyyy-MM-dd"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so text times mean the same everywhere."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def strict_timestamp(col: Column, fmt: str = DATETIME_FMT, shape: str = DATETIME_RE) -> Column:
    """Timestamp of ``col`` when it has exactly the shape of ``fmt``; else null."""
    return F.when(col.rlike(shape), F.try_to_timestamp(col, F.lit(fmt)))


def strict_date(col: Column, fmt: str = DATE_FMT, shape: str = DATE_RE) -> Column:
    """Date of ``col`` when it has exactly the shape of ``fmt`` and is a real day."""
    return F.to_date(strict_timestamp(col, fmt, shape))


def parse_bound(text: str, fmt: str = "%Y%m%d%H%M%S") -> _dt.datetime:
    """Parse a range bound on the Spark driver, strictly; raises ``ValueError``."""
    width = len(_dt.datetime(2000, 1, 1).strftime(fmt))
    if not isinstance(text, str) or len(text) != width or not text.isascii() or not text.isdigit():
        raise ValueError(f"bound {text!r} does not match {fmt}")
    return _dt.datetime.strptime(text, fmt)


def parse_range(start: str, end: str, fmt: str = "%Y%m%d%H%M%S") -> tuple[_dt.datetime, _dt.datetime]:
    """Both bounds of an inclusive range; raises when either is bad or start > end."""
    lo, hi = parse_bound(start, fmt), parse_bound(end, fmt)
    if lo > hi:
        raise ValueError(f"range start {start} is after its end {end}")
    return lo, hi


def as_datetime(value: str | _dt.datetime | _dt.date) -> _dt.datetime:
    """A ``datetime`` from a datetime, a date, or text as ``yyyy-MM-dd HH:mm:ss``,
    ``yyyy-MM-dd``, ``yyyyMMddHHmmss`` or ``yyyyMMdd``; raises ``ValueError``."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    for fmt, shape in (
        ("%Y-%m-%d %H:%M:%S", "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
        ("%Y-%m-%d", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        ("%Y%m%d%H%M%S", "[0-9]{14}"),
        ("%Y%m%d", "[0-9]{8}"),
    ):
        if isinstance(value, str) and re.fullmatch(shape, value):
            return _dt.datetime.strptime(value, fmt)
    raise ValueError(f"not a time: {value!r}")


def ts_literal(value: _dt.datetime) -> Column:
    """A UTC timestamp literal for a naive ``datetime``."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")), "yyyy-MM-dd HH:mm:ss.SSSSSS")
