"""Composite row keys of the key-ordered tables.

Each key part sits between two copies of a tag letter, so keys sort by their
parts in order.  Times are ``yyyyMMddHHmmss`` (UTC), user ids are zero-padded
to 10 digits and dimension and value ids to 5.  Spark's ``lpad`` truncates a
value longer than the width, which would silently break key order, so every
padded part comes with a check (:func:`fits`) and rows that fail it are
rejected instead.

Scan bounds end in ``!`` (0x21) or ``~`` (0x7E), which sort below and above
every digit and letter: ``[prefix + '!', prefix + '~')`` holds every key that
starts with ``prefix`` followed by more text.

Layouts (``t`` time, ``u`` user, ``e`` event id, ``v`` device, ``d``
dimension, ``a`` attribute value)::

    user_time  U{u:10}UD{t}DE{e}E
    device     V{v}VE{e}E
    date       D{t}DU{u:10}UE{e}E
    score      I{d:5}ID{t}DU{u:10}UA{a:5}A
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_WIDTH = 10
SMALL_WIDTH = 5
LOW = "!"
HIGH = "~"


def tagged(tag: str, part: Column) -> Column:
    """``tag + part + tag``."""
    return F.concat(F.lit(tag), part, F.lit(tag))


def padded(num: Column, width: int) -> Column:
    """Decimal text of a non-negative integer column, zero-padded to ``width``."""
    return F.lpad(num.cast("string"), width, "0")


def fits(num: Column, width: int) -> Column:
    """True when ``num`` is a non-null integer in ``0 .. 10**width - 1``."""
    return num.isNotNull() & (num >= 0) & (num < F.lit(10**width))


def key_time(ts: Column) -> Column:
    """``yyyyMMddHHmmss`` of a timestamp (fractions dropped)."""
    return F.date_format(ts, "yyyyMMddHHmmss")


def user_time_key(user: Column, ts: Column, event_id: Column) -> Column:
    return F.concat(
        tagged("U", padded(user, USER_WIDTH)), tagged("D", key_time(ts)), tagged("E", event_id)
    )


def device_key(device_id: Column, event_id: Column) -> Column:
    return F.concat(tagged("V", device_id), tagged("E", event_id))


def date_key(ts: Column, user: Column, event_id: Column) -> Column:
    return F.concat(
        tagged("D", key_time(ts)), tagged("U", padded(user, USER_WIDTH)), tagged("E", event_id)
    )


def score_key(dimension_id: Column, ts: Column, user_id: Column, attr_val: Column) -> Column:
    return F.concat(
        tagged("I", padded(dimension_id, SMALL_WIDTH)),
        tagged("D", key_time(ts)),
        tagged("U", padded(user_id, USER_WIDTH)),
        tagged("A", padded(attr_val, SMALL_WIDTH)),
    )


# Bounds, computed on the Spark driver from validated parameters.


def _pad(value: int, width: int) -> str:
    if not isinstance(value, int) or value < 0 or value >= 10**width:
        raise ValueError(f"{value!r} does not fit in {width} digits")
    return str(value).rjust(width, "0")


def _t(value: _dt.datetime) -> str:
    return value.strftime("%Y%m%d%H%M%S")


def date_bounds(start: _dt.datetime, end: _dt.datetime) -> tuple[str, str]:
    """Keys of the date layout with a time from ``start`` to ``end``, both seconds included."""
    return f"D{_t(start)}D{LOW}", f"D{_t(end)}D{HIGH}"


def user_bounds(first: int, last: int) -> tuple[str, str]:
    """Keys of the user layouts for users ``first`` to ``last`` inclusive."""
    return f"U{_pad(first, USER_WIDTH)}U{LOW}", f"U{_pad(last, USER_WIDTH)}U{HIGH}"


def user_time_bounds(user: int, start: _dt.datetime, end: _dt.datetime) -> tuple[str, str]:
    u = _pad(user, USER_WIDTH)
    return f"U{u}UD{_t(start)}D{LOW}", f"U{u}UD{_t(end)}D{HIGH}"


def user_day_bounds(user: int, first_day: _dt.datetime, last_day: _dt.datetime) -> tuple[str, str]:
    """Whole days: the bound stops after the day, so every time within it is covered."""
    u = _pad(user, USER_WIDTH)
    return f"U{u}UD{first_day:%Y%m%d}{LOW}", f"U{u}UD{last_day:%Y%m%d}{HIGH}"


def device_bounds(device_id: str) -> tuple[str, str]:
    return f"V{device_id}V{LOW}", f"V{device_id}V{HIGH}"


def score_bounds(dimension_id: int, ts: _dt.datetime, user_id: int) -> tuple[str, str]:
    prefix = f"I{_pad(dimension_id, SMALL_WIDTH)}ID{_t(ts)}DU{_pad(user_id, USER_WIDTH)}U"
    return prefix + LOW, prefix + HIGH
