"""Expressions for headerless, tab-separated export lines.

Export lines are split on every raw tab: no quoting, no trimming, and empty
fields are kept (a trailing empty field included), so ``'a\\t'`` has two fields
and the empty line has one.  Fields are addressed by 0-based position with
``get``, which yields null past the end instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def tab_fields(line: Column | str = "line") -> Column:
    """All tab-separated fields of ``line``; the limit of -1 keeps trailing empties."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, TAB, -1)


def field(fields: Column, pos: int) -> Column:
    """Field ``pos`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, pos)


def field_when(valid: Column, fields: Column, pos: int) -> Column:
    """Field ``pos`` for valid lines, null for rejected ones."""
    return F.when(valid, F.get(fields, pos))
