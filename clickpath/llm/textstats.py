"""Text statistics as Spark column expressions, linear in the length of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, WHITE_SPACE) != "")
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(word_list: Column, window: int = WINDOW_WORDS) -> Column:
    """Words inside any window of ``window`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes.
    """
    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    windows = bind(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)])
        ),
    )
    found = bind(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w, window)),
    )
    return F.when(F.size(word_list) > window, found).otherwise(0).cast("bigint")


def _covered(windows: Column, window: int) -> Column:
    """Number of positions covered by the windows whose hash occurs more than once."""
    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

    def repeats(s: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(s, i)["x"] == e["x"], F.lit(False))
        kept = F.transform(s, lambda e, i: F.when(same(e, i - 1) | same(e, i + 1), e["i"]))
        return F.filter(kept, lambda i: i.isNotNull())

    starts = F.sort_array(bind(ordered, repeats))
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        starts,
        begin,
        lambda acc, i: F.struct(
            (acc["n"] + i + window - F.greatest(acc["end"], i)).alias("n"), (i + window).alias("end")
        ),
        lambda acc: acc["n"],
    )
