"""Erasing chosen people from exports, stores and archived messages.

A row of an export or a store belongs to one user and goes as a whole.  A message
carries the events of many users: only the elements and the key of the erased ones
are taken out, and the rest of its text stays as it was sent, character by character.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickpath.functions.text import tab_fields
from clickpath.operators.messages import explode_envelopes

MESSAGE_KEY = ["topic", "partition", "offset"]

# A quoted text, a bracket, a comma, a colon, or a bare word or number.
_TOKEN = re.compile(r""""(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[\[\]{},:]|[^\s\[\]{},:"']+""", re.DOTALL)


def element_spans(value: str, name: str = "data") -> list[tuple[int, int]]:
    """Start and end of each element of the array in the top-level field ``name`` of a JSON object.

    As with the parser, names and texts may have single quotes, names may have
    none, and of a repeated field the last counts.
    """
    depth, field, begin, end = 0, None, None, 0
    found: list[tuple[int, int]] = []
    inside = False
    last = ""
    for token in _TOKEN.finditer(value):
        text = token.group()
        if depth == 1 and text == ":":
            field = last.strip("\"'")
        if inside and depth == 2 and text in (",", "]"):
            if begin is not None:
                found.append((begin, end))
            begin = None
        elif inside and begin is None:
            begin = token.start()
        if text in ("[", "{"):
            depth += 1
            if depth == 2 and field == name and last == ":":
                inside, found = text == "[", []
        elif text in ("]", "}"):
            depth -= 1
            inside = inside and depth > 1
        last, end = text, token.end()
    return found


def without_elements(value: str, places: list[int]) -> str:
    """``value`` without the elements at ``places`` of its data array, and without the commas they leave."""
    spans = element_spans(value)
    gone = set(places)
    kept = [i for i in range(len(spans)) if i not in gone]
    for i in sorted(gone, reverse=True):
        begin, end = spans[i]
        if kept and i > kept[-1]:
            begin = spans[i - 1][1]  # the comma before goes too
        elif i + 1 < len(spans):
            end = spans[i + 1][0]
        value = value[:begin] + value[end:]
    return value


def tracker_ids(identities: DataFrame, user_ids: list[str]) -> DataFrame:
    """Distinct ``outer_user_id`` of the identities that decrypt to one of ``user_ids``."""
    return identities.where("decrypt_ok").where(F.col("biz_user_id").isin(user_ids)).select("outer_user_id").distinct()


def lines_without(lines: DataFrame, erased: DataFrame, position: int) -> DataFrame:
    """Lines whose tab field ``position`` names none of the ``erased`` tracker ids."""
    owner = F.get(tab_fields("line"), position)
    return lines.withColumn("outer_user_id", owner).join(erased, "outer_user_id", "left_anti").select(*lines.columns)


def rows_without(rows: DataFrame, user_ids: list[str]) -> DataFrame:
    """Rows whose ``user_id``, as text, is none of ``user_ids``."""
    return rows.where(F.col("user_id").isNull() | ~F.col("user_id").cast("string").isin(user_ids))


def erased_elements(messages: DataFrame, erased: DataFrame) -> DataFrame:
    """``places`` of the elements of each message record that belong to an erased tracker id.

    Store this table before use: it is small, and finding it parses all payloads.
    """
    carried = explode_envelopes(messages).join(erased, "outer_user_id", "left_semi")
    return carried.groupBy(*MESSAGE_KEY).agg(F.collect_set("pos").alias("places"))


def mark_messages(messages: DataFrame, erased: DataFrame, elements: DataFrame) -> DataFrame:
    """``messages`` with ``places``, the elements to erase, and ``key_erased``."""
    keys = erased.select(F.col("outer_user_id").alias("key"), F.lit(True).alias("_erased"))
    marked = messages.join(elements, MESSAGE_KEY, "left").join(keys, "key", "left")
    return marked.select(*messages.columns, "places", F.coalesce("_erased", F.lit(False)).alias("key_erased"))


@F.pandas_udf(StringType())
def cut_elements(values: pd.Series, places: pd.Series) -> pd.Series:
    return pd.Series([value if at is None else without_elements(value, at) for value, at in zip(values, places)])


def messages_without(marked: DataFrame) -> DataFrame:
    """The marked messages without the keys and elements to erase; no message goes."""
    columns = [c for c in marked.columns if c not in ("places", "key_erased")]
    cleaned = {"key": F.when(~F.col("key_erased"), F.col("key")), "value": cut_elements("value", "places")}
    touched = marked.where("places is not null").withColumns(cleaned)
    others = marked.where("places is null").withColumn("key", cleaned["key"])
    return touched.select(*columns).unionByName(others.select(*columns))
