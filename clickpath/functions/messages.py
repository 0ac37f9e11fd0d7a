"""Expressions for JSON message values.

A message value is *valid* when it is non-null, non-empty and parses as one
JSON object.  Parsing is lenient the way the producers are: single quotes and
unquoted field names are accepted.  Its *business type* is the top-level
``businessType``: a JSON string as is, any other non-null JSON value as its
compact JSON text, and null when the field is missing or null.  With a repeated
key the last one wins.

The parser stops after the first object, so a value is read as an array between
brackets with an end mark behind it: only a value that is exactly one object
gives an array of that object and the mark.  The mark holds a hash of the value,
which a value can't carry itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "PERMISSIVE"}
END_MARK = "_end"

EVENT_FIELDS = ["deviceId", "outerUserId", "eventName", "eventId"]


def end_mark(value: Column) -> Column:
    return F.xxhash64(value).cast("string")


def parse_marked(value: Column, fields: str) -> Column:
    """``value`` and its end mark, read as objects with ``fields`` (a DDL list)."""
    marked = F.concat(F.lit("["), value, F.lit(f',{{"{END_MARK}":"'), end_mark(value), F.lit('"}]'))
    return F.from_json(marked, f"array<struct<{fields}, {END_MARK}: string>>", JSON_OPTIONS)


def only_object(parsed: Column, value: Column) -> Column:
    """The struct of a parsed value that is one JSON object; null for any other."""
    return F.when((F.size(parsed) == 2) & (F.get(parsed, 1)[END_MARK] == end_mark(value)), F.get(parsed, 0))


# A list element that is text and may itself start an object.
TEXT_OBJECT = r"""[\[,]\s*["'](?:\s|\\[nrt])*(?:\{|\\u00)"""


def object_items(value: Column, name: str, fields: list[str]) -> Column:
    """The elements of the array in field ``name`` as JSON text, null where they aren't objects with any of ``fields``.

    Null unless the field is an array.  The parser returns text as it is, so a text
    that holds an object looks like one.  Only in values where that may be so is
    each element also looked up by its position.
    """
    items = F.from_json(value, f"{name} array<string>", JSON_OPTIONS)[name]
    whole = F.from_json(value, f"{name} string", JSON_OPTIONS)[name]

    def checked(text: Column) -> Column:
        def kept(item: Column, place: Column) -> Column:
            path = F.concat(F.lit("$["), place.cast("string"), F.lit("]."))
            found = [F.call_function("get_json_object", text, F.concat(path, F.lit(field))) for field in fields]
            return F.when(F.coalesce(*found).isNotNull(), item)

        return F.transform(items, kept)

    # The one-element array has the list's text made once, not for each element.
    return F.when(value.rlike(TEXT_OBJECT), F.get(F.transform(F.array(whole), checked), 0)).otherwise(items)


def data_items(value: Column) -> Column:
    """The elements of the ``data`` array of an envelope as JSON text; null unless it is an array."""
    return object_items(value, "data", EVENT_FIELDS)


def event_item(item: Column) -> Column:
    """The event fields of one element; null fields where it isn't an object."""
    return F.from_json(item, ", ".join(f"{name} string" for name in EVENT_FIELDS), JSON_OPTIONS)
