"""User labels from declarative attribute definitions.

A definition document is a JSON attribute ``{id, name, attrValList: [{id,
name, rule}]}``.  A record gets, for each attribute, the id of the first
listed value whose *name* equals the record's column exactly (null equals
null); otherwise a null label.  ``rule`` is carried as data and never
evaluated.

The definitions are a small, fixed-size table: they are reduced to one
winning value per (attribute, name) and broadcast, so labelling is a single
map-side pass over the records with no shuffle of record rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.messages import JSON_OPTIONS, object_items
from clickpath.operators.shaping import with_object

# Ids are read as text, so that a quoted number doesn't make a document unreadable.
ATTR_FIELDS = "id: string, name: string"
VALUE_FIELDS = ["id", "name", "rule"]
RULE_COLUMNS = ["def_id", "attr_id", "attr_name", "pos", "val_id", "val_name", "rule"]


def parsed_definitions(defs: DataFrame) -> DataFrame:
    """``def_id, doc, attr``; ``attr`` is null where ``doc`` isn't one JSON object."""
    return with_object(defs.select("def_id", "doc"), "doc", ATTR_FIELDS, "attr")


def load_rules(defs: DataFrame) -> DataFrame:
    """One rule row per listed value: ``def_id, attr_id, attr_name, pos, val_id, val_name, rule``.

    A document with an empty, null or missing value list gives one row with
    null ``pos``, ``val_id``, ``val_name`` and ``rule``; an element that is no object
    keeps its row, with null value columns.  Documents that do not parse give none (see :func:`rejected_definitions`).
    """
    listed = parsed_definitions(defs).where("attr is not null").select(
        "def_id",
        F.col("attr.id").try_cast("int").alias("attr_id"),
        F.col("attr.name").alias("attr_name"),
        F.posexplode_outer(object_items(F.col("doc"), "attrValList", VALUE_FIELDS)).alias("pos", "item"),
    )
    value = F.from_json("item", ", ".join(f"{name} string" for name in VALUE_FIELDS), JSON_OPTIONS)
    exploded = listed.withColumn("v", value)
    return exploded.select(
        "def_id",
        "attr_id",
        "attr_name",
        F.col("pos").cast("int").alias("pos"),
        F.col("v.id").try_cast("int").alias("val_id"),
        F.col("v.name").alias("val_name"),
        F.col("v.rule").alias("rule"),
    )


def rejected_definitions(defs: DataFrame) -> DataFrame:
    """Definition documents that do not parse as one JSON object (the quarantine)."""
    return parsed_definitions(defs).where("attr is null").select("def_id", "doc")


def first_matches(rules: DataFrame) -> DataFrame:
    """The winning value per (attribute, value name): the first by ``def_id`` then ``pos``."""
    first = F.min(F.struct("def_id", "pos", "val_id"))
    return (
        rules.where(F.col("pos").isNotNull())
        .groupBy("attr_id", "val_name")
        .agg(first.alias("_f"))
        .select("attr_id", "val_name", F.col("_f.val_id").alias("attr_val_id"))
    )


def label_records(records: DataFrame, rules: DataFrame, column: str = "gender") -> DataFrame:
    """One row per record and defined attribute: ``row_key, user_id, attr_id, attr_val_id``.

    The list of attribute ids (bounded by the fixed-size definition table) is
    a scalar subquery, exploded beside each record; each (record, attribute)
    then looks up its value with a broadcast null-safe join, and records
    without a match keep a null label.
    """
    attr_ids = rules.select(F.sort_array(F.collect_set("attr_id"))).scalar()
    winners = first_matches(rules)
    paired = records.select(
        "row_key", "user_id", F.col(column).alias("_value"), F.explode(attr_ids).alias("attr_id")
    )
    cond = (paired["attr_id"] == winners["attr_id"]) & paired["_value"].eqNullSafe(winners["val_name"])
    return paired.join(F.broadcast(winners), cond, "left").select(
        "row_key", "user_id", paired["attr_id"], "attr_val_id"
    )


def label_value_counts(labels: DataFrame) -> DataFrame:
    """Label rows and distinct users per (attribute, value), the null value included."""
    return labels.groupBy("attr_id", "attr_val_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("user_id").alias("n_users")
    )
