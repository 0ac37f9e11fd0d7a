"""Batch operators on message records (``topic, partition, offset, timestamp, key, value``).

The same column expressions serve the streaming jobs in
:mod:`clickpath.streaming.messages`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.messages import data_items, event_item
from clickpath.operators.shaping import with_object


ENVELOPE = "businessType: string"


def with_type(messages: DataFrame) -> DataFrame:
    """Add ``valid`` and ``business_type`` (null for invalid values)."""
    return (
        with_object(messages, "value", ENVELOPE, "_m")
        .withColumns({"valid": F.col("_m").isNotNull(), "business_type": F.col("_m.businessType")})
        .drop("_m")
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Valid messages with their ``business_type``."""
    return with_type(messages).where("valid").drop("valid")


def validity_by_topic(messages: DataFrame) -> DataFrame:
    """Per topic: all records, null values, invalid values, valid, valid without a type."""
    typed = with_type(messages)
    return typed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(F.col("valid") & F.col("business_type").isNull(), 1)).alias("n_untyped"),
    )


def explode_envelopes(messages: DataFrame) -> DataFrame:
    """One row per event carried in the ``data`` array of a valid envelope."""
    valid = valid_messages(messages.select("topic", "partition", "offset", "value"))
    items = valid.select(
        "topic",
        "partition",
        "offset",
        "business_type",
        F.posexplode(data_items(F.col("value"))).alias("pos", "item"),
    ).withColumn("e", event_item(F.col("item")))
    return items.select(
        "topic",
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        "business_type",
        F.col("e.deviceId").alias("device_id"),
        F.col("e.outerUserId").alias("outer_user_id"),
        F.col("e.eventName").alias("event_name"),
        F.col("e.eventId").alias("event_id"),
    )


def words(messages: DataFrame) -> DataFrame:
    """Words of each value: trailing spaces removed, then split on every single space.

    Null values and values made only of spaces give no words; ``''`` gives one
    empty word, and leading or doubled spaces give empty words.
    """
    kept = messages.where(F.col("value").isNotNull() & ~F.col("value").rlike(r"^ +\z"))
    return kept.select(F.explode(F.split(F.rtrim("value"), " ", -1)).alias("word"))


def word_counts(messages: DataFrame) -> DataFrame:
    return words(messages).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
