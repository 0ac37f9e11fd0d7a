"""Per-user attribute scores.

Score rows are ``dimension_id, ts, user_id, attr_val_id``.  One user id recurs
throughout the table, so both jobs aggregate in two map-side-combined steps
and never join rows back to their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (user, dimension): the latest ``ts`` and the distinct values scored at it."""
    per_instant = scores.groupBy("user_id", "dimension_id", "ts").agg(
        F.collect_set("attr_val_id").alias("_vals")
    )
    latest = F.max(F.struct(F.col("ts"), F.col("_vals")))
    return (
        per_instant.groupBy("user_id", "dimension_id")
        .agg(latest.alias("_l"))
        .select(
            "user_id",
            "dimension_id",
            F.col("_l.ts").alias("latest_ts"),
            F.sort_array(F.col("_l._vals")).alias("attr_val_ids"),
        )
    )


def value_counts(scores: DataFrame) -> DataFrame:
    """Rows and distinct users per (dimension, value), the null value included."""
    return scores.groupBy("dimension_id", "attr_val_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )
