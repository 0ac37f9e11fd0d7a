"""Tables per business user and per label, joined from events, identities, verifications and scores.

Every source is reduced to one row per user (and day, dimension or label) before
it meets another, so a user with many events costs no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.times import strict_timestamp
from clickpath.operators.auth import latest_per_user
from clickpath.operators.events import distinct_valid_lines
from clickpath.operators.labels import label_records
from clickpath.operators.scores import latest_scores


def identity_pairs(identities: DataFrame) -> DataFrame:
    """Distinct ``outer_user_id, biz_user_id`` of the identities that decrypt."""
    return identities.where("decrypt_ok").select("outer_user_id", "biz_user_id").distinct()


def activity_per_user(event_lines: DataFrame) -> DataFrame:
    """Distinct valid lines of each tracker user, with the first and last time that parses."""
    lines = distinct_valid_lines(event_lines, ["outer_user_id", "event_time"])
    timed = lines.select("outer_user_id", strict_timestamp(F.col("event_time")).alias("ts"))
    return timed.groupBy("outer_user_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_event_time"), F.max("ts").alias("last_event_time")
    )


def user_profiles(event_lines: DataFrame, identities: DataFrame, auth: DataFrame, scores: DataFrame) -> DataFrame:
    """One row for each business id that an identity, a verification record or a score names.

    The sources are laid under each other, each with its own columns, and one
    aggregation merges them; so an id that only one source knows needs no outer
    join.
    """
    trackers = identity_pairs(identities).join(activity_per_user(event_lines), "outer_user_id", "left")
    person = F.struct("gender", "province", "city").alias("person")
    verified = latest_per_user(auth).select(F.col("user_id").alias("biz_user_id"), person)
    entries = F.transform("attr_val_ids", lambda value: F.struct(F.col("dimension_id"), value.alias("attr_val_id")))
    scored = latest_scores(scores).select(F.col("user_id").cast("string").alias("biz_user_id"), entries.alias("entries"))
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [trackers, verified, scored])
    return (
        merged.where("biz_user_id is not null")
        .groupBy("biz_user_id")
        .agg(
            F.sort_array(F.collect_list("outer_user_id")).alias("outer_user_ids"),
            F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"),
            F.min("first_event_time").alias("first_event_time"),
            F.max("last_event_time").alias("last_event_time"),
            F.max("person").alias("person"),
            F.sort_array(F.flatten(F.collect_list("entries"))).alias("scores"),
        )
        .select(
            "biz_user_id", "outer_user_ids", "n_events", "first_event_time", "last_event_time", "person.*", "scores"
        )
    )


def label_activity(event_lines: DataFrame, identities: DataFrame, auth: DataFrame, rules: DataFrame) -> DataFrame:
    """``event_day, attr_val_id, n_events, n_users`` of the tracker users who carry a label.

    ``rules`` are those of one attribute; a business user's label comes from the
    newest verification record.  A tracker user carries each different label of its
    business users once, or null without any, so an event counts once for a label
    however many of them share it.
    """
    labels = label_records(latest_per_user(auth), rules).where("attr_val_id is not null")
    carried = (
        identity_pairs(identities)
        .join(labels.select(F.col("user_id").alias("biz_user_id"), "attr_val_id"), "biz_user_id")
        .select("outer_user_id", "attr_val_id")
        .distinct()
    )
    lines = distinct_valid_lines(event_lines, ["event_day", "outer_user_id"])
    per_user = lines.groupBy("event_day", "outer_user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.join(carried, "outer_user_id", "left")
        .groupBy("event_day", "attr_val_id")
        .agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users"))
    )
