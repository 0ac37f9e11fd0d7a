"""User properties and the identity table.

A property line has at least six tab-separated fields: 1 ``outer_user_id``,
3 ``prop_name`` and 5 ``prop_value``.  When the name is exactly
``app_user_id`` the value is the business user id encrypted with AES-128 ECB
(see :mod:`clickpath.functions.crypto`).  The identity table maps tracker ids
to decrypted business ids, one row per qualifying line; failed decryptions are
kept with a null id and ``decrypt_ok = false`` rather than dropped, so they can
be counted and repaired.

Decryption runs once per property line, before any join with events, so the
cost grows with the number of users, not with the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.crypto import decrypt_failure_reason, decrypt_hex, encrypt_hex
from clickpath.functions.text import field_when, tab_fields
from clickpath.operators.shaping import computed_once

MIN_PROPERTY_FIELDS = 6
APP_USER_ID = "app_user_id"


def parse_property_lines(lines: DataFrame) -> DataFrame:
    """One row per line: ``src_file, line_no, valid, outer_user_id, prop_name, prop_value``.

    ``rejected_line`` holds the text of lines with too few fields.
    """
    split = lines.select("src_file", "line_no", "line", tab_fields("line").alias("_f"))
    valid = F.size("_f") >= MIN_PROPERTY_FIELDS
    f = F.col("_f")
    parsed = split.select(
        "src_file",
        "line_no",
        valid.alias("valid"),
        field_when(valid, f, 1).alias("outer_user_id"),
        field_when(valid, f, 3).alias("prop_name"),
        field_when(valid, f, 5).alias("prop_value"),
        F.when(~valid, F.col("line")).alias("rejected_line"),
    )
    return computed_once(parsed, ["valid", "outer_user_id", "prop_name", "prop_value", "rejected_line"])


def named_property(props: DataFrame, name: str = APP_USER_ID) -> DataFrame:
    """Valid property rows whose name equals ``name`` exactly (case and spaces count)."""
    return props.where(F.col("valid") & (F.col("prop_name") == name))


def identity_lines(property_lines: DataFrame, name: str = APP_USER_ID) -> DataFrame:
    """Qualifying ``app_user_id`` lines: ``src_file, line_no, outer_user_id, cipher``."""
    props = named_property(parse_property_lines(property_lines), name)
    return props.select("src_file", "line_no", "outer_user_id", F.col("prop_value").alias("cipher"))


def decrypt_identities(lines: DataFrame, key: str | bytes) -> DataFrame:
    """Add ``biz_user_id`` and ``decrypt_ok`` to rows that carry a ``cipher`` column."""
    biz = decrypt_hex(F.col("cipher"), key)
    return computed_once(lines.withColumn("biz_user_id", biz), ["biz_user_id"]).withColumn(
        "decrypt_ok", F.col("biz_user_id").isNotNull()
    )


def build_identities(property_lines: DataFrame, key: str | bytes, keep_source: bool = False) -> DataFrame:
    """The identity table: ``outer_user_id, cipher, biz_user_id, decrypt_ok``.

    One row per qualifying line, repeated lines included; with ``keep_source``
    the ``src_file`` and ``line_no`` of each line are kept too.
    """
    ids = decrypt_identities(identity_lines(property_lines), key)
    cols = ["outer_user_id", "cipher", "biz_user_id", "decrypt_ok"]
    return ids.select(*(["src_file", "line_no"] if keep_source else []), *cols)


def resolved_users(identities: DataFrame) -> DataFrame:
    """Distinct tracker ids with at least one successful decryption."""
    return identities.where("decrypt_ok").select("outer_user_id").distinct()


def decrypt_failures(property_lines: DataFrame, key: str | bytes) -> DataFrame:
    """Qualifying lines whose ciphertext fails, with ``not_hex``, ``bad_padding`` or ``bad_utf8``."""
    reason = decrypt_failure_reason(F.col("cipher"), key)
    return (
        computed_once(identity_lines(property_lines).withColumn("reason", reason), ["reason"])
        .where(F.col("reason").isNotNull())
        .select("src_file", "line_no", "outer_user_id", "cipher", "reason")
    )


def failure_summary(property_lines: DataFrame, key: str | bytes) -> DataFrame:
    """Per property export file: ``app_user_id`` lines, those that decrypt, and failures by reason."""
    reason = decrypt_failure_reason(F.col("cipher"), key)
    lines = computed_once(identity_lines(property_lines).withColumn("reason", reason), ["reason"])
    return lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_decrypted"),
        F.count(F.when(F.col("reason") == "not_hex", 1)).alias("n_not_hex"),
        F.count(F.when(F.col("reason") == "bad_padding", 1)).alias("n_bad_padding"),
        F.count(F.when(F.col("reason") == "bad_utf8", 1)).alias("n_bad_utf8"),
    )


def pseudonymise(df: DataFrame, column: str, key: str | bytes, out: str = "cipher") -> DataFrame:
    """Add ``out``: the deterministic ciphertext of ``column`` (equal ids, equal ciphers)."""
    return df.withColumn(out, encrypt_hex(F.col(column), key))


def rotate_key(property_lines: DataFrame, old_key: str | bytes, new_key: str | bytes) -> DataFrame:
    """Re-encrypt every qualifying ``app_user_id`` value under ``new_key``.

    Lines that do not decrypt under ``old_key`` keep a null ``new_cipher`` and
    ``rotated = false``; they are the rotation's exception report.
    """
    lines = identity_lines(property_lines)
    plain = decrypt_hex(F.col("cipher"), old_key)
    return lines.select(
        "src_file",
        "line_no",
        "outer_user_id",
        F.col("cipher").alias("old_cipher"),
        encrypt_hex(plain, new_key).alias("new_cipher"),
    ).withColumn("rotated", F.col("new_cipher").isNotNull())


def identity_fanout(identities: DataFrame, min_ids: int = 2) -> DataFrame:
    """Tracker ids that map to at least ``min_ids`` distinct business ids."""
    pairs = identities.where("decrypt_ok").select("outer_user_id", "biz_user_id").distinct()
    return (
        pairs.groupBy("outer_user_id")
        .agg(
            F.count(F.lit(1)).alias("n_biz"),
            F.sort_array(F.collect_list("biz_user_id")).alias("biz_user_ids"),
        )
        .where(F.col("n_biz") >= min_ids)
    )


def unmatched_users(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Users with events but no successful identity, with line and identity-line counts.

    Both sides are aggregated to one row per user before they are joined, so
    the join never sees a hot user's individual events.
    """
    per_user = events.groupBy("outer_user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    per_identity = identities.groupBy("outer_user_id").agg(
        F.count(F.lit(1)).alias("n_identity_lines"),
        F.max(F.col("decrypt_ok").cast("int")).alias("_ok"),
    )
    return (
        per_user.join(per_identity, "outer_user_id", "left")
        .where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
        .select(
            "outer_user_id",
            "n_lines",
            F.coalesce(F.col("n_identity_lines"), F.lit(0)).cast("bigint").alias("n_identity_lines"),
        )
    )


def coverage_by_day(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Per event day: events, events whose user resolves, and the share.

    Events are first reduced to counts per (day, user) so the join with the
    resolved-user set moves one row per day and user.
    """
    per_day_user = events.groupBy("event_day", "outer_user_id").agg(F.count(F.lit(1)).alias("n"))
    resolved = resolved_users(identities).withColumn("_resolved", F.lit(True))
    joined = per_day_user.join(resolved, "outer_user_id", "left")
    return (
        joined.groupBy("event_day")
        .agg(
            F.sum("n").alias("n_events"),
            F.coalesce(F.sum(F.when(F.col("_resolved"), F.col("n"))), F.lit(0)).alias("n_resolved"),
        )
        .select(
            "event_day",
            F.col("n_events").cast("bigint").alias("n_events"),
            F.col("n_resolved").cast("bigint").alias("n_resolved"),
            (F.col("n_resolved") / F.col("n_events")).cast("double").alias("share"),
        )
    )
