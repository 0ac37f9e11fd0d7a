"""Identity-verification ("auth") records kept in a key-ordered store.

The row key is ``D{yyyyMMddHHmmss}DU{user padded to 10}UR{record no}R``; its
time is the record time, which can differ from the ``auth_time`` column for
records written late.  Time-range work reads only the key range of the store
(the bounds are pushed to the Parquet scan) and then checks the typed time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.times import DATE_FMT, DATE_RE, strict_date, strict_timestamp, ts_literal
from clickpath.operators.keyed import key_time, scan_by_date

AUTH_COLUMNS = [
    "row_key",
    "user_id",
    "name",
    "id_card",
    "gender",
    "birthday",
    "province",
    "city",
    "auth_time",
]
GENDERS = ["男", "女"]  # the two documented values: male, female


def records_in_range(auth: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Records whose key time lies from ``start`` to ``end``, both seconds included."""
    in_keys = scan_by_date(auth, start, end)
    t = key_time()
    upper = end + _dt.timedelta(seconds=1)
    return in_keys.where((t >= ts_literal(start)) & (t < ts_literal(upper)))


def count_in_range(auth: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """One row ``n``: the records in range (rows, not users); 0 when none."""
    return records_in_range(auth, start, end).agg(F.count(F.lit(1)).alias("n"))


def daily_counts(auth: DataFrame) -> DataFrame:
    """Records and distinct users per calendar day of the key time."""
    return (
        auth.withColumn("day", F.to_date(key_time()))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("user_id").alias("n_users"))
    )


def latest_per_user(auth: DataFrame) -> DataFrame:
    """Each user's record with the latest key time (ties: greatest row key), and the count.

    A single aggregation: ``max`` over a struct that starts with the ordering
    columns, combined map-side, so a user with many records costs no window.
    """
    ordered = F.struct(key_time().alias("_t"), *[F.col(c) for c in AUTH_COLUMNS])
    return auth.groupBy("user_id").agg(
        F.max(ordered).alias("_r"), F.count(F.lit(1)).alias("n_records")
    ).select(*[F.col(f"_r.{c}").alias(c) for c in AUTH_COLUMNS], "n_records")


def validation_reasons(auth: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted list of failed format checks (empty when none)."""
    birthday_ok = strict_date(F.col("birthday"), DATE_FMT, DATE_RE).isNotNull()
    gender_ok = F.coalesce(F.col("gender").isin(GENDERS), F.lit(False))
    auth_ts = strict_timestamp(F.col("auth_time"))
    t = key_time()
    checks = [
        F.when(~birthday_ok, F.lit("bad_birthday")),
        F.when(~gender_ok, F.lit("bad_gender")),
        F.when(auth_ts.isNull(), F.lit("bad_time")),
        F.when(auth_ts.isNotNull() & ~auth_ts.eqNullSafe(t), F.lit("time_mismatch")),
        F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("missing_name")),
    ]
    return auth.withColumn("reasons", F.sort_array(F.array_compact(F.array(*checks))))


def invalid_records(auth: DataFrame) -> DataFrame:
    """Whole records that fail at least one check, with ``reasons``."""
    return validation_reasons(auth).where(F.size("reasons") > 0)


def region_from_id_card(auth: DataFrame, regions: DataFrame) -> DataFrame:
    """Region of each verified user by the first six characters of the latest record's card.

    ``regions`` is the fixed-size table ``region_code, province, city``.  The
    derived region is null for a code it doesn't have; ``agrees`` tells whether
    the record states the same province, and is null where either is missing.
    """
    codes = regions.select(
        F.col("region_code").alias("region_prefix"),
        F.col("province").alias("derived_province"),
        F.col("city").alias("derived_city"),
    )
    latest = latest_per_user(auth).withColumn("region_prefix", F.substring("id_card", 1, 6))
    return latest.join(F.broadcast(codes), "region_prefix", "left").select(
        "user_id",
        "id_card",
        "region_prefix",
        "derived_province",
        "derived_city",
        F.col("province").alias("stated_province"),
        F.col("city").alias("stated_city"),
        (F.col("derived_province") == F.col("province")).alias("agrees"),
    )

