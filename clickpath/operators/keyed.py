"""Key-ordered tables: activity and score stores and their range scans.

A key-ordered table is Parquet range-partitioned and sorted on ``row_key``,
so each file and row group covers a narrow key interval and its min/max
statistics let a ``row_key`` range skip everything else.  The date layout is
also partitioned by day, so a time range prunes whole folders before any file
is opened.  Every scan adds a typed predicate beside the key range, because a
key prefix alone cannot tell device ``a`` from device ``aVb``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions import rowkeys as K
from clickpath.functions.times import COMPACT_FMT, COMPACT_RE, strict_timestamp, ts_literal
from clickpath.operators.shaping import computed_once

LAYOUTS = ("user_time", "device", "date")
ACTIVITY_COLUMNS = ["row_key", "outer_user_id", "event_id", "device_id", "event_name", "event_time"]
SCORE_COLUMNS = ["row_key", "dimension_id", "ts_second", "user_id", "attr_val"]


def activity_candidates(events: DataFrame) -> DataFrame:
    """Events with ``qualifies``: a plain decimal user id, a decimal event id and a real time."""
    ts = strict_timestamp(F.col("event_time"))
    user_ok = F.col("outer_user_id").rlike(r"^[1-9][0-9]{0,9}\z")
    qualifies = F.coalesce(user_ok & F.col("event_id").rlike(r"^[0-9]+\z") & ts.isNotNull(), F.lit(False))
    candidates = events.select(
        "src_file",
        "line_no",
        "outer_user_id",
        "event_id",
        "device_id",
        "event_name",
        ts.alias("event_ts"),
        F.when(user_ok, F.col("outer_user_id").cast("bigint")).alias("user"),
        qualifies.alias("qualifies"),
    )
    return computed_once(candidates, ["event_ts", "user", "qualifies"])


def activity_key(layout: str):
    if layout == "user_time":
        return K.user_time_key(F.col("user"), F.col("event_ts"), F.col("event_id"))
    if layout == "device":
        return K.device_key(F.col("device_id"), F.col("event_id"))
    if layout == "date":
        return K.date_key(F.col("event_ts"), F.col("user"), F.col("event_id"))
    raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")


def rows_of(candidates: DataFrame, layout: str = "user_time") -> DataFrame:
    """One row per distinct ``row_key`` of keyable candidates; the smallest ``(src_file, line_no)`` wins.

    Copies collapse in the map-side partial aggregate, so a line delivered
    many times costs one row per input partition.
    """
    rows = candidates.where("qualifies").withColumn("row_key", activity_key(layout))
    best = F.min(
        F.struct("src_file", "line_no", "outer_user_id", "event_id", "device_id", "event_name", "event_ts")
    )
    return rows.groupBy("row_key").agg(best.alias("_b")).select(
        "row_key",
        F.col("_b.outer_user_id").alias("outer_user_id"),
        F.col("_b.event_id").alias("event_id"),
        F.col("_b.device_id").alias("device_id"),
        F.col("_b.event_name").alias("event_name"),
        F.col("_b.event_ts").alias("event_time"),
    )


def rejects_of(candidates: DataFrame) -> DataFrame:
    """Candidates that cannot get a key (bad user id, event id or time), reported, never truncated."""
    return candidates.where(~F.col("qualifies")).select(
        "src_file", "line_no", "outer_user_id", "event_id", "device_id", "event_name"
    )


def activity_rows(events: DataFrame, layout: str = "user_time") -> DataFrame:
    """Activity rows of parsed events under ``layout`` keys."""
    return rows_of(activity_candidates(events), layout)


# Rows per stored file of a key-ordered table (a few hundred megabytes).
ROWS_PER_FILE = 2_000_000


def store_partitions(rows: int, minimum: int = 1, rows_per_file: int = ROWS_PER_FILE) -> int:
    """How many key ranges (and so files) a store of about ``rows`` rows gets.

    ``minimum`` is usually the cluster's default parallelism, so small tables
    still use every core.
    """
    return max(1, minimum, -(-rows // rows_per_file))


def write_keyed(df: DataFrame, path: str, partition_by_day: str | None = None, partitions: int | None = None) -> None:
    """Store ``df`` range-partitioned and sorted on ``row_key``.

    ``partitions`` sets the number of key ranges (see :func:`store_partitions`);
    without it the session's shuffle setting applies.  With
    ``partition_by_day`` (a timestamp column) the table is also split into
    ``day=yyyy-MM-dd`` folders, sorted by day and key.
    """
    keys = ["day", "row_key"] if partition_by_day else ["row_key"]
    if partition_by_day:
        df = df.withColumn("day", F.to_date(F.col(partition_by_day)))
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    writer = ranged.sortWithinPartitions(*keys).write
    if partition_by_day:
        writer = writer.partitionBy("day")
    writer.parquet(path)


def write_activity(events: DataFrame, path: str, layout: str = "user_time", partitions: int | None = None) -> None:
    rows = activity_rows(events, layout)
    write_keyed(rows, path, "event_time" if layout == "date" else None, partitions)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_key_range(table: DataFrame, start: str, stop: str) -> DataFrame:
    """Rows with ``start <= row_key < stop`` in binary order; both bounds reach the scan."""
    return table.where((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop)))


def scan_by_user(table: DataFrame, first: int, last: int) -> DataFrame:
    """Rows of users ``first`` to ``last`` inclusive (user and user-and-time layouts)."""
    if first > last:
        raise ValueError("first user is after last user")
    lo, hi = K.user_bounds(first, last)
    user = F.col("outer_user_id").cast("bigint")
    return scan_key_range(table, lo, hi).where(user.between(first, last))


def scan_by_device(table: DataFrame, device_id: str) -> DataFrame:
    """Rows of exactly ``device_id`` (device layout)."""
    lo, hi = K.device_bounds(device_id)
    return scan_key_range(table, lo, hi).where(F.col("device_id") == device_id)


def scan_by_user_time(table: DataFrame, user: int, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """One user's rows with ``start <= event_time < end + 1 second``."""
    if start > end:
        raise ValueError("start is after end")
    lo, hi = K.user_time_bounds(user, start, end)
    upper = end + _dt.timedelta(seconds=1)
    return scan_key_range(table, lo, hi).where(
        (F.col("event_time") >= ts_literal(start)) & (F.col("event_time") < ts_literal(upper))
    )


def scan_by_user_day(table: DataFrame, user: int, first_day: _dt.datetime, last_day: _dt.datetime) -> DataFrame:
    """One user's rows on the UTC days ``first_day`` to ``last_day`` inclusive."""
    if first_day > last_day:
        raise ValueError("first day is after last day")
    lo, hi = K.user_day_bounds(user, first_day, last_day)
    day = F.to_date("event_time")
    return scan_key_range(table, lo, hi).where(day.between(first_day.date(), last_day.date()))


def scan_by_date(table: DataFrame, start: _dt.datetime, end: _dt.datetime, time_col: str | None = None) -> DataFrame:
    """Rows of the date layout from ``start`` to ``end``, both seconds included.

    A ``day`` partition column, when present, is bounded too so whole day
    folders are pruned.  ``time_col`` adds the typed check on a timestamp.
    """
    if start > end:
        raise ValueError("start is after end")
    lo, hi = K.date_bounds(start, end)
    out = scan_key_range(table, lo, hi)
    if "day" in table.columns:
        out = out.where(F.col("day").between(start.date(), end.date()))
    if time_col:
        upper = end + _dt.timedelta(seconds=1)
        out = out.where((F.col(time_col) >= ts_literal(start)) & (F.col(time_col) < ts_literal(upper)))
    return out


def key_time(row_key: str = "row_key"):
    """The record time of a date-layout key: the 14 digits after the leading ``D``."""
    digits = F.substring(F.col(row_key), 2, 14)
    return F.when(F.col(row_key).startswith("D"), strict_timestamp(digits, COMPACT_FMT, COMPACT_RE))


def score_rows(scores: DataFrame) -> DataFrame:
    """Score details that can be keyed, as one row per distinct score-detail key."""
    ok = score_qualifies()
    attr_val = F.col("attr_val_id").cast("int")
    keyed = scores.where(ok).select(
        F.col("dimension_id").cast("int").alias("dimension_id"),
        F.date_trunc("second", "ts").alias("ts_second"),
        F.col("user_id").cast("bigint").alias("user_id"),
        attr_val.alias("attr_val"),
    )
    keyed = keyed.withColumn(
        "row_key", K.score_key(F.col("dimension_id"), F.col("ts_second"), F.col("user_id"), F.col("attr_val"))
    )
    return keyed.select(*SCORE_COLUMNS).dropDuplicates(["row_key"])


def score_qualifies():
    return F.coalesce(
        F.col("attr_val_id").rlike(r"^[0-9]{1,5}\z")
        & K.fits(F.col("dimension_id"), K.SMALL_WIDTH)
        & K.fits(F.col("user_id"), K.USER_WIDTH)
        & F.col("ts").isNotNull(),
        F.lit(False),
    )


def score_rejects(scores: DataFrame) -> DataFrame:
    """Score details whose parts do not fit the key, reported rather than truncated."""
    return scores.where(~score_qualifies())


def scan_score_details(table: DataFrame, dimension_id: int, ts: _dt.datetime, user_id: int) -> DataFrame:
    """Every stored value of one user for one dimension at one second."""
    lo, hi = K.score_bounds(dimension_id, ts, user_id)
    return scan_key_range(table, lo, hi).where(
        (F.col("dimension_id") == dimension_id)
        & (F.col("user_id") == user_id)
        & (F.col("ts_second") == ts_literal(ts))
    )
