"""Tracker event lines: parsing, selection and activity statistics.

An event line has at least nine tab-separated fields; positions 1, 2, 4, 5, 7
and 8 are ``device_id``, ``outer_user_id``, ``event_name``, ``event_id``,
``event_time`` and ``event_day``, all kept as verbatim strings.  Ids are
compared as exact strings, so ``'07'``, ``'7'`` and ``'7 '`` are three users.

All statistics are single-pass aggregations: Spark combines partial results on
the map side before the shuffle, so a user or a line that holds a large share
of all rows costs one row per input partition, not one task's worth of rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.text import field_when, tab_fields
from clickpath.functions.times import DAY_FMT, DAY_RE, strict_date, strict_timestamp
from clickpath.operators.shaping import computed_once

MIN_EVENT_FIELDS = 9
MIN_ATTR_FIELDS = 3
EVENT_FIELDS = {
    "device_id": 1,
    "outer_user_id": 2,
    "event_name": 4,
    "event_id": 5,
    "event_time": 7,
    "event_day": 8,
}
EVENT_COLUMNS = list(EVENT_FIELDS)
SESSION_FIELD = 3
ATTR_FIELDS = {"event_id": 0, "attr_name": 1, "outer_user_id": 2, "attr_value": 3}


def _event_columns(fields: Column, valid: Column) -> list[Column]:
    return [field_when(valid, fields, pos).alias(name) for name, pos in EVENT_FIELDS.items()]


def parse_event_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One row per line: ``src_file, line_no, valid, n_fields`` and the six fields.

    Lines with fewer than nine fields are kept with ``valid = false`` and null
    fields, so callers can route them to a quarantine table.
    """
    fields = tab_fields("line")
    split = lines.select("src_file", "line_no", "line", fields.alias("_f"))
    valid = F.size("_f") >= MIN_EVENT_FIELDS
    extra = [F.col("line")] if keep_line else []
    parsed = split.select(
        "src_file",
        "line_no",
        valid.alias("valid"),
        F.size("_f").cast("int").alias("n_fields"),
        *_event_columns(F.col("_f"), valid),
        *extra,
    )
    return computed_once(parsed, ["valid", "n_fields", *EVENT_COLUMNS])


def valid_events(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parsed events of the lines with at least nine fields."""
    parsed = parse_event_lines(lines, keep_line=keep_line)
    return parsed.where("valid").drop("valid", "n_fields")


def line_digest(line: str = "line") -> Column:
    """The 32 bytes that stand for a line's text wherever only its identity counts."""
    return F.unhex(F.sha2(F.col(line), 256))


def distinct_lines(lines: DataFrame, min_fields: int, positions: dict[str, int]) -> DataFrame:
    """The named fields of each distinct line text with ``min_fields`` fields or more.

    Copies collapse map-side.  Only the digest of a line and the fields asked
    for are shuffled, not its payload of several kilobytes.
    """
    split = lines.select(line_digest().alias("_digest"), tab_fields("line").alias("_f"))
    wanted = split.where(F.size("_f") >= min_fields).select(
        "_digest", *[F.get("_f", pos).alias(name) for name, pos in positions.items()]
    )
    return wanted.distinct().drop("_digest")


def distinct_valid_lines(lines: DataFrame, columns: list[str] = EVENT_COLUMNS) -> DataFrame:
    """The chosen event columns of each distinct valid line text."""
    return distinct_lines(lines, MIN_EVENT_FIELDS, {name: EVENT_FIELDS[name] for name in columns})


def session_summary(event_lines: DataFrame) -> DataFrame:
    """Per tracker session id (field 3 of a valid line): events, users, devices and time span.

    Each distinct line text counts once, so re-sent lines do not lengthen a
    session.  ``first_time`` and ``last_time`` come from parsable event times
    (UTC); ``duration_sec`` is their difference, null when none parses.  The
    aggregation is combined map-side, so one busy session costs one row per
    input partition before the shuffle.
    """
    positions = {name: EVENT_FIELDS[name] for name in ("outer_user_id", "device_id", "event_time")}
    texts = distinct_lines(event_lines, MIN_EVENT_FIELDS, {"session_id": SESSION_FIELD, **positions})
    parsed = texts.withColumn("ts", strict_timestamp(F.col("event_time")))
    summary = parsed.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("outer_user_id").alias("n_users"),
        F.count_distinct("device_id").alias("n_devices"),
        F.min("outer_user_id").alias("outer_user_id"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
    )
    return summary.select(
        "session_id",
        "outer_user_id",
        "n_users",
        "n_devices",
        "n_events",
        "first_time",
        "last_time",
        (F.unix_timestamp("last_time") - F.unix_timestamp("first_time")).alias("duration_sec"),
    )


def filter_users(df: DataFrame, user_ids: Iterable[str] | None, column: str = "outer_user_id") -> DataFrame:
    """Rows whose ``column`` equals one of ``user_ids`` exactly; ``None`` keeps all.

    An empty list selects nothing.  The list is a literal ``IN`` set, so it is
    meant for a handful of ids; join with a table for large selections.
    """
    if user_ids is None:
        return df
    ids = list(user_ids)
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(ids))


def parse_attr_lines(lines: DataFrame) -> DataFrame:
    """Event-attribute lines: ``src_file, line_no, valid, outer_user_id, fields``.

    A line needs three fields; ``fields`` keeps every field (also of short
    lines) because positions other than 2 are not documented.
    """
    fields = tab_fields("line")
    split = lines.select("src_file", "line_no", fields.alias("fields"))
    valid = F.size("fields") >= MIN_ATTR_FIELDS
    parsed = split.select(
        "src_file",
        "line_no",
        valid.alias("valid"),
        F.when(valid, F.get("fields", 2)).alias("outer_user_id"),
        "fields",
    )
    return computed_once(parsed, ["valid", "outer_user_id", "fields"])


def attribute_pairs(attr_lines: DataFrame) -> DataFrame:
    """Distinct attribute lines with four fields as ``event_id, attr_name, outer_user_id, attr_value``."""
    return distinct_lines(attr_lines, len(ATTR_FIELDS), ATTR_FIELDS)


def join_event_attrs(event_lines: DataFrame, attr_lines: DataFrame) -> DataFrame:
    """Each distinct event line with its attribute pairs (left join on event and user id)."""
    events = distinct_valid_lines(event_lines)
    attrs = attribute_pairs(attr_lines)
    return events.join(attrs, ["event_id", "outer_user_id"], "left").select(
        *EVENT_COLUMNS, "attr_name", "attr_value"
    )


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct valid line text with its copy count and first file."""
    valid = parse_event_lines(lines, keep_line=True).where("valid")
    # Copies agree in all fields, so the least struct is that of the first file.
    grouped = valid.groupBy(line_digest().alias("_digest")).agg(
        F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("src_file", *EVENT_COLUMNS)).alias("_first")
    )
    return grouped.select(
        *[F.col(f"_first.{name}").alias(name) for name in EVENT_COLUMNS],
        "n_copies",
        F.col("_first.src_file").alias("first_src_file"),
    )


def reject_summary(lines: DataFrame) -> DataFrame:
    """Per export file: lines read, lines with too few fields, blank lines."""
    short = F.size(tab_fields("line")) < MIN_EVENT_FIELDS
    return lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(short, 1)).alias("n_rejected"),
        F.count(F.when(F.col("line") == "", 1)).alias("n_blank"),
    )


def delivery_day(src_file: Column) -> Column:
    """The ``yyyyMMdd`` after ``dt=`` in an export path, null when absent."""
    day = F.regexp_extract(src_file, r"dt=([0-9]{8})", 1)
    return F.when(day != "", day)


def late_events(events: DataFrame) -> DataFrame:
    """Events delivered in a folder dated after their own day, with the delay in days."""
    event_date = strict_date(F.col("event_day"), DAY_FMT, DAY_RE)
    delivered = delivery_day(F.col("src_file"))
    delivery_date = strict_date(delivered, DAY_FMT, DAY_RE)
    return (
        events.select(
            "src_file",
            "line_no",
            "event_id",
            "event_day",
            delivered.alias("delivery_day"),
            F.datediff(delivery_date, event_date).alias("days_late"),
        )
        .where(F.col("days_late") >= 1)
    )


def day_mismatches(events: DataFrame) -> DataFrame:
    """Events whose time does not parse (``bad_time``) or whose day disagrees (``day_mismatch``)."""
    ts = strict_timestamp(F.col("event_time"))
    reason = F.when(ts.isNull(), F.lit("bad_time")).when(
        F.date_format(ts, "yyyyMMdd") != F.col("event_day"), F.lit("day_mismatch")
    )
    return events.select(
        "src_file", "line_no", "event_id", "event_time", "event_day", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def daily_active(events: DataFrame) -> DataFrame:
    """Distinct users and devices per event day (exact)."""
    return events.groupBy("event_day").agg(
        F.count_distinct("outer_user_id").alias("n_users"),
        F.count_distinct("device_id").alias("n_devices"),
    )


# Log2 of the registers of a distinct-count sketch: 16 kB each, a standard error under 1 %.
SKETCH_SIZE = 14


def distinct_estimate(column: str) -> Column:
    """Estimated number of distinct values, the empty string included.

    Sketches skip empty strings, so every value gets a constant first letter.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), column), SKETCH_SIZE))


def daily_active_approx(events: DataFrame) -> DataFrame:
    """Sketched estimates of distinct users and devices per event day."""
    return events.groupBy("event_day").agg(
        distinct_estimate("outer_user_id").alias("n_users"),
        distinct_estimate("device_id").alias("n_devices"),
    )


def users_per_event_name_approx(events: DataFrame) -> DataFrame:
    """Sketched estimate of distinct users per event name."""
    return events.groupBy("event_name").agg(distinct_estimate("outer_user_id").alias("n_users"))


def events_per_user_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event day: the number of users and approximate quantiles of lines per user."""
    per_user = events.groupBy("event_day", "outer_user_id").agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return (
        per_user.groupBy("event_day")
        .agg(F.count(F.lit(1)).alias("n_users"), q.alias("_q"))
        .select(
            "event_day",
            "n_users",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def top_users(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most lines, their count and their share of all lines.

    The top-k is planned as a per-partition top-k followed by a merge of ``k``
    rows per partition, never a global sort.
    """
    per_user = events.groupBy("outer_user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    total = per_user.select(F.sum("n_lines")).scalar()
    top = per_user.orderBy(F.desc("n_lines"), F.asc("outer_user_id")).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("n_lines"), F.asc("outer_user_id"))).cast("int"),
    )
    return ranked.select(
        "rank", "outer_user_id", "n_lines", (F.col("n_lines") / total).cast("double").alias("share")
    )


def first_seen(events: DataFrame) -> DataFrame:
    """Per user: earliest parsable event time and the number of lines."""
    return events.groupBy("outer_user_id").agg(
        F.min(strict_timestamp(F.col("event_time"))).alias("first_time"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def daily_event_counts(event_lines: DataFrame) -> DataFrame:
    """Distinct lines and distinct users per event day and name."""
    lines = distinct_valid_lines(event_lines, ["event_day", "event_name", "outer_user_id"])
    return lines.groupBy("event_day", "event_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("outer_user_id").alias("n_users"),
    )


def top_event_names(event_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent event names of each day, counting distinct lines."""
    counts = distinct_valid_lines(event_lines, ["event_day", "event_name"]).groupBy("event_day", "event_name").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    w = Window.partitionBy("event_day").orderBy(F.desc("n_events"), F.asc("event_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("event_day", "rank", "event_name", "n_events")
    )


def shared_devices(events: DataFrame, min_users: int = 2) -> DataFrame:
    """Devices seen with at least ``min_users`` distinct users, and those users in order."""
    pairs = events.select("device_id", "outer_user_id").distinct()
    degrees = pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_users"))
    shared = pairs.join(degrees.where(F.col("n_users") >= min_users), "device_id")
    return shared.groupBy("device_id", "n_users").agg(F.sort_array(F.collect_list("outer_user_id")).alias("user_ids"))
