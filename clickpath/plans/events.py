"""Jobs over the tracker's event and event-attribute exports.

Each job takes the Spark session and the folder that holds the exported line
tables (``event_lines.parquet``, ``event_attr_lines.parquet``) and returns a
DataFrame.  The ingest jobs also store what they parse in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import events as ev
from clickpath.plans.common import folder, prepare, table, with_bool_valid

# The tracker user ids the selection jobs pick by default: the heavy test
# account, an ordinary user and a short id.
DEFAULT_USERS = ["4200017", "10000001", "7"]

INGEST_EVENT_COLUMNS = [
    "src_file", "line_no", "valid", "n_fields",
    "device_id", "outer_user_id", "event_name", "event_id", "event_time", "event_day",
]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return ev.valid_events(table(spark, data_dir, "event_lines"))


def ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every event line; store valid rows (``valid=true``) and the quarantine (``valid=false``).

    One pass writes both tables, partitioned by ``valid``; the quarantine also
    has the rejected ``line``.  The result is read back from the store.
    """
    prepare(spark)
    parsed = ev.parse_event_lines(table(spark, data_dir, "event_lines"), keep_line=True)
    parsed = parsed.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    out = folder(spark, "event_table")
    parsed.write.partitionBy("valid").parquet(out)
    return with_bool_valid(spark.read.parquet(out)).select(*INGEST_EVENT_COLUMNS)


def ingest_event_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every event-attribute line; store valid rows and the quarantine, split by ``valid``."""
    prepare(spark)
    parsed = ev.parse_attr_lines(table(spark, data_dir, "event_attr_lines"))
    out = folder(spark, "event_attr_table")
    parsed.write.partitionBy("valid").parquet(out)
    return with_bool_valid(spark.read.parquet(out)).select(
        "src_file", "line_no", "valid", "outer_user_id", "fields"
    )


def events_of_users(spark: SparkSession, data_dir: str, user_ids: list[str] | None = DEFAULT_USERS) -> DataFrame:
    """Valid events of the chosen tracker ids (exact string match)."""
    events = ev.filter_users(_events(spark, data_dir), user_ids)
    return events.select("src_file", "line_no", *ev.EVENT_COLUMNS)


def event_attrs_of_users(spark: SparkSession, data_dir: str, user_ids: list[str] | None = DEFAULT_USERS) -> DataFrame:
    """Valid event-attribute lines of the chosen tracker ids."""
    prepare(spark)
    attrs = ev.parse_attr_lines(table(spark, data_dir, "event_attr_lines")).where("valid")
    return ev.filter_users(attrs, user_ids).select("src_file", "line_no", "outer_user_id", "fields")


def join_event_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event line with its attribute name-value pairs (null pair when it has none)."""
    prepare(spark)
    return ev.join_event_attrs(table(spark, data_dir, "event_lines"), table(spark, data_dir, "event_attr_lines"))


def dedupe_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid event lines with their copy count; stored as the de-duplicated table."""
    prepare(spark)
    out = folder(spark, "deduped_events")
    ev.dedupe_lines(table(spark, data_dir, "event_lines")).write.parquet(out)
    return spark.read.parquet(out)


def event_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines read, lines rejected for too few fields, and blank lines."""
    prepare(spark)
    return ev.reject_summary(table(spark, data_dir, "event_lines"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered in a folder dated after their own day, with the delay in days."""
    return ev.late_events(_events(spark, data_dir))


def event_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose time does not parse or whose day field disagrees with the time."""
    return ev.day_mismatches(_events(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and distinct users per event day and event name."""
    prepare(spark)
    return ev.daily_event_counts(table(spark, data_dir, "event_lines"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct tracker users and devices per event day."""
    return ev.daily_active(_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and devices per event day, estimated with sketches (about 1 % error)."""
    return ev.daily_active_approx(_events(spark, data_dir))


def approx_users_per_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per event name, estimated with sketches."""
    return ev.users_per_event_name_approx(_events(spark, data_dir))


def approx_events_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: users, and approximate median, 90th and 99th percentile of lines per user."""
    return ev.events_per_user_quantiles(_events(spark, data_dir))


def top_users_by_events(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The users with the most event lines and their share: heavy test accounts and skew."""
    return ev.top_users(_events(spark, data_dir), k)


def first_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracker user: the earliest parsable event time and the number of lines."""
    return ev.first_seen(_events(spark, data_dir))


def device_user_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen with more than one tracker user, and those users."""
    return ev.shared_devices(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracker session: its users, devices, events and time span."""
    prepare(spark)
    return ev.session_summary(table(spark, data_dir, "event_lines"))


def top_event_names_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The most frequent event names of each day (three by default)."""
    prepare(spark)
    return ev.top_event_names(table(spark, data_dir, "event_lines"), k)


# Expected-result SQL (DuckDB, tables registered as views under their names): what
# each job above returns, stated directly, for the tests to compare against.

EVENT_FIELDS_SQL = """
split AS (SELECT src_file, line_no, line, string_split(line, chr(9)) AS f FROM event_lines),
ev AS (
  SELECT src_file, line_no, line, f[2] AS device_id, f[3] AS outer_user_id, f[5] AS event_name,
         f[6] AS event_id, f[8] AS event_time, f[9] AS event_day
  FROM split WHERE len(f) >= 9
)"""

STRICT_EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END"
)

INGEST_EVENT_LINES_SQL = f"""
WITH {EVENT_FIELDS_SQL}
SELECT src_file, line_no, len(f) >= 9 AS valid, len(f)::INTEGER AS n_fields,
       CASE WHEN len(f) >= 9 THEN f[2] END AS device_id,
       CASE WHEN len(f) >= 9 THEN f[3] END AS outer_user_id,
       CASE WHEN len(f) >= 9 THEN f[5] END AS event_name,
       CASE WHEN len(f) >= 9 THEN f[6] END AS event_id,
       CASE WHEN len(f) >= 9 THEN f[8] END AS event_time,
       CASE WHEN len(f) >= 9 THEN f[9] END AS event_day
FROM split
"""

INGEST_EVENT_ATTRS_SQL = """
WITH s AS (SELECT src_file, line_no, string_split(line, chr(9)) AS f FROM event_attr_lines)
SELECT src_file, line_no, len(f) >= 3 AS valid, CASE WHEN len(f) >= 3 THEN f[3] END AS outer_user_id,
       f AS fields
FROM s
"""

EVENTS_OF_USERS_SQL = f"""
WITH {EVENT_FIELDS_SQL}
SELECT src_file, line_no, device_id, outer_user_id, event_name, event_id, event_time, event_day
FROM ev WHERE outer_user_id IN ('4200017', '10000001', '7')
"""

EVENT_ATTRS_OF_USERS_SQL = """
WITH s AS (SELECT src_file, line_no, string_split(line, chr(9)) AS f FROM event_attr_lines)
SELECT src_file, line_no, f[3] AS outer_user_id, f AS fields
FROM s WHERE len(f) >= 3 AND f[3] IN ('4200017', '10000001', '7')
"""

JOIN_EVENT_ATTRS_SQL = """
WITH el AS (SELECT DISTINCT line FROM event_lines WHERE len(string_split(line, chr(9))) >= 9),
e AS (SELECT f[2] AS device_id, f[3] AS outer_user_id, f[5] AS event_name, f[6] AS event_id,
             f[8] AS event_time, f[9] AS event_day
      FROM (SELECT string_split(line, chr(9)) AS f FROM el)),
al AS (SELECT DISTINCT line FROM event_attr_lines WHERE len(string_split(line, chr(9))) >= 4),
a AS (SELECT f[1] AS event_id, f[2] AS attr_name, f[3] AS outer_user_id, f[4] AS attr_value
      FROM (SELECT string_split(line, chr(9)) AS f FROM al))
SELECT e.device_id, e.outer_user_id, e.event_name, e.event_id, e.event_time, e.event_day,
       a.attr_name, a.attr_value
FROM e LEFT JOIN a ON a.event_id = e.event_id AND a.outer_user_id = e.outer_user_id
"""

DEDUPE_EVENT_LINES_SQL = f"""
WITH {EVENT_FIELDS_SQL}
SELECT any_value(device_id) AS device_id, any_value(outer_user_id) AS outer_user_id,
       any_value(event_name) AS event_name, any_value(event_id) AS event_id,
       any_value(event_time) AS event_time, any_value(event_day) AS event_day,
       count(*) AS n_copies, min(src_file) AS first_src_file
FROM ev GROUP BY line
"""

EVENT_REJECT_SUMMARY_SQL = """
SELECT src_file, count(*) AS n_lines,
       count(*) FILTER (WHERE len(string_split(line, chr(9))) < 9) AS n_rejected,
       count(*) FILTER (WHERE line = '') AS n_blank
FROM event_lines GROUP BY src_file
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {EVENT_FIELDS_SQL},
d AS (
  SELECT src_file, line_no, event_id, event_day,
         nullif(regexp_extract(src_file, 'dt=([0-9]{{8}})', 1), '') AS delivery_day,
         CASE WHEN regexp_full_match(event_day, '[0-9]{{8}}') THEN try_strptime(event_day, '%Y%m%d') END AS ed
  FROM ev
)
SELECT src_file, line_no, event_id, event_day, delivery_day,
       date_diff('day', ed::DATE, try_strptime(delivery_day, '%Y%m%d')::DATE)::INTEGER AS days_late
FROM d
WHERE ed IS NOT NULL AND date_diff('day', ed::DATE, try_strptime(delivery_day, '%Y%m%d')::DATE) >= 1
"""

EVENT_DAY_MISMATCH_SQL = f"""
WITH {EVENT_FIELDS_SQL},
t AS (SELECT *, {STRICT_EVENT_TIME_SQL} AS ts FROM ev)
SELECT src_file, line_no, event_id, event_time, event_day,
       CASE WHEN ts IS NULL THEN 'bad_time' ELSE 'day_mismatch' END AS reason
FROM t WHERE ts IS NULL OR strftime(ts, '%Y%m%d') <> event_day
"""

DAILY_EVENT_COUNTS_SQL = """
WITH el AS (SELECT DISTINCT line FROM event_lines WHERE len(string_split(line, chr(9))) >= 9),
e AS (SELECT f[3] AS outer_user_id, f[5] AS event_name, f[9] AS event_day
      FROM (SELECT string_split(line, chr(9)) AS f FROM el))
SELECT event_day, event_name, count(*) AS n_events, count(DISTINCT outer_user_id) AS n_users
FROM e GROUP BY event_day, event_name
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {EVENT_FIELDS_SQL}
SELECT event_day, count(DISTINCT outer_user_id) AS n_users, count(DISTINCT device_id) AS n_devices
FROM ev GROUP BY event_day
"""

TOP_USERS_BY_EVENTS_SQL = f"""
WITH {EVENT_FIELDS_SQL},
c AS (SELECT outer_user_id, count(*) AS n_lines FROM ev GROUP BY outer_user_id),
r AS (SELECT row_number() OVER (ORDER BY n_lines DESC, outer_user_id ASC)::INTEGER AS rank,
             outer_user_id, n_lines, n_lines / sum(n_lines) OVER () AS share FROM c)
SELECT rank, outer_user_id, n_lines, share::DOUBLE AS share FROM r WHERE rank <= 100
"""

FIRST_SEEN_USERS_SQL = f"""
WITH {EVENT_FIELDS_SQL}
SELECT outer_user_id, min({STRICT_EVENT_TIME_SQL}) AS first_time, count(*) AS n_lines
FROM ev GROUP BY outer_user_id
"""

DEVICE_USER_LINKS_SQL = f"""
WITH {EVENT_FIELDS_SQL}
SELECT device_id, count(DISTINCT outer_user_id) AS n_users,
       list_sort(list(DISTINCT outer_user_id)) AS user_ids
FROM ev GROUP BY device_id HAVING count(DISTINCT outer_user_id) >= 2
"""

TOP_EVENT_NAMES_PER_DAY_SQL = """
WITH el AS (SELECT DISTINCT line FROM event_lines WHERE len(string_split(line, chr(9))) >= 9),
e AS (SELECT f[5] AS event_name, f[9] AS event_day FROM (SELECT string_split(line, chr(9)) AS f FROM el)),
c AS (SELECT event_day, event_name, count(*) AS n_events FROM e GROUP BY event_day, event_name),
r AS (SELECT event_day, row_number() OVER (PARTITION BY event_day ORDER BY n_events DESC, event_name ASC)::INTEGER
             AS rank, event_name, n_events FROM c)
SELECT event_day, rank, event_name, n_events FROM r WHERE rank <= 3
"""

SESSION_SUMMARY_SQL = f"""
WITH el AS (SELECT DISTINCT line FROM event_lines WHERE len(string_split(line, chr(9))) >= 9),
e AS (SELECT f[4] AS session_id, f[3] AS outer_user_id, f[2] AS device_id, f[8] AS event_time
      FROM (SELECT string_split(line, chr(9)) AS f FROM el)),
t AS (SELECT *, {STRICT_EVENT_TIME_SQL} AS ts FROM e)
SELECT session_id, min(outer_user_id) AS outer_user_id, count(DISTINCT outer_user_id) AS n_users,
       count(DISTINCT device_id) AS n_devices, count(*) AS n_events, min(ts) AS first_time,
       max(ts) AS last_time, date_diff('second', min(ts), max(ts)) AS duration_sec
FROM t GROUP BY session_id
"""
