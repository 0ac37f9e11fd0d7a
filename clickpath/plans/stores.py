"""Jobs over key-ordered stores: activity, scores and identity verification.

``write_activity_keys`` and ``write_score_keys`` store rows in key order under a
composite row key (see :mod:`clickpath.functions.rowkeys`) in the shared
folder.  The look-up jobs scan key ranges of such a store when given its path
(``store``).  Without one they answer from the exported tables and store
nothing: the key range then filters the rows before they are grouped by key.
The verification records (``auth_records``) are read as the store they were
exported from, with key ranges pushed to the Parquet scan.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.times import as_datetime, parse_bound, parse_range
from clickpath.operators import auth as au
from clickpath.operators import events as ev
from clickpath.operators import keyed as kd
from clickpath.operators import labels as lb
from clickpath.operators import scores as sc
from clickpath.plans.common import folder, prepare, table

RANGE_START = "20240310000000"
RANGE_END = "20240320000000"
HEAVY_USER = 4200017


def activity_store(spark: SparkSession, data_dir: str, layout: str = "user_time") -> DataFrame:
    """Store the activity rows of ``event_lines`` under ``layout`` keys and open the store.

    The parsed candidates are stored once; the key-ordered store and the
    report of events that cannot be keyed (``rejected``) are both built from
    that compact table, so the export text is read a single time.
    """
    prepare(spark)
    events = ev.valid_events(table(spark, data_dir, "event_lines"))
    path = folder(spark, f"activity_{layout}")
    kd.activity_candidates(events).write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")
    kd.rejects_of(candidates).write.parquet(f"{path}/rejected")
    kd.write_keyed(
        kd.rows_of(candidates, layout),
        f"{path}/store",
        "event_time" if layout == "date" else None,
        kd.store_partitions(candidates.count(), spark.sparkContext.defaultParallelism),
    )
    return kd.read_keyed(spark, f"{path}/store")


def activity_rows(spark: SparkSession, data_dir: str, layout: str, store: str | None) -> DataFrame:
    """The activity rows under ``layout`` keys, from the store at ``store`` or else from ``event_lines``."""
    prepare(spark)
    if store:
        return kd.read_keyed(spark, store)
    return kd.activity_rows(ev.valid_events(table(spark, data_dir, "event_lines")), layout)


def write_activity_keys(spark: SparkSession, data_dir: str, layout: str = "user_time") -> DataFrame:
    """The activity store under one key layout (user-and-time by default)."""
    return activity_store(spark, data_dir, layout).select(*kd.ACTIVITY_COLUMNS)


def activity_by_user_range(
    spark: SparkSession, data_dir: str, first: int = 10000000, last: int = 10000100, store: str | None = None
) -> DataFrame:
    """All activity of the users in an inclusive numeric id range (``store``: user-and-time layout)."""
    rows = activity_rows(spark, data_dir, "user_time", store)
    return kd.scan_by_user(rows, first, last).select(*kd.ACTIVITY_COLUMNS)


def activity_by_device(
    spark: SparkSession, data_dir: str, device_id: str = "a1f03c77e9d24b10", store: str | None = None
) -> DataFrame:
    """All activity of one device (``store``: device layout)."""
    rows = activity_rows(spark, data_dir, "device", store)
    return kd.scan_by_device(rows, device_id).select(*kd.ACTIVITY_COLUMNS)


def activity_by_user_time(
    spark: SparkSession,
    data_dir: str,
    user: int = HEAVY_USER,
    start: str = "2024-03-10 00:00:00",
    end: str = "2024-03-20 00:00:00",
    store: str | None = None,
) -> DataFrame:
    """One user's activity in an inclusive time range (``store``: user-and-time layout)."""
    lo, hi = as_datetime(start), as_datetime(end)
    if lo > hi:
        raise ValueError("start is after end")
    rows = activity_rows(spark, data_dir, "user_time", store)
    return kd.scan_by_user_time(rows, user, lo, hi).select(*kd.ACTIVITY_COLUMNS)


def activity_by_user_days(
    spark: SparkSession,
    data_dir: str,
    user: int = HEAVY_USER,
    first_day: str = "20240310",
    last_day: str = "20240312",
    store: str | None = None,
) -> DataFrame:
    """One user's activity over whole UTC days (``store``: user-and-time layout)."""
    lo, hi = parse_bound(first_day, "%Y%m%d"), parse_bound(last_day, "%Y%m%d")
    rows = activity_rows(spark, data_dir, "user_time", store)
    return kd.scan_by_user_day(rows, user, lo, hi).select(*kd.ACTIVITY_COLUMNS)


def activity_by_date(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-10 00:00:00",
    end: str = "2024-03-10 23:59:59",
    store: str | None = None,
) -> DataFrame:
    """All activity whose time lies from ``start`` to ``end``, both seconds included.

    In a ``store`` of the date layout, whole ``day`` folders outside the range
    are pruned, and inside them the key range skips row groups.
    """
    lo, hi = as_datetime(start), as_datetime(end)
    if lo > hi:
        raise ValueError("start is after end")
    rows = activity_rows(spark, data_dir, "date", store)
    return kd.scan_by_date(rows, lo, hi, "event_time").select(*kd.ACTIVITY_COLUMNS)


def score_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keyable score rows in key order, with the rows that cannot be keyed beside them."""
    prepare(spark)
    scores = table(spark, data_dir, "score_details")
    path = folder(spark, "score_store")
    kd.score_rejects(scores).write.parquet(f"{path}/rejected")
    partitions = kd.store_partitions(scores.count(), spark.sparkContext.defaultParallelism)
    kd.write_keyed(kd.score_rows(scores), f"{path}/store", partitions=partitions)
    return kd.read_keyed(spark, f"{path}/store")


def write_score_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score store: one row per distinct score-detail key, in key order."""
    return score_store(spark, data_dir).select(*kd.SCORE_COLUMNS)


def _failed(checks: dict[str, str]) -> Column:
    """The names of the failed ``checks`` (SQL conditions; null fails), in binary order."""
    names = [F.when(F.coalesce(F.expr(ok), F.lit(False)), None).otherwise(F.lit(n)) for n, ok in sorted(checks.items())]
    return F.array_compact(F.array(*names))


ACTIVITY_CHECKS = {
    "bad_event_id": r"event_id rlike r'\A[0-9]+\z'",
    "bad_user": r"outer_user_id rlike r'\A[1-9][0-9]{0,9}\z'",
    "bad_time": (
        r"event_time rlike r'\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z' "
        "and try_to_timestamp(event_time, 'yyyy-MM-dd HH:mm:ss') is not null"
    ),
}
SCORE_CHECKS = {
    "bad_dimension": "dimension_id between 0 and 99999",
    "bad_user": "user_id between 0 and 9999999999",
    "bad_value": r"attr_val_id rlike r'\A[0-9]{1,5}\z'",
}


def activity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid event lines that cannot be given an activity row key, with the failed checks."""
    prepare(spark)
    events = ev.valid_events(table(spark, data_dir, "event_lines"), keep_line=True)
    failed = events.select("src_file", "line_no", "line", _failed(ACTIVITY_CHECKS).alias("reasons"))
    return failed.where(F.size("reasons") > 0)


def score_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows whose parts do not fit the score-detail key, with the failed checks."""
    prepare(spark)
    scores = table(spark, data_dir, "score_details").withColumn("reasons", _failed(SCORE_CHECKS))
    return scores.where(F.size("reasons") > 0)


def rejected_label_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label definition documents that are not one JSON object."""
    return lb.rejected_definitions(table(spark, data_dir, "attr_defs"))


def scan_score_details(
    spark: SparkSession,
    data_dir: str,
    dimension_id: int = 1,
    ts: str = "2024-03-08 00:00:00",
    user_id: int = 1999999999,
    store: str | None = None,
) -> DataFrame:
    """Every value of one user for one dimension at one second."""
    prepare(spark)
    rows = kd.read_keyed(spark, store) if store else kd.score_rows(table(spark, data_dir, "score_details"))
    return kd.scan_score_details(rows, dimension_id, as_datetime(ts), user_id).select("row_key", "attr_val")


def auth_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verification records, read as their key-ordered store."""
    prepare(spark)
    return table(spark, data_dir, "auth_records")


def scan_key_range(spark: SparkSession, data_dir: str, start: str = "D20240310", stop: str = "D20240311!") -> DataFrame:
    """Verification records whose row key lies in a half-open key range."""
    return kd.scan_key_range(auth_records(spark, data_dir), start, stop).select(*au.AUTH_COLUMNS)


def count_auth_records(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Records whose key time is within ``[start, end]`` (``yyyyMMddHHmmss``, UTC)."""
    lo, hi = parse_range(start, end)
    return au.count_in_range(auth_records(spark, data_dir), lo, hi)


def auth_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verification records and distinct verified users per day of the key time."""
    return au.daily_counts(auth_records(spark, data_dir))


def latest_auth_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent verification record, with the user's record count."""
    return au.latest_per_user(auth_records(spark, data_dir))


def validate_auth_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing a format check: their key and the reasons.

    The quarantine table in the shared folder holds the whole records.
    """
    out = folder(spark, "auth_quarantine")
    au.invalid_records(auth_records(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select("row_key", "reasons")


def auth_region_from_id_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city of each verified user, looked up by the card's region code."""
    return au.region_from_id_card(auth_records(spark, data_dir), table(spark, data_dir, "region_codes"))


def latest_score_per_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's values scored at the latest time of each dimension."""
    prepare(spark)
    return sc.latest_scores(table(spark, data_dir, "score_details"))


def score_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct users per scoring dimension and value."""
    prepare(spark)
    return sc.value_counts(table(spark, data_dir, "score_details"))


def label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule rows of every definition document that parses."""
    prepare(spark)
    return lb.load_rules(table(spark, data_dir, "attr_defs"))


def load_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule rows of every definition; documents that do not parse go to a quarantine table."""
    prepare(spark)
    defs = table(spark, data_dir, "attr_defs")
    out = folder(spark, "label_rules")
    lb.rejected_definitions(defs).write.parquet(f"{out}/rejected")
    lb.load_rules(defs).write.parquet(f"{out}/rules")
    return spark.read.parquet(f"{out}/rules").select(*lb.RULE_COLUMNS)


def label_users(spark: SparkSession, data_dir: str, column: str = "gender") -> DataFrame:
    """Every record labelled with every defined attribute; stored as the label table."""
    if column not in ("gender", "province", "city"):
        raise ValueError(f"cannot label on {column!r}")
    labels = lb.label_records(auth_records(spark, data_dir), label_rules(spark, data_dir), column)
    out = folder(spark, "labels")
    labels.write.parquet(out)
    return spark.read.parquet(out)


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rows and distinct users per attribute and value (gender labels)."""
    labels = lb.label_records(auth_records(spark, data_dir), label_rules(spark, data_dir), "gender")
    return lb.label_value_counts(labels)


def make_labels(
    spark: SparkSession,
    data_dir: str,
    start: str = RANGE_START,
    end: str = RANGE_END,
    def_id: int = 1,
    column: str = "gender",
) -> DataFrame:
    """Records in a key-time range labelled with one attribute definition."""
    lo, hi = parse_range(start, end)
    records = au.records_in_range(auth_records(spark, data_dir), lo, hi)
    rules = label_rules(spark, data_dir).where(F.col("def_id") == def_id)
    if rules.isEmpty():
        raise ValueError(f"no readable label definition {def_id}")
    return lb.label_records(records, rules, column)


# Expected-result SQL (DuckDB, tables registered as views under their names).

ACTIVITY_ROWS_SQL = """
split AS (SELECT src_file, line_no, string_split(line, chr(9)) AS f FROM event_lines),
ev AS (SELECT src_file, line_no, f[2] AS device_id, f[3] AS outer_user_id, f[5] AS event_name,
              f[6] AS event_id, f[8] AS event_time FROM split WHERE len(f) >= 9),
act AS (
  SELECT src_file, line_no, device_id, outer_user_id, event_name, event_id,
         try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM ev
  WHERE regexp_full_match(outer_user_id, '[1-9][0-9]{0,9}')
    AND regexp_full_match(event_id, '[0-9]+')
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
keyed AS (
  SELECT 'U' || lpad(outer_user_id, 10, '0') || 'U' || 'D' || strftime(ts, '%Y%m%d%H%M%S') || 'D'
         || 'E' || event_id || 'E' AS row_key, *
  FROM act
),
store AS (
  SELECT row_key, outer_user_id, event_id, device_id, event_name, ts AS event_time
  FROM keyed QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY src_file, line_no) = 1
)"""

WRITE_ACTIVITY_KEYS_SQL = f"WITH {ACTIVITY_ROWS_SQL}\nSELECT * FROM store"

ACTIVITY_BY_USER_RANGE_SQL = (
    f"WITH {ACTIVITY_ROWS_SQL}\nSELECT * FROM store WHERE outer_user_id::BIGINT BETWEEN 10000000 AND 10000100"
)

ACTIVITY_BY_USER_TIME_SQL = f"""WITH {ACTIVITY_ROWS_SQL}
SELECT * FROM store WHERE outer_user_id = '4200017'
  AND event_time >= TIMESTAMP '2024-03-10 00:00:00' AND event_time < TIMESTAMP '2024-03-20 00:00:01'
"""

ACTIVITY_BY_USER_DAYS_SQL = f"""WITH {ACTIVITY_ROWS_SQL}
SELECT * FROM store WHERE outer_user_id = '4200017'
  AND event_time::DATE BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'
"""

ACTIVITY_BY_DATE_SQL = f"""WITH {ACTIVITY_ROWS_SQL.replace(
    "SELECT 'U' || lpad(outer_user_id, 10, '0') || 'U' || 'D' || strftime(ts, '%Y%m%d%H%M%S') || 'D'",
    "SELECT 'D' || strftime(ts, '%Y%m%d%H%M%S') || 'D' || 'U' || lpad(outer_user_id, 10, '0') || 'U'",
)}
SELECT * FROM store
WHERE event_time >= TIMESTAMP '2024-03-10 00:00:00' AND event_time < TIMESTAMP '2024-03-11 00:00:00'
"""

ACTIVITY_BY_DEVICE_SQL = f"""WITH {ACTIVITY_ROWS_SQL.replace(
    "SELECT 'U' || lpad(outer_user_id, 10, '0') || 'U' || 'D' || strftime(ts, '%Y%m%d%H%M%S') || 'D'",
    "SELECT 'V' || device_id || 'V'",
)}
SELECT * FROM store WHERE device_id = 'a1f03c77e9d24b10'
"""

SCORE_ROWS_SQL = """
store AS (
  SELECT DISTINCT
    'I' || lpad(dimension_id::VARCHAR, 5, '0') || 'I' || 'D' || strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') || 'D'
      || 'U' || lpad(user_id::VARCHAR, 10, '0') || 'U' || 'A' || lpad(attr_val_id::INTEGER::VARCHAR, 5, '0') || 'A'
      AS row_key,
    dimension_id, date_trunc('second', timezone('UTC', ts)) AS ts_second, user_id,
    attr_val_id::INTEGER AS attr_val
  FROM score_details
  WHERE regexp_full_match(attr_val_id, '[0-9]{1,5}') AND dimension_id BETWEEN 0 AND 99999
    AND user_id BETWEEN 0 AND 9999999999 AND ts IS NOT NULL
)"""

WRITE_SCORE_KEYS_SQL = f"WITH {SCORE_ROWS_SQL}\nSELECT * FROM store"

SCAN_SCORE_DETAILS_SQL = f"""WITH {SCORE_ROWS_SQL}
SELECT row_key, attr_val FROM store
WHERE dimension_id = 1 AND ts_second = TIMESTAMP '2024-03-08 00:00:00' AND user_id = 1999999999
"""

SCAN_KEY_RANGE_SQL = """
SELECT * FROM auth_records WHERE row_key >= 'D20240310' AND row_key < 'D20240311!'
"""

AUTH_KEY_TIME_SQL = (
    "CASE WHEN row_key LIKE 'D%' AND regexp_full_match(substr(row_key, 2, 14), '[0-9]{14}') "
    "THEN try_strptime(substr(row_key, 2, 14), '%Y%m%d%H%M%S') END"
)

COUNT_AUTH_RECORDS_SQL = f"""
SELECT count(*) AS n FROM auth_records
WHERE {AUTH_KEY_TIME_SQL} BETWEEN TIMESTAMP '2024-03-10 00:00:00' AND TIMESTAMP '2024-03-20 00:00:00'
"""

AUTH_DAILY_COUNTS_SQL = f"""
WITH t AS (SELECT *, ({AUTH_KEY_TIME_SQL})::DATE AS day FROM auth_records)
SELECT day, count(*) AS n_records, count(DISTINCT user_id) AS n_users FROM t
WHERE day IS NOT NULL GROUP BY day
"""

LATEST_AUTH_PER_USER_SQL = f"""
WITH t AS (SELECT *, {AUTH_KEY_TIME_SQL} AS kt FROM auth_records)
SELECT row_key, user_id, name, id_card, gender, birthday, province, city, auth_time,
       count(*) OVER (PARTITION BY user_id) AS n_records
FROM t
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY kt DESC NULLS LAST, row_key DESC) = 1
"""

VALIDATE_AUTH_RECORDS_SQL = f"""
WITH t AS (
  SELECT row_key,
    CASE WHEN regexp_full_match(birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(birthday, '%Y-%m-%d') END AS bd,
    coalesce(gender IN ('男', '女'), false) AS gender_ok,
    CASE WHEN regexp_full_match(auth_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(auth_time, '%Y-%m-%d %H:%M:%S') END AS atime,
    {AUTH_KEY_TIME_SQL} AS kt,
    name
  FROM auth_records
),
r AS (
  SELECT row_key, list_sort(list_filter([
      CASE WHEN bd IS NULL THEN 'bad_birthday' END,
      CASE WHEN NOT gender_ok THEN 'bad_gender' END,
      CASE WHEN atime IS NULL THEN 'bad_time' END,
      CASE WHEN atime IS NOT NULL AND atime IS DISTINCT FROM kt THEN 'time_mismatch' END,
      CASE WHEN name IS NULL OR name = '' THEN 'missing_name' END], lambda x: x IS NOT NULL)) AS reasons
  FROM t
)
SELECT row_key, reasons FROM r WHERE len(reasons) > 0
"""

LATEST_SCORE_PER_USER_DIMENSION_SQL = """
WITH m AS (SELECT user_id, dimension_id, max(ts) AS latest_ts FROM score_details GROUP BY ALL)
SELECT m.user_id, m.dimension_id, timezone('UTC', m.latest_ts) AS latest_ts,
       list_sort(coalesce(list(DISTINCT s.attr_val_id) FILTER (WHERE s.attr_val_id IS NOT NULL), [])) AS attr_val_ids
FROM m JOIN score_details s
  ON s.user_id = m.user_id AND s.dimension_id = m.dimension_id AND s.ts = m.latest_ts
GROUP BY m.user_id, m.dimension_id, m.latest_ts
"""

SCORE_VALUE_COUNTS_SQL = """
SELECT dimension_id, attr_val_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM score_details GROUP BY dimension_id, attr_val_id
"""
