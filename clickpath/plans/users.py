"""Jobs about users: funnels, retention, credited promotions, profiles, labelled activity and erasure.

Each job takes the Spark session and the folder of exported tables.  The profile
and erasure jobs also store their tables in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import behaviour as bh
from clickpath.operators import erasure as er
from clickpath.operators import profiles as pf
from clickpath.operators.events import distinct_valid_lines, valid_events
from clickpath.plans.common import TRACKER_ID_KEY, folder, prepare, table
from clickpath.plans.events import EVENT_FIELDS_SQL, STRICT_EVENT_TIME_SQL
from clickpath.plans.identity import identities
from clickpath.plans.stores import label_rules

# A test account that recurs in the scores, and an ordinary user.
ERASED_USERS = ("1999999999", "1000000028")
GENDER_DEFINITION = 1


def purchase_funnel(spark: SparkSession, data_dir: str, steps: tuple[str, ...] = bh.FUNNEL_STEPS) -> DataFrame:
    """How many users get from viewing a page to paying, step by step, per day on which they start."""
    prepare(spark)
    return bh.funnel(valid_events(table(spark, data_dir, "event_lines")), steps)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first active on each day, how many are active again each number of days later."""
    prepare(spark)
    return bh.retention(valid_events(table(spark, data_dir, "event_lines")))


def attribute_payments(
    spark: SparkSession, data_dir: str, payment: str = bh.PAYMENT, promotions: tuple[str, ...] = bh.PROMOTIONS
) -> DataFrame:
    """Credit every payment to the last promotion that its user responded to before paying."""
    prepare(spark)
    columns = ["outer_user_id", "event_id", "event_name", "event_time"]
    return bh.credited_payments(distinct_valid_lines(table(spark, data_dir, "event_lines"), columns), payment, promotions)


def build_user_profiles(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """One wide row per business user: tracker ids, activity, verified attributes and latest scores; stored."""
    ids = identities(spark, data_dir, key)
    lines, auth, scores = (table(spark, data_dir, name) for name in ("event_lines", "auth_records", "score_details"))
    out = folder(spark, "user_profiles")
    pf.user_profiles(lines, ids, auth, scores).write.parquet(out)
    return spark.read.parquet(out)


def label_activity_by_day(
    spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY, def_id: int = GENDER_DEFINITION
) -> DataFrame:
    """Events and tracker users per event day and label value of one attribute definition."""
    ids = identities(spark, data_dir, key)
    rules = label_rules(spark, data_dir).where(F.col("def_id") == def_id)
    return pf.label_activity(table(spark, data_dir, "event_lines"), ids, table(spark, data_dir, "auth_records"), rules)


def erase(
    spark: SparkSession, data_dir: str, out: str, user_ids: list[str], key: str = TRACKER_ID_KEY
) -> DataFrame:
    """Write every table without the data of ``user_ids`` (business ids) to ``out``; the inputs stay.

    Returns ``table_name, n_rows, n_concerned``.  What is erased is never stored:
    the counts are those of the rows read, and of those that a copy lacks or, for
    messages, changed.
    """
    names = ["event_lines", "event_attr_lines", "property_lines", "messages", "auth_records", "score_details"]
    tables = {name: table(spark, data_dir, name) for name in names}
    er.tracker_ids(identities(spark, data_dir, key), user_ids).write.parquet(f"{out}/_work/tracker_ids")
    erased = spark.read.parquet(f"{out}/_work/tracker_ids")
    er.erased_elements(tables["messages"], erased).write.parquet(f"{out}/_work/elements")
    marked = er.mark_messages(tables["messages"], erased, spark.read.parquet(f"{out}/_work/elements"))
    cleaned = {
        "event_lines": er.lines_without(tables["event_lines"], erased, 2),
        "event_attr_lines": er.lines_without(tables["event_attr_lines"], erased, 2),
        "property_lines": er.lines_without(tables["property_lines"], erased, 1),
        "messages": er.messages_without(marked),
        "auth_records": er.rows_without(tables["auth_records"], user_ids),
        "score_details": er.rows_without(tables["score_details"], user_ids),
    }
    report = []
    for name, rows in cleaned.items():
        rows.write.parquet(f"{out}/{name}.parquet")
        read = tables[name].count()
        left = spark.read.parquet(f"{out}/{name}.parquet").count()
        changed = marked.where("key_erased or places is not null").count() if name == "messages" else read - left
        report.append((name, read, changed))
    return spark.createDataFrame(report, "table_name string, n_rows bigint, n_concerned bigint")


def erase_users(
    spark: SparkSession, data_dir: str, user_ids: tuple[str, ...] = ERASED_USERS, key: str = TRACKER_ID_KEY
) -> DataFrame:
    """Erase chosen business users from copies of all tables and report how many rows it concerned."""
    return erase(spark, data_dir, folder(spark, "erased_users"), list(user_ids), key)


# Expected-result SQL (DuckDB, tables registered as views under their names).

PURCHASE_FUNNEL_SQL = f"""
WITH {EVENT_FIELDS_SQL},
e AS (SELECT DISTINCT outer_user_id AS u, event_name AS name, {STRICT_EVENT_TIME_SQL} AS ts FROM ev),
s1 AS (SELECT u, min(ts) AS ts FROM e WHERE name = 'page_view' AND ts IS NOT NULL GROUP BY u),
s2 AS (SELECT e.u, min(e.ts) AS ts FROM e JOIN s1 ON e.u = s1.u AND e.ts >= s1.ts WHERE name = '加入购物车' GROUP BY e.u),
s3 AS (SELECT e.u, min(e.ts) AS ts FROM e JOIN s2 ON e.u = s2.u AND e.ts >= s2.ts WHERE name = '下单' GROUP BY e.u),
s4 AS (SELECT e.u, min(e.ts) AS ts FROM e JOIN s3 ON e.u = s3.u AND e.ts >= s3.ts WHERE name = 'pay_success' GROUP BY e.u),
r AS (SELECT s1.ts::DATE AS start_day, s2.u AS u2, s3.u AS u3, s4.u AS u4
      FROM s1 LEFT JOIN s2 ON s1.u = s2.u LEFT JOIN s3 ON s1.u = s3.u LEFT JOIN s4 ON s1.u = s4.u)
SELECT start_day, 1 AS step, 'page_view' AS event_name, count(*) AS n_users FROM r GROUP BY start_day
UNION ALL SELECT start_day, 2, '加入购物车', count(u2) FROM r GROUP BY start_day
UNION ALL SELECT start_day, 3, '下单', count(u3) FROM r GROUP BY start_day
UNION ALL SELECT start_day, 4, 'pay_success', count(u4) FROM r GROUP BY start_day
"""

USER_RETENTION_SQL = f"""
WITH {EVENT_FIELDS_SQL},
d AS (SELECT DISTINCT outer_user_id AS u,
             CASE WHEN regexp_full_match(event_day, '[0-9]{{8}}') THEN try_strptime(event_day, '%Y%m%d') END AS day
      FROM ev),
a AS (SELECT u, day, min(day) OVER (PARTITION BY u) AS first FROM d WHERE day IS NOT NULL),
n AS (SELECT first, date_diff('day', first, day)::INTEGER AS days_after, count(*) AS n_users FROM a GROUP BY ALL)
SELECT strftime(first, '%Y%m%d') AS first_day, days_after, n_users,
       n_users / max(CASE WHEN days_after = 0 THEN n_users END) OVER (PARTITION BY first) AS share
FROM n
"""

ATTRIBUTE_PAYMENTS_SQL = f"""
WITH {EVENT_FIELDS_SQL},
e AS (SELECT DISTINCT line, outer_user_id AS u, event_id, event_name AS name, {STRICT_EVENT_TIME_SQL} AS ts FROM ev),
promo AS (SELECT u, ts, min(name) AS name FROM e
          WHERE name IN ('click_banner', 'push_open', 'coupon_get', 'share') AND ts IS NOT NULL GROUP BY u, ts),
pay AS (SELECT u, event_id, ts FROM e WHERE name = 'pay_success' AND ts IS NOT NULL)
SELECT pay.u AS outer_user_id, pay.event_id, pay.ts AS event_time, promo.name AS promo_name, promo.ts AS promo_time
FROM pay ASOF LEFT JOIN promo ON pay.u = promo.u AND pay.ts >= promo.ts
"""
