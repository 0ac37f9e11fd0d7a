"""Jobs over the user-property export and the identity table.

Each job takes the Spark session and the folder holding ``property_lines``
(and ``event_lines`` or ``auth_records`` where needed).  The key of the
export's ``app_user_id`` values is validated and added to the session's
redaction pattern before any plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import events as ev
from clickpath.operators import identity as idn
from clickpath.operators.graph import stitch
from clickpath.plans.common import ROTATION_KEY, TRACKER_ID_KEY, folder, prepare, table, with_bool_valid
from clickpath.sources.workspace import read_if_present


def ingest_property_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every property line; store valid rows and the quarantine, split by ``valid``."""
    prepare(spark)
    parsed = idn.parse_property_lines(table(spark, data_dir, "property_lines"))
    out = folder(spark, "property_table")
    parsed.write.partitionBy("valid").parquet(out)
    return with_bool_valid(spark.read.parquet(out)).select(
        "src_file", "line_no", "valid", "outer_user_id", "prop_name", "prop_value"
    )


def identities(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY, keep_source: bool = False) -> DataFrame:
    """The identity table built from the property export (one row per app_user_id line)."""
    prepare(spark, key)
    return idn.build_identities(table(spark, data_dir, "property_lines"), key, keep_source)


def build_identities(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """The identity table, stored in the shared folder and read back."""
    out = folder(spark, "identities")
    identities(spark, data_dir, key).write.parquet(out)
    return spark.read.parquet(out)


def decrypt_failures(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """app_user_id lines whose ciphertext fails, with not_hex, bad_padding or bad_utf8."""
    prepare(spark, key)
    return idn.decrypt_failures(table(spark, data_dir, "property_lines"), key)


def decrypt_failure_summary(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Per property export file: identity lines, decrypted lines and failures by reason.

    Tells a data team which delivered files carry broken or foreign-key
    ciphertexts before their users go missing from the export.
    """
    prepare(spark, key)
    return idn.failure_summary(table(spark, data_dir, "property_lines"), key)


def pseudonymise_ids(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Deterministic ciphertext of each distinct verified business user id."""
    prepare(spark, key)
    users = table(spark, data_dir, "auth_records").select("user_id").distinct()
    return idn.pseudonymise(users, "user_id", key)


def rotate_id_key(spark: SparkSession, data_dir: str, old_key: str = TRACKER_ID_KEY, new_key: str = ROTATION_KEY) -> DataFrame:
    """Re-key every ``app_user_id`` line; the stored table doubles as the exception report."""
    prepare(spark, old_key, new_key)
    out = folder(spark, "rekeyed_properties")
    idn.rotate_key(table(spark, data_dir, "property_lines"), old_key, new_key).write.parquet(out)
    return spark.read.parquet(out)


def identity_fanout(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Tracker users mapped to two or more business ids, which multiplies their exported events."""
    return idn.identity_fanout(identities(spark, data_dir, key))


def unmatched_event_users(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Tracker users with events but no business id that decrypts."""
    events = ev.valid_events(table(spark, data_dir, "event_lines"))
    return idn.unmatched_users(events, identities(spark, data_dir, key))


def identity_coverage_by_day(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Per event day, the share of events whose user resolves to a business id."""
    events = ev.valid_events(table(spark, data_dir, "event_lines"))
    return idn.coverage_by_day(events, identities(spark, data_dir, key))


def stitch_identities(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Users grouped into people through shared devices and business ids; stored and read back."""
    events = ev.valid_events(table(spark, data_dir, "event_lines"))
    work = folder(spark, "stitch")
    groups = stitch(spark, events, identities(spark, data_dir, key), f"{work}/graph")
    groups.write.parquet(f"{work}/user_groups")
    return spark.read.parquet(f"{work}/user_groups")


MERGED_COLUMNS = ["outer_user_id", "cipher", "biz_user_id", "decrypt_ok"]


def merge_identities(spark: SparkSession, property_lines: DataFrame, store: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Merge a batch of property lines into the identity store at ``store``.

    New ``(outer_user_id, cipher)`` pairs are appended to ``store/pairs``; pairs
    already stored are left alone, so re-merging a file changes nothing.  The
    batch's files are recorded in ``store/merged_files``.  Returns the store.
    """
    prepare(spark, key)
    batch = idn.build_identities(property_lines, key).select(*MERGED_COLUMNS).dropDuplicates(
        ["outer_user_id", "cipher"]
    )
    stored = read_if_present(spark, f"{store}/pairs")
    known = ["outer_user_id", "cipher"]
    new = batch if stored is None else batch.join(stored.select(*known), known, "left_anti")
    new.write.mode("append").parquet(f"{store}/pairs")
    files = property_lines.select("src_file").distinct().withColumn("merged_at", F.current_timestamp())
    files.write.mode("append").parquet(f"{store}/merged_files")
    return spark.read.parquet(f"{store}/pairs")


def merge_identity_files(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Merge the property export into a fresh identity store, then merge it again.

    The second merge re-reads every file already merged and must add nothing.
    """
    store = folder(spark, "identity_store")
    lines = table(spark, data_dir, "property_lines")
    merge_identities(spark, lines, store, key)
    return merge_identities(spark, lines, store, key)


# Expected-result SQL (DuckDB): the property parse, which needs no decryption.
INGEST_PROPERTY_LINES_SQL = """
WITH s AS (SELECT src_file, line_no, string_split(line, chr(9)) AS f FROM property_lines)
SELECT src_file, line_no, len(f) >= 6 AS valid,
       CASE WHEN len(f) >= 6 THEN f[2] END AS outer_user_id,
       CASE WHEN len(f) >= 6 THEN f[4] END AS prop_name,
       CASE WHEN len(f) >= 6 THEN f[6] END AS prop_value
FROM s
"""
