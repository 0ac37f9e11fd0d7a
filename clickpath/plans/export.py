"""The event export: enrich, order, page, wrap and publish.

``export_pages`` is the whole batch job.  Events (valid lines of
``event_lines``) are joined with the identity table built from
``property_lines``; the enriched records are numbered in export order, packed
into pages of 1,000 and wrapped in JSON envelopes, which are stored (with
their page index) in the shared folder and then published, one message per
envelope, from the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.crypto import decrypt_failure_reason
from clickpath.operators import events as ev
from clickpath.operators import export as ex
from clickpath.operators import identity as idn
from clickpath.operators.sized_pages import paginate_by_size
from clickpath.plans.common import TRACKER_ID_KEY, folder, prepare, table
from clickpath.sources.messages import MessageSink, publish, read_published
from clickpath.streaming.export import export_new_files, published_path

START_DATE = "2024-04-01 00:00"


def enriched_events(
    spark: SparkSession,
    data_dir: str,
    key: str = TRACKER_ID_KEY,
    user_ids: list[str] | None = None,
    on_missing: str = "keep",
    event_lines: DataFrame | None = None,
) -> DataFrame:
    """Valid events joined with every identity row of their tracker id (null id when none)."""
    prepare(spark, key)
    lines = event_lines if event_lines is not None else table(spark, data_dir, "event_lines")
    events = ev.filter_users(ev.valid_events(lines), user_ids)
    ids = idn.build_identities(table(spark, data_dir, "property_lines"), key)
    return ex.enrich(events, ids, on_missing)


def build_envelopes(
    spark: SparkSession,
    enriched: DataFrame,
    work: str,
    start_date: str | None = START_DATE,
    page_size: int = ex.PAGE_SIZE,
    page_no: int = ex.PAGE_NO,
    max_bytes: int | None = None,
) -> DataFrame:
    """Number, page and wrap enriched records; store ``page_index, n_records, value`` under ``work``.

    With ``max_bytes`` the pages are filled up to that size of their envelopes,
    whatever number of records it takes.
    """
    numbered = ex.number_rows(spark, enriched, ex.EXPORT_ORDER, f"{work}/numbered")
    if max_bytes is None:
        paged = ex.paginate(numbered, page_size)
    else:
        paged = paginate_by_size(numbered, start_date, max_bytes, page_no=page_no)
    pages = ex.envelopes(paged, start_date, page_no=page_no)
    pages.write.parquet(f"{work}/envelopes")
    return spark.read.parquet(f"{work}/envelopes")


def parse_inputs(spark: SparkSession, data_dir: str, work: str, key: str = TRACKER_ID_KEY) -> tuple[DataFrame, DataFrame]:
    """Parse each export once; return its valid events and the identity table, read from what was stored.

    What an export leaves out is stored under ``work/rejected``: ``src_file,
    line_no, reason, text``.  ``text`` is the whole line of an event or property
    with too few fields, and the ciphertext of a business id that fails to decrypt.
    """
    prepare(spark, key)
    place = ["src_file", "line_no"]
    events = ev.parse_event_lines(table(spark, data_dir, "event_lines"), keep_line=True)
    short = F.when(~F.col("valid"), F.col("line")).alias("text")
    events = events.select(*place, "valid", *ev.EVENT_COLUMNS, short)

    properties = idn.parse_property_lines(table(spark, data_dir, "property_lines"))
    named = properties.where(~F.col("valid") | (F.col("prop_name") == idn.APP_USER_ID))
    decrypted = idn.decrypt_identities(named.withColumnRenamed("prop_value", "cipher"), key)
    failure = F.when(~F.col("valid"), "short_property").when(~F.col("decrypt_ok"), decrypt_failure_reason(F.col("cipher"), key))
    ids = decrypted.select(
        *place, "valid", "outer_user_id", "biz_user_id", failure.alias("reason"), F.coalesce("rejected_line", "cipher").alias("text")
    )

    def split_by_validity(parsed: DataFrame, name: str) -> DataFrame:
        parsed.write.partitionBy("valid").parquet(f"{work}/{name}")
        return spark.read.schema(parsed.schema).parquet(f"{work}/{name}")

    events, ids = split_by_validity(events, "events"), split_by_validity(ids, "identities")
    rejected = events.where(~F.col("valid")).select(*place, F.lit("short_event").alias("reason"), "text")
    rejected = rejected.unionByName(ids.where("reason is not null").select(*place, "reason", "text"))
    rejected.write.parquet(f"{work}/rejected")
    return events.where("valid"), ids.where("valid")


def export_pages(
    spark: SparkSession,
    data_dir: str,
    key: str = TRACKER_ID_KEY,
    user_ids: list[str] | None = None,
    start_date: str | None = START_DATE,
    sink: MessageSink | None = None,
    on_missing: str = "keep",
    page_size: int = ex.PAGE_SIZE,
) -> DataFrame:
    """Run the export and publish every envelope to ``sink`` (default: a text folder).

    In ``on_missing='error'`` mode an event without an identity stops the job
    before anything is written.  Returns the stored envelopes; what could not
    be exported lies beside them (see :func:`parse_inputs`).
    """
    if on_missing != "keep":
        enriched_events(spark, data_dir, key, user_ids, on_missing)
    work = folder(spark, "export")
    events, ids = parse_inputs(spark, data_dir, work, key)
    enriched = ex.enrich(ev.filter_users(events, user_ids), ids)
    env = build_envelopes(spark, enriched, work, start_date, page_size)
    publish(env, sink or MessageSink(kind="text", path=f"{work}/published"))
    return env


def export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid events, enriched, paged and published."""
    return export_pages(spark, data_dir)


def export_events_for_users(spark: SparkSession, data_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """The export restricted to chosen tracker ids (the heavy test account by default)."""
    return export_pages(spark, data_dir, user_ids=user_ids if user_ids is not None else ["4200017"])


def export_events_by_size(spark: SparkSession, data_dir: str, max_bytes: int = ex.MESSAGE_LIMIT_BYTES) -> DataFrame:
    """All valid events in envelopes filled up to the message size limit, published one message each."""
    work = folder(spark, "sized_export")
    env = build_envelopes(spark, enriched_events(spark, data_dir), work, max_bytes=max_bytes)
    # The messages are most of what the job writes, and their records are much alike.
    publish(env, MessageSink(kind="text", path=f"{work}/published", options={"compression": "gzip"}))
    return env.select("page_index", "n_records", F.octet_length("value").cast("bigint").alias("n_bytes"), "value")


def find_unpublished_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported events whose id no envelope on the topics carries; stored for a later export."""
    prepare(spark)
    missing = ex.unpublished_events(table(spark, data_dir, "event_lines"), table(spark, data_dir, "messages"))
    out = folder(spark, "unpublished_events")
    missing.write.parquet(out)
    return spark.read.parquet(out)


def envelope_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per envelope, flagged above the broker's default message limit."""
    enriched = enriched_events(spark, data_dir)
    env = build_envelopes(spark, enriched, folder(spark, "envelope_sizes"))
    return ex.envelope_sizes(env)


def preview_enriched(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` enriched records in export order."""
    return ex.preview(enriched_events(spark, data_dir), n)


def publish_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export's envelopes to a text topic folder and read back what was sent."""
    enriched = enriched_events(spark, data_dir)
    work = folder(spark, "publish")
    env = build_envelopes(spark, enriched, work)
    sink = MessageSink(kind="text", path=f"{work}/topic")
    publish(env, sink)
    sent = read_published(spark, sink)
    return sent.select(
        "value",
        F.json_array_length(F.get_json_object("value", "$.data")).cast("int").alias("n_records"),
    )


def incremental_export(
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    key: str = TRACKER_ID_KEY,
    start_date: str | None = START_DATE,
    event_lines: DataFrame | None = None,
) -> tuple[str, DataFrame]:
    """One scheduled run: export and publish only files that no earlier run exported.

    Read the messages with :func:`clickpath.streaming.export.exported_messages`:
    a run that stopped before its files were recorded does not count there.
    """
    prepare(spark, key)
    lines = event_lines if event_lines is not None else table(spark, data_dir, "event_lines")

    def run(new_lines: DataFrame, run_id: str) -> DataFrame:
        enriched = enriched_events(spark, data_dir, key, event_lines=new_lines)
        work = f"{state_dir}/runs/{run_id}"
        env = build_envelopes(spark, enriched, work, start_date)
        publish(env, MessageSink(kind="text", path=published_path(state_dir, run_id)))
        return env.withColumn("run_id", F.lit(run_id))

    return export_new_files(spark, lines, state_dir, run)


def incremental_export_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two scheduled runs over the same export folder: the second finds no new files.

    Returns the pages of both runs with the run number (1 or 2).
    """
    state = folder(spark, "incremental_export")
    _, first = incremental_export(spark, data_dir, state)
    _, second = incremental_export(spark, data_dir, state)
    return first.withColumn("run", F.lit(1)).unionByName(second.withColumn("run", F.lit(2))).select(
        "run", "page_index", "n_records", "value"
    )
