"""Jobs over the message topics (``messages``: Kafka-shaped records).

The streaming jobs read the topic as a stream, run with an ``availableNow``
trigger until the data present is consumed, and return the stored result.
Checkpoints and outputs go to fresh folders in the shared folder; pass the
same ``checkpoint`` and ``output`` to the functions of
:mod:`clickpath.streaming.messages` to resume a stopped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import messages as ms
from clickpath.plans.common import TRACKER_ID_KEY, folder, prepare, table
from clickpath.plans.identity import identities
from clickpath.sources.messages import MessageSource, message_stream, partition_offsets, read_messages
from clickpath.sources.tables import MESSAGE_SCHEMA, table_pattern
from clickpath.streaming import activity as sa
from clickpath.streaming import messages as sm
from clickpath.streaming import offsets as so
from clickpath.streaming.export import event_line_stream, read_enriched, stream_enrich

AVAILABLE_NOW = {"availableNow": True}
TYPE_COUNTS = "business_type string, count bigint"
HOURLY_COUNTS = "window_start timestamp, business_type string, count bigint"
WORD_COUNTS = "word string, count bigint"
BATCH_WORD_COUNTS = "batch_id bigint, word string, count bigint"
CHATTER_TOPIC = "ops_chatter"
COLLECT_TOPICS = "collect_batch,collect_event"


def topic_source(data_dir: str, topics: str = "") -> MessageSource:
    """The message table of ``data_dir`` as a file-backed topic source."""
    return MessageSource(kind="files", path=table_pattern(data_dir, "messages"), topics=topics)


def _stream_job(spark: SparkSession, data_dir: str, job, purpose: str, topics: str = "") -> str:
    """Run a streaming ``job`` over the topic until the data present is consumed; return its output."""
    prepare(spark)
    work = folder(spark, purpose)
    stream = message_stream(spark, topic_source(data_dir, topics))
    sm.run_to_end(job(stream, f"{work}/checkpoint", f"{work}/out", AVAILABLE_NOW))
    return f"{work}/out"


def count_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid messages per business type, read after the stream is consumed."""
    out = _stream_job(spark, data_dir, sm.count_message_types, "count_message_types")
    return sm.latest_version(spark, out, TYPE_COUNTS).select("business_type", "count")


def count_unique_message_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running type counts that count each (topic, partition, offset) record once."""
    out = _stream_job(spark, data_dir, sm.count_unique_message_types, "count_unique_message_types")
    return sm.latest_version(spark, out, TYPE_COUNTS).select("business_type", "count")


def hourly_message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per business type in one-hour windows of record time, late ones included."""
    out = _stream_job(spark, data_dir, sm.hourly_type_counts, "hourly_message_type_counts")
    return sm.latest_version(spark, out, HOURLY_COUNTS).select("window_start", "business_type", "count")


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative word counts over the chatter topic."""
    out = _stream_job(spark, data_dir, sm.running_word_counts, "running_word_counts", CHATTER_TOPIC)
    return sm.latest_version(spark, out, WORD_COUNTS).select("word", "count")


def batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per micro-batch of the chatter topic: ``batch_id, word, count``."""
    out = _stream_job(spark, data_dir, sm.batch_word_counts, "batch_word_counts", CHATTER_TOPIC)
    return sm.read_output(spark, out, BATCH_WORD_COUNTS).select("batch_id", "word", "count")


def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record appended, with its metadata, to a Parquet archive."""
    out = _stream_job(spark, data_dir, sm.archive_messages, "archive_messages")
    return sm.read_output(spark, out, MESSAGE_SCHEMA)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (topic, partition, offset) record once, appended to a table."""
    out = _stream_job(spark, data_dir, sm.dedupe_messages, "dedupe_messages")
    return sm.read_output(spark, out, MESSAGE_SCHEMA)


def track_arrived_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of arrived offsets per topic partition: lost and redelivered messages show between and in them."""
    return so.arrived_offsets(spark, _stream_job(spark, data_dir, so.track_offsets, "arrived_offsets"))


def live_user_activity(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Events carried on the topics and the latest time, per business user, merged into a stored table."""
    ids = identities(spark, data_dir, key)

    def job(stream: DataFrame, checkpoint: str, output: str, trigger: dict):
        return sa.keep_activity(stream, ids, checkpoint, output, trigger)

    out = _stream_job(spark, data_dir, job, "live_user_activity")
    sa.merge_changes(spark, out)
    return sa.user_activity(spark, out)


def messages_from_offsets(
    spark: SparkSession,
    data_dir: str,
    topics: str = COLLECT_TOPICS,
    start: int = 20,
    group_id: str = "clickpath-offsets",
) -> DataFrame:
    """Records of the collect topics from offset ``start`` of every partition on.

    The starting offsets name every partition explicitly and the read runs
    under a consumer group, as a Kafka subscription needs.
    """
    prepare(spark)
    offsets = partition_offsets(table(spark, data_dir, "messages"), topics, start)
    source = topic_source(data_dir, topics)
    source.offsets, source.group_id = offsets, group_id
    return read_messages(spark, source)


def explode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event carried in the data array of a valid envelope."""
    prepare(spark)
    return ms.explode_envelopes(table(spark, data_dir, "messages"))


def message_validity_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records, null values, invalid values, valid ones and valid ones without a type."""
    prepare(spark)
    return ms.validity_by_topic(table(spark, data_dir, "messages"))


def stream_export_events(spark: SparkSession, data_dir: str, key: str = TRACKER_ID_KEY) -> DataFrame:
    """Event lines enriched as they arrive, against the static identity table."""
    ids = identities(spark, data_dir, key)
    work = folder(spark, "stream_export")
    lines = event_line_stream(spark, table_pattern(data_dir, "event_lines"))
    sm.run_to_end(stream_enrich(lines, ids, f"{work}/checkpoint", f"{work}/out", AVAILABLE_NOW))
    return read_enriched(spark, f"{work}/out")


# Expected-result SQL (DuckDB) for the jobs whose result needs no JSON parsing.

# The record columns, with the record time as a UTC timestamp without time zone.
MESSAGE_COLUMNS_SQL = """
topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "key", "value"
"""

MESSAGES_FROM_OFFSETS_SQL = f"""
SELECT {MESSAGE_COLUMNS_SQL} FROM messages
WHERE topic IN ('collect_batch', 'collect_event') AND "offset" >= 20
"""

ARCHIVE_MESSAGES_SQL = f"SELECT {MESSAGE_COLUMNS_SQL} FROM messages"

DEDUPE_MESSAGES_SQL = f"SELECT DISTINCT {MESSAGE_COLUMNS_SQL} FROM messages"

RUNNING_WORD_COUNTS_SQL = """
WITH v AS (SELECT value FROM messages
           WHERE topic = 'ops_chatter' AND value IS NOT NULL AND NOT regexp_full_match(value, ' +'))
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM v)
GROUP BY word
"""
