"""Structured Streaming jobs over the message topics.

Every job takes a streaming DataFrame of message records (see
:func:`clickpath.sources.messages.message_stream`), a checkpoint folder and an
output folder, and returns the started :class:`StreamingQuery`.  Offsets and
state live in the checkpoint, so a stopped job restarted with the same
checkpoint continues where it stopped: counts keep growing, and no record is
archived twice.

Aggregations reported in full every trigger (``complete`` output) are written
with ``foreachBatch`` as a fresh table version per batch, named by batch id; a
replayed batch rewrites its own version, so the output is idempotent.  Use
:func:`latest_version` to read the newest one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpath.operators.messages import valid_messages, word_counts
from clickpath.sources.messages import MESSAGE_COLUMNS
from clickpath.sources.workspace import read_if_present

MESSAGE_KEY = ["topic", "partition", "offset"]


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "1 second"}))


def _versions_writer(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/version={batch_id}")

    return write


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A job's stored output, or an empty table of ``schema`` when no batch had data."""
    stored = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def latest_version(spark: SparkSession, output: str, schema: str | None = None) -> DataFrame:
    """The newest complete table written by a ``complete``-mode job.

    The newest version is a scalar subquery on the partition column, so only
    that version's files are read.  With ``schema``, a job that never wrote a
    version yields an empty table instead of an error.
    """
    if schema is not None:
        versions = read_output(spark, output, f"{schema}, version int")
    else:
        versions = spark.read.parquet(output)
    newest = versions.select(F.max("version")).scalar()
    return versions.where(F.col("version") == newest).drop("version")


def _complete(agg: DataFrame, checkpoint: str, output: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versions_writer(output))
        .queryName(name)
    )
    return _trigger(writer, trigger).start()


def running_type_counts(stream: DataFrame) -> DataFrame:
    """Running count of valid messages per business type (64-bit, null type included)."""
    return valid_messages(stream).groupBy("business_type").agg(F.count(F.lit(1)).alias("count"))


def count_message_types(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the running type counts; every trigger reports every type."""
    return _complete(running_type_counts(stream), checkpoint, output, trigger, "count_message_types")


def count_unique_message_types(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Running type counts with each (topic, partition, offset) counted once.

    Values are parsed first, so neither payloads nor invalid records reach the
    de-duplication state.  It holds one entry per valid record id and, like
    the counts, survives restarts through the checkpoint.
    """
    typed = valid_messages(stream).select(*MESSAGE_KEY, "business_type")
    counts = typed.dropDuplicates(MESSAGE_KEY).groupBy("business_type").agg(F.count(F.lit(1)).alias("count"))
    return _complete(counts, checkpoint, output, trigger, "count_unique_message_types")


def hourly_type_counts(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts per one-hour tumbling window of record time and business type.

    No watermark: a late record still counts in its own window.
    """
    agg = (
        valid_messages(stream)
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "business_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("window_start"), "business_type", "count")
    )
    return _complete(agg, checkpoint, output, trigger, "hourly_message_type_counts")


def running_word_counts(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Cumulative word counts over the values of the stream."""
    return _complete(word_counts(stream), checkpoint, output, trigger, "running_word_counts")


def batch_word_counts(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Word counts of each micro-batch alone, stored as ``batch_id, word, count``.

    Each batch overwrites only its own ``batch_id`` folder, so a replayed
    batch does not double its counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        word_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id}"
        )

    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).queryName("batch_word_counts")
    )
    return _trigger(writer, trigger).start()


def archive_messages(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every raw record, null and invalid values included, to a Parquet archive.

    The file sink commits each batch once through its log, so restarts
    neither lose nor repeat records.
    """
    writer = (
        stream.select(*MESSAGE_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .queryName("archive_messages")
    )
    return _trigger(writer, trigger).start()


def dedupe_messages(stream: DataFrame, checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct (topic, partition, offset) record once."""
    writer = (
        stream.dropDuplicates(MESSAGE_KEY)
        .select(*MESSAGE_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .queryName("dedupe_messages")
    )
    return _trigger(writer, trigger).start()


def archive_and_count(
    stream: DataFrame, root: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run the archive and the running type counts side by side on one stream.

    Each query keeps its own checkpoint (``root/archive_checkpoint``,
    ``root/counts_checkpoint``), so either can be stopped and resumed alone.
    """
    archive = archive_messages(stream, f"{root}/archive_checkpoint", f"{root}/archive", trigger)
    counts = count_message_types(stream, f"{root}/counts_checkpoint", f"{root}/counts", trigger)
    return archive, counts


def console_preview(agg: DataFrame, checkpoint: str, rows: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of a running aggregate to the console each trigger.

    Only for watching a job by eye: the console sink brings the shown rows to
    the Spark driver, and never more than ``rows`` of them.
    """
    writer = (
        agg.writeStream.outputMode("complete")
        .format("console")
        .option("numRows", rows)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
