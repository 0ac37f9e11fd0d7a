"""Message topics: Kafka sources and sinks, with a file stand-in.

Records have the Kafka source shape ``topic, partition, offset, timestamp,
key, value`` with string key and value.  In production the jobs subscribe to
Kafka (``spark-sql-kafka`` on the class path); offline, and in tests, a folder
of Parquet files with the same columns stands in for the topic and each new
file is a new slice of the log.

The Kafka options are built here but are not exercised against a broker in
this repository's tests.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.sources.tables import MESSAGE_SCHEMA

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def topic_list(topics: str | list[str]) -> list[str]:
    """Topic names from a comma-separated string or a list; a repeated name counts once."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: dict[str, None] = {}
    for name in names:
        name = name.strip()
        if name:
            seen.setdefault(name, None)
    return list(seen)


def starting_offsets_json(offsets: dict[str, dict[int, int]]) -> str:
    """Kafka ``startingOffsets`` JSON; every partition must be named explicitly."""
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()} for t, parts in offsets.items()})


@dataclass
class MessageSource:
    """Where messages come from.

    ``kind='kafka'`` reads ``topics`` from ``bootstrap`` with a consumer group
    and optional explicit ``offsets`` ({topic: {partition: offset}}).
    ``kind='files'`` reads Parquet files of the record shape from ``path``
    (optionally only files matching ``glob``), ``max_files`` per micro-batch.
    """

    kind: str = "files"
    path: str | None = None
    glob: str | None = None
    max_files: int | None = None
    bootstrap: str | None = None
    topics: str | list[str] = ""
    offsets: dict[str, dict[int, int]] | None = None
    group_id: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def kafka_options(source: MessageSource) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": source.bootstrap or "",
        "subscribe": ",".join(topic_list(source.topics)),
        "startingOffsets": starting_offsets_json(source.offsets) if source.offsets else "earliest",
    }
    if source.group_id:
        opts["kafka.group.id"] = source.group_id
    opts.update(source.options)
    return opts


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def message_stream(spark: SparkSession, source: MessageSource) -> DataFrame:
    """A streaming DataFrame of message records."""
    if source.kind == "kafka":
        return _from_kafka(spark.readStream.format("kafka").options(**kafka_options(source)).load())
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**source.options)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files:
        reader = reader.option("maxFilesPerTrigger", source.max_files)
    stream = reader.parquet(source.path)
    topics = topic_list(source.topics)
    if source.offsets:
        return from_offsets(stream, topics or list(source.offsets), source.offsets)
    return stream.where(F.col("topic").isin(topics)) if topics else stream


def read_messages(spark: SparkSession, source: MessageSource) -> DataFrame:
    """A batch DataFrame of message records (a bounded read of the topic)."""
    if source.kind == "kafka":
        return _from_kafka(spark.read.format("kafka").options(**kafka_options(source)).load())
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    df = reader.parquet(source.path)
    topics = topic_list(source.topics)
    if source.offsets:
        return from_offsets(df, topics or list(source.offsets), source.offsets)
    return df.where(F.col("topic").isin(topics)) if topics else df


def from_offsets(messages: DataFrame, topics: str | list[str], start: int | dict[str, dict[int, int]]) -> DataFrame:
    """Records of ``topics`` at or after the starting offset of their partition.

    ``start`` is one offset for every partition, or {topic: {partition: offset}};
    partitions that a mapping does not name are not read, as with Kafka.
    """
    names = topic_list(topics)
    selected = messages.where(F.col("topic").isin(names))
    if isinstance(start, int):
        return selected.where(F.col("offset") >= start)
    pairs = []
    for topic, parts in start.items():
        for part, off in parts.items():
            pairs += [F.lit(f"{topic}\u0000{int(part)}"), F.lit(int(off))]
    table = F.create_map(*pairs)
    lookup = F.try_element_at(table, F.concat_ws("\u0000", F.col("topic"), F.col("partition").cast("string")))
    return selected.where(lookup.isNotNull() & (F.col("offset") >= lookup))


def partition_offsets(messages: DataFrame, topics: str | list[str], offset: int) -> dict[str, dict[int, int]]:
    """``{topic: {partition: offset}}`` naming every partition seen for ``topics``.

    Kafka needs every partition spelled out in explicit starting offsets; the
    list comes from the distinct (topic, partition) pairs, a handful of rows.
    """
    pairs = messages.where(F.col("topic").isin(topic_list(topics))).select("topic", "partition").distinct()
    mapping: dict[str, dict[int, int]] = {}
    for row in pairs.collect():
        mapping.setdefault(row["topic"], {})[int(row["partition"])] = int(offset)
    return mapping


@dataclass
class MessageSink:
    """Where envelopes go: a Kafka ``topic`` on ``bootstrap``, or a text ``path``."""

    kind: str = "text"
    path: str | None = None
    bootstrap: str | None = None
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def publish(values: DataFrame, sink: MessageSink) -> None:
    """Send each ``value`` as one keyless message, written by the executors.

    Kafka writes use ``acks=all`` and surface send failures as a failed job (the
    sink is at-least-once; a retried task may send a message twice).  The
    text stand-in writes one line per message and refuses an existing folder.
    """
    out = values.select(F.col("value").cast("string").alias("value"))
    if sink.kind == "kafka":
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap or "")
            .option("topic", sink.topic or "")
            .option("kafka.acks", "all")
            .options(**sink.options)
            .save()
        )
        return
    out.write.mode("errorifexists").options(**sink.options).text(sink.path)


def read_published(spark: SparkSession, sink: MessageSink) -> DataFrame:
    """What a text sink holds: one row per published message."""
    return spark.read.format("text").load(sink.path)
