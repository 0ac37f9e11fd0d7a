"""Readers, message-source options and offset selection."""

from __future__ import annotations

import json
import os

from clickpath.sources.messages import MessageSource, from_offsets, kafka_options, starting_offsets_json
from clickpath.sources.tables import read_table, read_text_export


def test_raw_text_export_keeps_carriage_returns(spark, scratch):
    # Made-up export file: a CRLF line, a blank line and a short line.
    folder = os.path.join(scratch, "dt=20240301")
    os.makedirs(folder)
    with open(os.path.join(folder, "p0.tsv"), "wb") as fh:
        fh.write("a\tb\r\n\nc\n".encode("utf-8"))
    rows = read_text_export(spark, scratch).collect()
    assert sorted(r.line for r in rows) == ["", "a\tb\r", "c"]
    assert all(r.src_file.endswith("dt=20240301/p0.tsv") for r in rows)


def test_kafka_options_name_every_partition():
    source = MessageSource(
        kind="kafka", bootstrap="b1:9092,b2:9092", topics="collect_batch,collect_event,collect_batch",
        offsets={"collect_batch": {0: 20, 1: 20}, "collect_event": {0: 20}}, group_id="counting",
    )
    opts = kafka_options(source)
    assert opts["subscribe"] == "collect_batch,collect_event"
    assert opts["kafka.group.id"] == "counting"
    assert json.loads(opts["startingOffsets"]) == {"collect_batch": {"0": 20, "1": 20}, "collect_event": {"0": 20}}
    assert starting_offsets_json({"t": {3: 5}}) == '{"t": {"3": 5}}'


def test_offsets_per_partition(spark, sf001):
    messages = read_table(spark, sf001, "messages")
    uniform = from_offsets(messages, "collect_batch,collect_event", 20)
    parts = [r.partition for r in messages.select("partition").distinct().collect()]
    mapping = {t: {p: 20 for p in parts} for t in ("collect_batch", "collect_event")}
    assert sorted(map(tuple, from_offsets(messages, "collect_event,collect_batch", mapping).collect())) == sorted(
        map(tuple, uniform.collect())
    )
    only_zero = from_offsets(messages, "collect_event", {"collect_event": {0: 0}}).collect()
    assert only_zero and {(r.topic, r.partition) for r in only_zero} == {("collect_event", 0)}


def test_file_source_honours_starting_offsets(spark, sf001):
    from clickpath.sources.messages import read_messages

    source = MessageSource(
        kind="files", path=sf001, glob="messages.parquet", topics="collect_event",
        offsets={"collect_event": {0: 5, 1: 0}},
    )
    rows = read_messages(spark, source).collect()
    assert rows and {(r.topic, r.partition) for r in rows} <= {("collect_event", 0), ("collect_event", 1)}
    assert all(r.offset >= 5 for r in rows if r.partition == 0)
