"""Streaming jobs over file-backed topics: micro-batches, restarts and exactly-once output."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickpath.operators.messages import valid_messages
from clickpath.plans.identity import identities
from clickpath.sources.messages import MessageSource, message_stream
from clickpath.streaming import messages as sm
from clickpath.streaming.export import event_line_stream, read_enriched, stream_enrich
from tests import brute

NOW = {"availableNow": True}
SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("key", pa.string()),
        ("value", pa.string()),
    ]
)
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


class Topic:
    """A folder of Parquet files standing in for a topic; each append is a new file."""

    def __init__(self, path: str):
        self.path = path
        self.files = 0
        self.offset = 0

    def append(self, values, topic="collect_event", minutes=None, records=None):
        if records is None:
            records = []
            for i, v in enumerate(values):
                ts = T0 + dt.timedelta(minutes=(minutes[i] if minutes else self.offset))
                records.append((topic, 0, self.offset, ts, None, v))
                self.offset += 1
        cols = list(zip(*records)) if records else [[] for _ in SCHEMA]
        table = pa.table({f.name: pa.array(c, type=f.type) for f, c in zip(SCHEMA, cols)}, schema=SCHEMA)
        os.makedirs(self.path, exist_ok=True)
        file = f"{self.path}/part-{self.files:05d}.parquet"
        pq.write_table(table, file)
        # The stream takes files by their time, so each gets one of its own.
        os.utime(file, (1_700_000_000 + self.files,) * 2)
        self.files += 1
        return records


def _stream(spark, topic: Topic, topics=""):
    return message_stream(spark, MessageSource(kind="files", path=topic.path, max_files=1, topics=topics))


def _counts(spark, out, key="business_type"):
    return {r[key]: r["count"] for r in sm.latest_version(spark, out).collect()}


def test_running_counts_survive_restart(spark, scratch):
    topic = Topic(f"{scratch}/topic")
    topic.append(['{"businessType":"a"}', '{"businessType":"b"}', "not json", "{}"])
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    sm.run_to_end(sm.count_message_types(_stream(spark, topic), cp, out, NOW))
    assert _counts(spark, out) == {"a": 1, "b": 1, None: 1}
    topic.append(['{"businessType":"a"}', "{'businessType':'aaa'}"])
    sm.run_to_end(sm.count_message_types(_stream(spark, topic), cp, out, NOW))
    assert _counts(spark, out) == {"a": 2, "b": 1, None: 1, "aaa": 1}


def test_json_validity_cases(spark, scratch):
    # Made-up message values covering the lenient and the rejected JSON forms.
    values = [
        '{"businessType":"a"}', "{'businessType':'aaa'}", '{businessType:"u"}', "{}", '{"businessType":null}',
        '{"businessType":5}', '{"businessType":{"x": 1}}', '{"businessType":"a","businessType":"b"}',
        '{"businessType":"a"', "not json", '[{"businessType":"a"}]', "[]", "12", "null", "", None,
        '{"businessType":" Mixed Case "}', '{"businessType":"a"} x', ' {"businessType":"t"}\n',
    ]
    topic = Topic(f"{scratch}/topic")
    topic.append(values)
    out = f"{scratch}/out"
    sm.run_to_end(sm.count_message_types(_stream(spark, topic), f"{scratch}/cp", out, NOW))
    assert _counts(spark, out) == {
        "a": 1, "aaa": 1, "u": 1, None: 2, "5": 1, '{"x":1}': 1, "b": 1, " Mixed Case ": 1, "t": 1,
    }


def test_counts_equal_batch_counts_whatever_the_batching(spark, sf001, scratch):
    rows = brute.rows(sf001, "messages")
    records = [(r["topic"], r["partition"], r["offset"], r["timestamp"], r["key"], r["value"]) for r in rows]
    topic = Topic(f"{scratch}/topic")
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    for i, chunk in enumerate([records[:1000], records[1000:1001], records[1001:3000], records[3000:]]):
        topic.append(None, records=chunk)
        if i % 2:
            sm.run_to_end(sm.count_message_types(_stream(spark, topic), cp, out, NOW))
    sm.run_to_end(sm.count_message_types(_stream(spark, topic), cp, out, NOW))
    batch = valid_messages(spark.read.parquet(f"{sf001}/messages.parquet")).groupBy("business_type").count()
    assert _counts(spark, out) == {r.business_type: r["count"] for r in batch.collect()}


def test_unique_counts_ignore_redelivered_records(spark, scratch):
    topic = Topic(f"{scratch}/topic")
    first = topic.append(['{"businessType":"a"}', '{"businessType":"b"}'])
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    sm.run_to_end(sm.count_unique_message_types(_stream(spark, topic), cp, out, NOW))
    topic.append(None, records=first + first[:1])
    topic.append(['{"businessType":"a"}'])
    sm.run_to_end(sm.count_unique_message_types(_stream(spark, topic), cp, out, NOW))
    assert _counts(spark, out) == {"a": 2, "b": 1}


def test_hourly_counts_keep_late_records(spark, scratch):
    topic = Topic(f"{scratch}/topic")
    topic.append(['{"businessType":"a"}'] * 2, minutes=[0, 200])
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    sm.run_to_end(sm.hourly_type_counts(_stream(spark, topic), cp, out, NOW))
    topic.append(['{"businessType":"a"}', '{"businessType":"b"}'], minutes=[10, 70])
    sm.run_to_end(sm.hourly_type_counts(_stream(spark, topic), cp, out, NOW))
    got = {(r.window_start, r.business_type): r["count"] for r in sm.latest_version(spark, out).collect()}
    day = dt.datetime(2024, 3, 1)
    assert got == {
        (day.replace(hour=0), "a"): 2, (day.replace(hour=3), "a"): 1, (day.replace(hour=1), "b"): 1,
    }


def test_word_counts_running_and_per_batch(spark, scratch):
    # Made-up chatter values with leading, doubled and trailing spaces.
    topic = Topic(f"{scratch}/topic")
    topic.append(["a b a", " a  b  ", "", " ", None], topic="ops_chatter")
    topic.append(["a", "x\ny"], topic="ops_chatter")
    topic.append(["ignored"], topic="collect_event")
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    sm.run_to_end(sm.running_word_counts(_stream(spark, topic, "ops_chatter"), cp, out, NOW))
    assert {r.word: r["count"] for r in sm.latest_version(spark, out).collect()} == {
        "a": 4, "b": 2, "": 3, "x\ny": 1,
    }
    bout = f"{scratch}/bout"
    sm.run_to_end(sm.batch_word_counts(_stream(spark, topic, "ops_chatter"), f"{scratch}/bcp", bout, NOW))
    per_batch = Counter()
    for r in spark.read.parquet(bout).collect():
        per_batch[(r.batch_id, r.word)] = r["count"]
    assert per_batch[(0, "a")] == 3 and per_batch[(1, "a")] == 1


def test_archive_and_dedupe_across_restarts(spark, scratch):
    topic = Topic(f"{scratch}/topic")
    first = topic.append(['{"businessType":"a"}', None, "broken {"])
    acp, aout, dcp, dout = (f"{scratch}/{n}" for n in ("acp", "aout", "dcp", "dout"))
    sm.run_to_end(sm.archive_messages(_stream(spark, topic), acp, aout, NOW))
    sm.run_to_end(sm.dedupe_messages(_stream(spark, topic), dcp, dout, NOW))
    topic.append(None, records=first[:2])
    sm.run_to_end(sm.archive_messages(_stream(spark, topic), acp, aout, NOW))
    sm.run_to_end(sm.archive_messages(_stream(spark, topic), acp, aout, NOW))
    sm.run_to_end(sm.dedupe_messages(_stream(spark, topic), dcp, dout, NOW))
    assert spark.read.parquet(aout).count() == 5
    assert spark.read.parquet(dout).count() == 3


def test_topic_stored_as_part_files_is_read_whole(spark, scratch):
    from clickpath.plans import messages as pm

    topic = Topic(f"{scratch}/messages.parquet")
    stored = topic.append(['{"businessType":"a"}', None]) + topic.append(["broken {"])
    archived = pm.archive_messages(spark, scratch).select("offset", "value").collect()
    assert sorted(map(tuple, archived)) == [(r[2], r[5]) for r in stored]
    assert pm.messages_from_offsets(spark, scratch, "collect_event", start=1).count() == 2
    assert [tuple(r) for r in pm.count_message_types(spark, scratch).collect()] == [("a", 1)]


def test_copies_in_several_part_files_are_removed(spark, scratch):
    from clickpath.plans import messages as pm

    topic = Topic(f"{scratch}/messages.parquet")
    stored = topic.append(['{"businessType":"a"}', None, "broken {"])
    topic.append(None, records=stored[1:])
    kept = pm.dedupe_messages(spark, scratch).select("offset", "value").collect()
    assert sorted(map(tuple, kept)) == [(r[2], r[5]) for r in stored]


def test_archive_of_a_topic_without_files_is_empty(spark, scratch):
    from clickpath.plans import messages as pm

    os.makedirs(f"{scratch}/messages.parquet")
    assert pm.archive_messages(spark, scratch).count() == 0


def test_stream_export_matches_batch_enrichment(spark, sf001, scratch):
    rows = brute.rows(sf001, "event_lines")
    src = f"{scratch}/lines"
    import os

    os.makedirs(src)
    cut = len(rows) // 3
    for i, chunk in enumerate([rows[:cut], rows[cut:]]):
        pq.write_table(pa.Table.from_pylist(chunk), f"{src}/part-{i}.parquet")
    ids = identities(spark, sf001)
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    sm.run_to_end(stream_enrich(event_line_stream(spark, src, max_files=1), ids, cp, out, NOW))
    sm.run_to_end(stream_enrich(event_line_stream(spark, src, max_files=1), ids, cp, out, NOW))
    got = Counter(tuple(r) for r in read_enriched(spark, out).collect())
    want = Counter(tuple(r[c] for c in ["device_id", "outer_user_id", "event_name", "event_id", "event_time", "event_day", "biz_user_id"]) for r in brute.enriched(sf001))
    assert got == want
    rejected = spark.read.parquet(f"{out}/rejected").count()
    assert rejected == sum(1 for r in rows if len(r["line"].split("\t")) < 9)


def test_stream_export_reads_part_files(spark, scratch):
    from clickpath.plans import messages as pm

    # Made-up lines: two events in different part files, and no identity for their users.
    os.makedirs(f"{scratch}/event_lines.parquet")
    pq.write_table(pa.table({"src_file": ["p"], "line_no": [1], "line": ["too\tshort"]}), f"{scratch}/property_lines.parquet")
    assert pm.stream_export_events(spark, scratch).count() == 0
    for i in range(2):
        line = "\t".join(["app", "d", f"u{i}", "s", "view", str(i), "ios", "2024-03-01 00:00:00", "20240301"])
        part = pa.table({"src_file": ["e"], "line_no": [i + 1], "line": [line]})
        pq.write_table(part, f"{scratch}/event_lines.parquet/part-{i}.parquet")
    got = pm.stream_export_events(spark, scratch).select("outer_user_id", "event_id", "biz_user_id").collect()
    assert sorted(map(tuple, got)) == [("u0", "0", None), ("u1", "1", None)]


@pytest.mark.parametrize("bad", ["", "x"])
def test_topic_list_deduplicates(bad):
    from clickpath.sources.messages import topic_list

    assert topic_list(f"a,b,a,{bad}") == ["a", "b"] + ([bad] if bad else [])


def test_console_preview_runs(spark, scratch, capfd):
    topic = Topic(f"{scratch}/topic")
    topic.append(['{"businessType":"a"}'] * 3)
    agg = sm.running_type_counts(_stream(spark, topic))
    sm.run_to_end(sm.console_preview(agg, f"{scratch}/cp", rows=5, trigger=NOW))


def test_archive_runs_beside_counting(spark, scratch):
    topic = Topic(f"{scratch}/topic")
    topic.append(['{"businessType":"a"}', "x", None])
    for _ in range(2):
        archive, counts = sm.archive_and_count(_stream(spark, topic), f"{scratch}/root", NOW)
        sm.run_to_end(archive)
        sm.run_to_end(counts)
        topic.append(['{"businessType":"b"}'])
    archive, counts = sm.archive_and_count(_stream(spark, topic), f"{scratch}/root", NOW)
    sm.run_to_end(archive)
    sm.run_to_end(counts)
    assert spark.read.parquet(f"{scratch}/root/archive").count() == 5
    assert _counts(spark, f"{scratch}/root/counts") == {"a": 1, "b": 2}


def test_empty_stream_gives_empty_results(spark, scratch):
    from clickpath.plans import messages as pm

    topic = Topic(f"{scratch}/topic")
    topic.append(['{"businessType":"a"}'])
    out = f"{scratch}/out"
    sm.run_to_end(sm.running_word_counts(_stream(spark, topic, "ops_chatter"), f"{scratch}/cp", out, NOW))
    empty = sm.latest_version(spark, out, pm.WORD_COUNTS)
    assert empty.columns == ["word", "count"] and empty.count() == 0
    assert sm.read_output(spark, f"{scratch}/never", pm.BATCH_WORD_COUNTS).count() == 0
