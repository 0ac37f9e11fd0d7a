"""Message validity and business types against a plain-Python JSON check."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest

from clickpath.operators.messages import explode_envelopes, valid_messages
from clickpath.plans import messages as pm
from tests import brute

_UNQUOTED_NAME = re.compile(r'([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)(\s*:)')


def _lenient(value: str):
    """Parse one JSON object, also with single quotes or unquoted names; None when invalid."""
    candidates = [value]
    if '"' not in value:
        candidates.append(value.replace("'", '"'))
    candidates.append(_UNQUOTED_NAME.sub(r'\1"\2"\3', value))
    for text in candidates:
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        return obj if isinstance(obj, dict) else None
    return None


def _expected(data_dir):
    per_topic = {}
    types = Counter()
    for r in brute.rows(data_dir, "messages"):
        v = r["value"]
        obj = _lenient(v) if v else None
        t = per_topic.setdefault(r["topic"], [0, 0, 0, 0, 0])
        t[0] += 1
        t[1] += v is None
        if obj is None:
            t[2] += 1
            continue
        t[3] += 1
        bt = obj.get("businessType")
        if bt is not None and not isinstance(bt, str):
            bt = json.dumps(bt, separators=(",", ":"))
        t[4] += bt is None
        types[bt] += 1
    return per_topic, types


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_validity_by_topic(spark, data_dir):
    per_topic, _ = _expected(data_dir)
    got = {r.topic: list(r)[1:] for r in pm.message_validity_by_topic(spark, data_dir).collect()}
    assert got == per_topic


def test_type_counts(spark, data_dir):
    _, types = _expected(data_dir)
    batch = valid_messages(spark.read.parquet(f"{data_dir}/messages.parquet")).groupBy("business_type").count()
    assert {r.business_type: r["count"] for r in batch.collect()} == dict(types)
    streamed = {r.business_type: r["count"] for r in pm.count_message_types(spark, data_dir).collect()}
    assert streamed == dict(types)


def _typed_records(data_dir):
    for r in brute.rows(data_dir, "messages"):
        v = r["value"]
        obj = _lenient(v) if v else None
        if obj is None:
            continue
        bt = obj.get("businessType")
        if bt is not None and not isinstance(bt, str):
            bt = json.dumps(bt, separators=(",", ":"))
        yield r, bt


def test_unique_and_hourly_counts(spark, data_dir):
    seen, unique, hourly = set(), Counter(), Counter()
    for r, bt in _typed_records(data_dir):
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        hourly[(ts.replace(minute=0, second=0, microsecond=0), bt)] += 1
        key = (r["topic"], r["partition"], r["offset"])
        if key not in seen:
            seen.add(key)
            unique[bt] += 1
    got = {r.business_type: r["count"] for r in pm.count_unique_message_types(spark, data_dir).collect()}
    assert got == dict(unique)
    got = {(r.window_start, r.business_type): r["count"] for r in pm.hourly_message_type_counts(spark, data_dir).collect()}
    assert got == dict(hourly)


def test_batch_word_counts_sum_to_running_counts(spark, sf001):
    per_batch = Counter()
    for r in pm.batch_word_counts(spark, sf001).collect():
        per_batch[r.word] += r["count"]
    running = {r.word: r["count"] for r in pm.running_word_counts(spark, sf001).collect()}
    assert dict(per_batch) == running


# Values made up for the test.
@pytest.mark.parametrize(
    ("value", "valid"),
    [
        ('{"a":1}', True), (" {'a':1}\n", True), ("{a:1}", True), ("{}", True),
        ('{"a":1} {"b":2}', False), ('{"a":1}}', False), ('{"a":1} junk}', False), ('{"a":1},{"b":2}', False),
        ('{"a":1},{"_end":1}] junk', False), ('{"a":1},{"_end":"1"}] junk', False), ('{"a":1},{"_end":"1"}', False),
        ('{"a":1', False), ("[1]", False), ('"{}"', False), ("5", False), ("null", False), ("", False), (None, False),
    ],
)
def test_only_a_single_object_is_valid(spark, value, valid):
    messages = spark.createDataFrame([("t", 0, 0, value)], "topic string, partition int, offset bigint, value string")
    assert valid_messages(messages).count() == int(valid)


def test_envelope_elements_keep_their_rows(spark):
    values = ['{"data":[1,{"deviceId":"d"},null]}', '{"data":"[1]"}', '{"data":{"deviceId":"x"}}', '{"businessType":"a"}']
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")
    got = sorted((r.offset, r.pos, r.device_id) for r in explode_envelopes(messages).collect())
    assert got == [(0, 0, None), (0, 1, "d"), (0, 2, None)]


def test_text_elements_are_not_read_as_objects(spark):
    # Made-up envelopes: some elements are text that holds an object.
    values = [
        """{"data":["{\\"deviceId\\":\\"x\\"}",{"deviceId":"d"}, ' {deviceId:1}',{"eventId":7}]}""",
        """{data:["\\u007b\\"deviceId\\":1}",{'deviceId':'["{'}]}""",
        """{"data":[{"eventName":"{\\"deviceId\\":1}","deviceId":2}]}""",
    ]
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")
    got = sorted((r.offset, r.pos, r.device_id, r.event_id) for r in explode_envelopes(messages).collect())
    assert got == [
        (0, 0, None, None), (0, 1, "d", None), (0, 2, None, None), (0, 3, None, "7"),
        (1, 0, None, None), (1, 1, '["{', None), (2, 0, "2", None),
    ]
