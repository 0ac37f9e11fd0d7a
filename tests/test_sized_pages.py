"""Pages by size against a plain loop that fills one page after the other."""

from __future__ import annotations

import json
import os
import random
import re

import pytest

from clickpath.operators import export as ex
from clickpath.operators import sized_pages
from clickpath.plans import export as px
from clickpath.sources.messages import MessageSink, publish, read_published
from tests import brute


def plain_pages(records, max_bytes, start_date="2024-04-01 00:00"):
    def value(data):
        return json.dumps(
            {"businessType": "CollectEvent", "data": data, "startDate": start_date, "pageNo": 1000},
            ensure_ascii=False, separators=(",", ":"),
        )

    pages, size = [], 0
    empty = len(value([]).encode())
    for record in records:
        n = len(json.dumps(record, ensure_ascii=False, separators=(",", ":")).encode())
        if not pages or size + n + 1 > max_bytes:
            pages.append([])
            size = empty - 1
        pages[-1].append(record)
        size += n + 1
    return [(i, len(p), len(value(p).encode()), json.loads(value(p))) for i, p in enumerate(pages)]


@pytest.mark.parametrize("which,max_bytes", [("sf001", 1_000_000), ("odd", 30_000)])
def test_export_fills_pages(spark, request, which, max_bytes):
    data_dir = request.getfixturevalue(which)
    records = [{brute.WIRE[k]: v for k, v in r.items() if v is not None} for r in brute.enriched(data_dir)]
    rows = px.export_events_by_size(spark, data_dir, max_bytes).collect()
    got = sorted(((r.page_index, r.n_records, r.n_bytes, json.loads(r.value)) for r in rows), key=lambda r: r[0])
    assert got == plain_pages(records, max_bytes)
    assert len(got) > 1


@pytest.mark.parametrize("segment_rows,max_bytes", [(1, 400), (7, 400), (50, 900), (1000, 900), (13, 10), (40, 100_000)])
def test_segments_change_nothing(spark, segment_rows, max_bytes):
    rng = random.Random(segment_rows)
    # Made-up records; some are longer than a page, some have text that JSON escapes.
    rows = [(i, "x" * rng.choice([1, 30, 30, 500]), rng.choice([None, '"\\\n\u0001', "中"])) for i in range(300)]
    numbered = spark.createDataFrame(rows, "pos bigint, device_id string, biz_user_id string")
    for name in set(ex.ENRICHED_COLUMNS) - {"device_id", "biz_user_id"}:
        numbered = numbered.selectExpr("*", f"string(null) AS {name}")
    records = [{k: v for k, v in (("deviceId", d), ("bizUserId", b)) if v is not None} for _, d, b in rows]
    paged = sized_pages.paginate_by_size(numbered, "2024-04-01 00:00", max_bytes, segment_rows=segment_rows)
    got = sorted(
        (r.page_index, r.n_records, len(r.value.encode()), json.loads(r.value))
        for r in ex.envelopes(paged, "2024-04-01 00:00").collect()
    )
    assert got == plain_pages(records, max_bytes)


def test_records_are_shuffled_once(spark):
    names = [f"string(id) AS {name}" for name in ex.ENRICHED_COLUMNS]
    numbered = spark.range(300).selectExpr("id AS pos", *names)
    paged = sized_pages.paginate_by_size(numbered, None, 2_000, segment_rows=100)
    plan = paged._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert sorted(keys) == ["home", "segment"]  # by segment only the page starts are shuffled


def test_compressed_messages_are_read_back(spark, scratch):
    sink = MessageSink(kind="text", path=f"{scratch}/topic", options={"compression": "gzip"})
    publish(spark.createDataFrame([('{"a":1}',), ("中",)], "value string"), sink)
    assert sorted(r.value for r in read_published(spark, sink).collect()) == ['{"a":1}', "中"]
    assert all(name.endswith(".gz") for name in os.listdir(sink.path) if name.startswith("part-"))


def test_no_records_no_pages(spark):
    schema = ", ".join(["pos bigint", *[f"{name} string" for name in ex.ENRICHED_COLUMNS]])
    assert sized_pages.paginate_by_size(spark.createDataFrame([], schema), None).count() == 0
