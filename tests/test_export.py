"""The export pipeline against a brute-force export written in plain Python."""

from __future__ import annotations

import json

import pytest

from clickpath.operators import export as ex
from clickpath.plans import export as px
from clickpath.sources.messages import MessageSink
from clickpath.sources.tables import LINE_SCHEMA
from clickpath.streaming.export import exported_messages
from tests import brute


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _parsed(rows):
    return [(r.page_index, r.n_records, json.loads(r.value)) for r in sorted(rows, key=lambda r: r.page_index)]


def test_export_events_pages_match_brute_force(spark, data_dir):
    got = _parsed(px.export_events(spark, data_dir).collect())
    want = [(p["page_index"], p["n_records"], p["value"]) for p in brute.pages(data_dir)]
    assert len(got) == len(want)
    assert got == want
    sizes = [n for _, n, _ in got]
    assert all(n == 1000 for n in sizes[:-1]) and 0 < sizes[-1] <= 1000


def test_export_for_one_user(spark, data_dir):
    got = _parsed(px.export_events_for_users(spark, data_dir).collect())
    want = [(p["page_index"], p["n_records"], p["value"]) for p in brute.pages(data_dir, {"4200017"})]
    assert got == want


def test_preview_is_the_head_of_the_export_order(spark, data_dir):
    got = [tuple(r) for r in px.preview_enriched(spark, data_dir).orderBy("pos").collect()]
    head = brute.enriched(data_dir)[:10]
    want = [(i, *[r[c] for c in ex.ENRICHED_COLUMNS]) for i, r in enumerate(head)]
    assert got == want


def test_envelope_sizes(spark, sf001):
    pages = {p["page_index"]: p for p in brute.pages(sf001)}
    rows = px.envelope_sizes(spark, sf001).collect()
    assert {r.page_index for r in rows} == set(pages)
    for r in rows:
        assert r.n_records == pages[r.page_index]["n_records"]
        assert r.n_bytes > 0 and r.over_limit == (r.n_bytes > 1_000_000)


def test_publish_reads_back_every_envelope(spark, sf001):
    sent = px.publish_envelopes(spark, sf001).collect()
    want = sorted(json.dumps(p["value"], sort_keys=True) for p in brute.pages(sf001))
    assert sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in sent) == want
    assert all(r.n_records == len(json.loads(r.value)["data"]) for r in sent)


def test_error_mode_fails_before_writing(spark, sf001, scratch):
    sink = MessageSink(kind="text", path=f"{scratch}/never")
    with pytest.raises(ex.MissingIdentityError):
        px.export_pages(spark, sf001, on_missing="error", sink=sink)
    import os

    assert not os.path.exists(f"{scratch}/never")


def test_incremental_export_skips_exported_files(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    files = sorted(r.src_file for r in lines.select("src_file").distinct().collect())
    first_files = files[: len(files) // 2]
    state = f"{scratch}/state"
    _, first = px.incremental_export(spark, sf001, state, event_lines=lines.where(lines.src_file.isin(first_files)))
    _, second = px.incremental_export(spark, sf001, state, event_lines=lines)
    _, third = px.incremental_export(spark, sf001, state, event_lines=lines)
    total = len(brute.enriched(sf001))
    assert _records(first) + _records(second) == total
    assert _records(third) == 0


def test_stopped_scheduled_run_is_redone_once(spark, sf0001, scratch, monkeypatch):
    """A run that stops between publishing and recording leaves no message twice."""
    publish = px.publish

    def publish_and_stop(env, sink):
        publish(env, sink)
        raise KeyboardInterrupt

    monkeypatch.setattr(px, "publish", publish_and_stop)
    with pytest.raises(KeyboardInterrupt):
        px.incremental_export(spark, sf0001, scratch)
    monkeypatch.setattr(px, "publish", publish)
    run_id, pages = px.incremental_export(spark, sf0001, scratch)
    px.incremental_export(spark, sf0001, scratch)
    sent = exported_messages(spark, scratch).collect()
    assert {r.run_id for r in sent} == {run_id}
    assert sorted(r.value for r in sent) == sorted(r.value for r in pages.collect())


def test_export_keeps_what_it_leaves_out(spark, scratch):
    # Made-up lines: one event and one property line with too few fields, one id that is not hex.
    event = "s\td1\t7\tx\topen\t1\tx\t2024-03-01 00:00:00\t20240301"
    tables = {
        "event_lines": [("f", 1, event), ("f", 2, "too\tshort")],
        "property_lines": [("p", 1, "a\tb"), ("p", 2, "x\t7\tx\tapp_user_id\tx\tzz")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    px.parse_inputs(spark, scratch, f"{scratch}/out")
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/rejected").collect()} == {
        ("f", 2, "short_event", "too\tshort"), ("p", 1, "short_property", "a\tb"), ("p", 2, "not_hex", "zz")
    }


def test_export_reads_raw_text_files(spark, sf0001, scratch):
    for name in ("event_lines", "property_lines"):
        lines = spark.read.parquet(f"{sf0001}/{name}.parquet").select("line")
        lines.write.option("lineSep", "\n").text(f"{scratch}/{name}/dt=20240301")
    from_text = {r.page_index: r.value for r in px.export_events(spark, scratch).collect()}
    assert from_text == {r.page_index: r.value for r in px.export_events(spark, sf0001).collect()}


def _records(pages) -> int:
    return sum(r.n_records for r in pages.collect())


@pytest.mark.parametrize("n", [0, 1, 999, 1000, 1001, 2500])
def test_page_sizes(spark, scratch, n):
    df = spark.range(n).selectExpr(
        "cast(id as string) as device_id", "'u' as outer_user_id", "'e' as event_name",
        "lpad(cast(id as string), 6, '0') as event_id", "'2024-03-01 00:00:00' as event_time",
        "'20240301' as event_day", "cast(null as string) as biz_user_id",
    )
    numbered = ex.number_rows(spark, df.repartition(7), ex.EXPORT_ORDER, f"{scratch}/n", rows_per_partition=300)
    pages = ex.envelopes(ex.paginate(numbered), None).orderBy("page_index").collect()
    want = [min(1000, n - i) for i in range(0, n, 1000)]
    assert [r.n_records for r in pages] == want
    ids = [e["eventId"] for r in pages for e in json.loads(r.value)["data"]]
    assert ids == sorted(ids) and len(ids) == n
    for r in pages:
        v = json.loads(r.value)
        assert v["startDate"] == "" and v["pageNo"] == 1000 and v["businessType"] == "CollectEvent"
        assert all("bizUserId" not in e for e in v["data"])


def test_identical_copies_spread_over_range_partitions(spark, scratch):
    # Made-up records: one record repeated 3,000 times beside 1,000 distinct ones.
    same = spark.range(3000).selectExpr("'d' as device_id", "'u' as outer_user_id", "'e' as event_name",
                                        "'1' as event_id", "'2024-03-01 00:00:00' as event_time",
                                        "'20240301' as event_day", "cast(null as string) as biz_user_id")
    other = spark.range(1000).selectExpr("'d' as device_id", "'u' as outer_user_id", "'e' as event_name",
                                         "cast(id + 2 as string) as event_id", "'2024-03-01 00:00:00' as event_time",
                                         "'20240301' as event_day", "cast(null as string) as biz_user_id")
    numbered = ex.number_rows(spark, same.unionByName(other), ex.EXPORT_ORDER, f"{scratch}/n", rows_per_partition=500)
    sizes = spark.read.parquet(f"{scratch}/n/ranged").groupBy("_pid").count().collect()
    assert len(sizes) > 2 and max(r["count"] for r in sizes) < 3000
    assert sorted(r.pos for r in numbered.collect()) == list(range(4000))


def test_scheduled_export_second_run_is_empty(spark, sf0001):
    rows = px.incremental_export_new_files(spark, sf0001).collect()
    first = [r for r in rows if r.run == 1]
    assert sum(r.n_records for r in first) == len(brute.enriched(sf0001))
    assert not [r for r in rows if r.run == 2]


def test_range_partitions_follow_row_count(spark, scratch):
    df = spark.range(5000).selectExpr(
        "'d' as device_id", "'u' as outer_user_id", "'e' as event_name", "lpad(cast(id as string), 6, '0') as event_id",
        "'2024-03-01 00:00:00' as event_time", "'20240301' as event_day", "cast(null as string) as biz_user_id",
    )
    ex.number_rows(spark, df, ex.EXPORT_ORDER, f"{scratch}/n", rows_per_partition=250)
    parts = spark.read.parquet(f"{scratch}/n/ranged").select("_pid").distinct().count()
    assert parts == max(spark.sparkContext.defaultParallelism, 20)
