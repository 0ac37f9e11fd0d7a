"""Labels, row keys, range bounds and line parsing on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickpath.functions import rowkeys as K
from clickpath.functions.times import parse_range
from clickpath.operators import auth as au
from clickpath.operators import events as ev
from clickpath.operators import keyed as kd
from clickpath.operators import labels as lb
from clickpath.plans import stores as ps
from tests import brute


def _defs(spark, docs):
    return spark.createDataFrame(list(enumerate(docs, start=1)), "def_id int, doc string")


def _records(spark, values, column="gender"):
    rows = [(f"D2024031000000{i}DU{i:010d}UR{i}R", str(i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"row_key string, user_id string, {column} string")


def test_first_listed_value_wins_and_null_matches_null(spark):
    doc = {"id": 2, "name": "g", "attrValList": [
        {"id": 1, "name": "男", "rule": "{}"}, {"id": 2, "name": "女", "rule": "{}"},
        {"id": 9, "name": "男", "rule": "{}"}, {"id": 7, "name": None, "rule": "{}"}]}
    rules = lb.load_rules(_defs(spark, [json.dumps(doc, ensure_ascii=False)]))
    labels = lb.label_records(_records(spark, ["男", "女", None, "x", "男 "]), rules)
    got = {r.user_id: r.attr_val_id for r in labels.collect()}
    assert got == {"0": 1, "1": 2, "2": 7, "3": None, "4": None}


def test_rules_quarantine_and_empty_lists(spark):
    docs = [
        '{"id":5,"name":"empty","attrValList":[]}',
        '{"id":6,"name":"none"}',
        "{'id':7,'name':'single','attrValList':[{'id':71,'name':'女','rule':''}]}",
        '{"id":8,"name":"broken","attrValList":[{"id":81',
        '{"id":10,"name":"extra","attrValList":[{"id":101,"name":"a","rule":"r"}],"note":"x"}',
    ]
    defs = _defs(spark, docs)
    rules = sorted(tuple(r) for r in lb.load_rules(defs).collect())
    assert rules == [
        (1, 5, "empty", None, None, None, None),
        (2, 6, "none", None, None, None, None),
        (3, 7, "single", 0, 71, "女", ""),
        (5, 10, "extra", 0, 101, "a", "r"),
    ]
    assert [r.def_id for r in lb.rejected_definitions(defs).collect()] == [4]
    labels = lb.label_records(_records(spark, ["女"]), lb.load_rules(defs)).collect()
    assert sorted((r.attr_id, r.attr_val_id) for r in labels) == [(5, None), (6, None), (7, 71), (10, None)]


def test_mistyped_list_elements_keep_their_row(spark):
    # Made-up definitions whose value lists hold numbers, text and nulls beside objects.
    docs = [
        (1, """{"id":1,"attrValList":[1,{"id":1,"name":"m","rule":"{\\"eq\\":1}"},null,"{\\"id\\":5}"]}"""),
        (2, """{'id':2,'attrValList':{'id':1}}"""),
    ]
    rules = lb.load_rules(spark.createDataFrame(docs, "def_id int, doc string"))
    got = sorted((r.def_id, r.pos is not None, r.pos, r.val_id, r.val_name, r.rule) for r in rules.collect())
    assert got == [
        (1, True, 0, None, None, None), (1, True, 1, 1, "m", '{"eq":1}'), (1, True, 2, None, None, None),
        (1, True, 3, None, None, None), (2, False, None, None, None, None),
    ]


def test_label_jobs_on_the_tables(spark, sf001):
    labels = ps.label_users(spark, sf001).collect()
    auth = brute.rows(sf001, "auth_records")
    attrs = {r.attr_id for r in ps.label_rules(spark, sf001).collect()}
    assert len(labels) == len(auth) * len(attrs)
    by_key = {(r.row_key, r.attr_id): r.attr_val_id for r in labels}
    gender = {r["row_key"]: r["gender"] for r in auth}
    for key, g in gender.items():
        assert by_key[(key, 1)] == {"男": 11, "女": 12}.get(g)
    made = ps.make_labels(spark, sf001).collect()
    assert {r.attr_id for r in made} == {1}
    assert len(made) == ps.count_auth_records(spark, sf001).first().n
    counts = {(r.attr_id, r.attr_val_id): r.n_records for r in ps.label_value_counts(spark, sf001).collect()}
    assert sum(counts.values()) == len(labels)


def test_score_detail_key():
    assert K.score_bounds(1, dt.datetime(2018, 4, 10), 42)[0] == "I00001ID20180410000000DU0000000042U!"


def test_score_keys_reject_over_wide_parts(spark):
    rows = [
        (1, dt.datetime(2018, 4, 10), 42, "7"),
        (1, dt.datetime(2018, 4, 10), 42, "00007"),
        (123456, dt.datetime(2018, 4, 10), 42, "7"),
        (1, dt.datetime(2018, 4, 10), -1, "7"),
        (1, dt.datetime(2018, 4, 10), 42, None),
        (1, dt.datetime(2018, 4, 10), 42, "123456"),
    ]
    scores = spark.createDataFrame(rows, "dimension_id int, ts timestamp, user_id bigint, attr_val_id string")
    stored = kd.score_rows(scores).collect()
    assert [r.row_key for r in stored] == ["I00001ID20180410000000DU0000000042UA00007A"]
    assert kd.score_rejects(scores).count() == 4


def test_bounds_are_strict():
    assert parse_range("20180410000000", "20180411000000")[1] == dt.datetime(2018, 4, 11)
    with pytest.raises(ValueError):
        parse_range("20180431000000", "20180501000000")
    with pytest.raises(ValueError):
        parse_range("20180411000000", "20180410000000")
    assert K.date_bounds(dt.datetime(2018, 4, 10), dt.datetime(2018, 4, 11)) == (
        "D20180410000000D!", "D20180411000000D~")
    with pytest.raises(ValueError):
        K.user_bounds(-1, 5)


def test_date_range_includes_the_whole_end_second(spark):
    start, end = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 20)
    keys = ["D20240309235959DU0000000001UR1R", "D20240310000000DU0000000001UR2R",
            "D20240320000000DU0000000001UR3R", "D20240320000001DU0000000001UR4R", "D2024032000000"]
    auth = spark.createDataFrame([(k,) for k in keys], "row_key string")
    got = sorted(r.row_key for r in au.records_in_range(auth, start, end).collect())
    assert got == keys[1:3]


def test_device_scan_is_exact(spark):
    rows = [("VaVE1E", "a"), ("VaVbVE2E", "aVb"), ("VabVE3E", "ab")]
    table = spark.createDataFrame(rows, "row_key string, device_id string")
    assert [r.device_id for r in kd.scan_by_device(table, "a").collect()] == ["a"]


def test_line_rules(spark):
    # Made-up export lines: short, blank, quoted and carriage-return cases.
    lines = [
        "0\td\tu\ts\te\t1\tp\t2024-03-01 00:00:00",
        "",
        "0\td\tu\ts\te\t1\tp\t2024-03-01 00:00:00\t",
        '0\t"d\t7\ts\te\t1\tp\t2024-03-01 00:00:00\t20240301\tx\ty\tz',
        "0\td\t07\ts\te\t1\tp\t2024-03-01 00:00:00\t20240301\r",
    ]
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "src_file string, line_no bigint, line string")
    parsed = {r.line_no: r for r in ev.parse_event_lines(df).collect()}
    assert [parsed[i].valid for i in range(5)] == [False, False, True, True, True]
    assert parsed[1].n_fields == 1 and parsed[0].device_id is None
    assert parsed[2].event_day == ""
    assert parsed[3].device_id == '"d' and parsed[3].n_fields == 12
    assert parsed[4].event_day == "20240301\r"
    chosen = ev.filter_users(ev.valid_events(df), ["7"]).collect()
    assert [r.outer_user_id for r in chosen] == ["7"]
    assert ev.filter_users(ev.valid_events(df), []).count() == 0
    mism = {r.line_no: r.reason for r in ev.day_mismatches(ev.valid_events(df)).collect()}
    assert mism == {2: "day_mismatch", 4: "day_mismatch"}


def test_activity_store_reports_unkeyable_events(spark, odd):
    import re

    store = ps.activity_store(spark, odd)
    root = store.inputFiles()[0].split("/store/")[0]
    rejected = spark.read.parquet(f"{root}/rejected").count()
    shape = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")

    def keyable(e):
        if not (re.fullmatch(r"[1-9][0-9]{0,9}", e["outer_user_id"]) and re.fullmatch(r"[0-9]+", e["event_id"])):
            return False
        if not shape.fullmatch(e["event_time"]):
            return False
        try:
            dt.datetime.strptime(e["event_time"], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False
        return True

    assert rejected == sum(1 for e in brute.events(odd) if not keyable(e))
    scores = ps.score_store(spark, odd)
    sroot = scores.inputFiles()[0].split("/store/")[0]
    assert spark.read.parquet(f"{sroot}/rejected").count() == sum(
        1 for r in brute.rows(odd, "score_details")
        if not (r["attr_val_id"] is not None and re.fullmatch(r"[0-9]{1,5}", r["attr_val_id"]))
    )


def test_region_from_id_card_votes_per_prefix(spark):
    # Made-up verification records; card numbers are invented.
    rows = [
        ("D20240301000000DU0000000001UR1R", "1", "110101199001010011", "A省", "A1"),
        ("D20240302000000DU0000000002UR2R", "2", "110101199001010022", "A省", "A1"),
        ("D20240303000000DU0000000003UR3R", "3", "110101199001010033", "B省", "B1"),
        ("D20240304000000DU0000000004UR4R", "4", "220202199001010044", "D省", "D1"),
        ("D20240305000000DU0000000005UR5R", "5", "220202199001010055", "C省", "C1"),
        ("D20240306000000DU0000000006UR6R", "6", "330303199001010066", None, None),
    ]
    auth = spark.createDataFrame(rows, "row_key string, user_id string, id_card string, province string, city string")
    for col in ("name", "gender", "birthday", "auth_time"):
        auth = auth.withColumn(col, F.lit(None).cast("string"))
    regions = spark.createDataFrame(
        [("110101", "A省", "A1"), ("220202", "C省", "C1")], "region_code string, province string, city string"
    )
    got = {r.user_id: (r.region_prefix, r.derived_province, r.derived_city, r.agrees) for r in
           au.region_from_id_card(auth, regions).collect()}
    assert got["1"] == ("110101", "A省", "A1", True)
    assert got["3"] == ("110101", "A省", "A1", False)
    assert got["6"] == ("330303", None, None, None)
