"""Reports of rows that cannot be keyed and definitions that cannot be read, on made-up rows."""

from __future__ import annotations

import datetime as dt

from clickpath.plans import stores


def test_activity_rejects(spark, scratch):
    def line(user="12", event="5", time="2024-03-01 00:00:00"):
        return "\t".join(["app", "dev", user, "s", "view", event, "web", time, "20240301"])

    lines = [line(), line(user="012"), line(event=""), line(user="12345678901", time="2024-02-30 00:00:00"),
             line(time="2024-03-01 0:00:00", event="x", user=""), line(user="12\n"), "short"]
    rows = [("f", i, text) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, "src_file string, line_no bigint, line string").write.parquet(f"{scratch}/event_lines.parquet")
    got = {r.line_no: (r.line, r.reasons) for r in stores.activity_rejects(spark, scratch).collect()}
    assert got == {
        1: (lines[1], ["bad_user"]),
        2: (lines[2], ["bad_event_id"]),
        3: (lines[3], ["bad_time", "bad_user"]),
        4: (lines[4], ["bad_event_id", "bad_time", "bad_user"]),
        5: (lines[5], ["bad_user"]),
    }


def test_score_key_rejects(spark, scratch):
    ts = dt.datetime(2024, 3, 1, 0, 0, 0, 5)
    rows = [(1, ts, 5, "007"), (-1, ts, 5, "1"), (100000, ts, 10**10, None), (1, ts, 0, " 1"), (1, ts, 0, "123456")]
    schema = "dimension_id int, ts timestamp, user_id bigint, attr_val_id string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/score_details.parquet")
    got = sorted((r.dimension_id, r.reasons) for r in stores.score_key_rejects(spark, scratch).collect())
    assert got == [(-1, ["bad_dimension"]), (1, ["bad_value"]), (1, ["bad_value"]),
                   (100000, ["bad_dimension", "bad_user", "bad_value"])]


def test_definitions_are_rules_or_rejects(spark, scratch):
    docs = ['{"id":"5","name":"n","attrValList":[{"id":1,"name":"a"}]}', "{'id':1}", '{"id":1,"attrValList":"x"}',
            '{"id":[1],"name":{}}', '{"id":1} {}', '{"id":1', "[{}]", "", "7"]
    spark.createDataFrame(list(enumerate(docs)), "def_id int, doc string").write.parquet(f"{scratch}/attr_defs.parquet")
    rejected = {r.def_id: r.doc for r in stores.rejected_label_definitions(spark, scratch).collect()}
    assert rejected == {i: docs[i] for i in range(4, 9)}
    rules = {r.def_id: (r.attr_id, r.val_id) for r in stores.load_label_rules(spark, scratch).collect()}
    assert set(rules) == {0, 1, 2, 3} and rules[0] == (5, 1)
