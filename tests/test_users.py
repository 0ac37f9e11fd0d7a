"""User jobs against plain loops over the exported tables and made-up events."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import defaultdict

import pytest

from clickpath.operators import behaviour as bh
from clickpath.operators import erasure as er
from clickpath.plans import export as px
from clickpath.plans import messages as pm
from clickpath.plans import stores as ps
from clickpath.plans import users as pu
from tests import brute


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def plain_time(text):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text, re.ASCII):
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None


def identity_pairs(data_dir):
    return {(i["outer_user_id"], i["biz_user_id"]) for i in brute.identity_lines(data_dir) if i["decrypt_ok"]}


def distinct_events(data_dir):
    lines = {r["line"] for r in brute.rows(data_dir, "event_lines")}
    return [f for f in (line.split("\t") for line in lines) if len(f) >= 9]


def latest_auth(data_dir):
    latest = {}
    for r in sorted(brute.rows(data_dir, "auth_records"), key=lambda r: (r["row_key"][1:15], r["row_key"])):
        latest[r["user_id"]] = r
    return latest


def test_funnel_takes_steps_in_order(spark):
    rng = random.Random(8)
    steps, names = ("a", "b", "c"), ["a", "b", "c", "x"]
    start = dt.datetime(2024, 2, 28, 23, 59, 50)
    events = [
        (str(rng.randrange(80)), rng.choice(names), str(start + dt.timedelta(seconds=rng.randrange(20), days=rng.randrange(3))))
        for _ in range(400)
    ] + [("81", "a", "2024-02-30 00:00:00"), ("82", "b", "2024-02-01 00:00:00")]
    want = defaultdict(lambda: [0, 0, 0])
    for user in {u for u, *_ in events}:
        mine = [(plain_time(t), n) for u, n, t in events if u == user and plain_time(t)]
        at, reached, day = dt.datetime.min, 0, None
        for name in steps:
            later = [t for t, n in mine if n == name and t >= at]
            if not later:
                break
            at, reached = min(later), reached + 1
            day = day or at.date()
        for k in range(reached):
            want[day][k] += 1
    df = bh.funnel(spark.createDataFrame(events, "outer_user_id string, event_name string, event_time string"), steps)
    got = {(r.start_day, r.step): (r.event_name, r.n_users) for r in df.collect()}
    assert got == {(day, k + 1): (steps[k], n) for day, counts in want.items() for k, n in enumerate(counts)}
    with pytest.raises(ValueError):
        bh.funnel(df, ("a", "a"))


def test_funnel_and_retention_stay_in_the_jvm(spark, sf0001):
    for job in (pu.purchase_funnel, pu.user_retention):
        plan = job(spark, sf0001)._jdf.queryExecution().toString()
        assert "Python" not in plan and "Arrow" not in plan


def test_profiles(spark, data_dir):
    trackers = defaultdict(set)
    for outer, biz in identity_pairs(data_dir):
        trackers[biz].add(outer)
    per_outer = defaultdict(list)
    for f in distinct_events(data_dir):
        per_outer[f[2]].append(plain_time(f[7]))
    auth = latest_auth(data_dir)
    scored = defaultdict(list)
    for r in ps.latest_score_per_user_dimension(spark, data_dir).collect():
        scored[str(r.user_id)] += [(r.dimension_id, value) for value in r.attr_val_ids]
    users = set(trackers) | set(auth) | {str(r["user_id"]) for r in brute.rows(data_dir, "score_details")}
    want = {}
    for user in users:
        times = [t for outer in trackers[user] for t in per_outer.get(outer, [])]
        real = [t for t in times if t]
        person = auth.get(user, {})
        want[user] = (
            sorted(trackers[user], key=str.encode), len(times), min(real, default=None), max(real, default=None),
            person.get("gender"), person.get("province"), person.get("city"), sorted(scored[user]),
        )
    rows = pu.build_user_profiles(spark, data_dir).collect()
    assert {r.biz_user_id: (*r[1:-1], [tuple(s) for s in r.scores]) for r in rows} == want
    assert len(rows) == len(want)


def test_label_activity(spark, data_dir):
    auth = latest_auth(data_dir)
    labels = {r.row_key: r.attr_val_id for r in ps.make_labels(spark, data_dir, "19000101000000", "29991231000000").collect()}
    carried = defaultdict(set)
    for outer, biz in identity_pairs(data_dir):
        if biz in auth and labels.get(auth[biz]["row_key"]) is not None:
            carried[outer].add(labels[auth[biz]["row_key"]])
    events, users = defaultdict(int), defaultdict(set)
    for f in distinct_events(data_dir):
        for label in carried.get(f[2], {None}):
            events[f[8], label] += 1
            users[f[8], label].add(f[2])
    rows = pu.label_activity_by_day(spark, data_dir).collect()
    assert {(r.event_day, r.attr_val_id): (r.n_events, r.n_users) for r in rows} == {
        k: (n, len(users[k])) for k, n in events.items()
    }
    assert len(rows) == len(events)


def test_unpublished_events(spark, data_dir):
    sent = {r.event_id for r in pm.explode_envelopes(spark, data_dir).collect() if r.business_type == "CollectEvent"}
    want = {tuple(f[i] for i in (1, 2, 4, 5, 7, 8)) for f in distinct_events(data_dir) if f[5] not in sent}
    rows = px.find_unpublished_events(spark, data_dir).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_erased_users_leave_no_trace(spark, data_dir, scratch):
    gone = {outer for outer, biz in identity_pairs(data_dir) if biz in pu.ERASED_USERS}
    report = {r.table_name: (r.n_rows, r.n_concerned) for r in pu.erase(spark, data_dir, scratch + "/out", list(pu.ERASED_USERS)).collect()}
    found = defaultdict(set)
    for r in pm.explode_envelopes(spark, data_dir).collect():
        if r.outer_user_id in gone:
            found[r.topic, r.partition, r.offset].add(r.pos)
    concerned = {
        "event_lines": lambda r: (r["line"].split("\t") + [""] * 3)[2] in gone and r["line"].count("\t") >= 2,
        "event_attr_lines": lambda r: (r["line"].split("\t") + [""] * 3)[2] in gone and r["line"].count("\t") >= 2,
        "property_lines": lambda r: (r["line"].split("\t") + [""] * 3)[1] in gone and r["line"].count("\t") >= 1,
        "messages": lambda r: r["key"] in gone or (r["topic"], r["partition"], r["offset"]) in found,
        "auth_records": lambda r: r["user_id"] in pu.ERASED_USERS,
        "score_details": lambda r: str(r["user_id"]) in pu.ERASED_USERS,
    }
    for name, test in concerned.items():
        rows = brute.rows(data_dir, name)
        assert report[name] == (len(rows), sum(map(test, rows))), name
        left = spark.read.parquet(f"{scratch}/out/{name}.parquet")
        if name != "messages":
            assert left.count() == len(rows) - report[name][1]
            continue
        before = sorted((r for r in rows if not test(r)), key=repr)
        after = [r.asDict() for r in left.collect()]
        assert len(after) == len(rows)
        texts = {r["value"] for r in after}
        assert all(r["value"] in texts for r in before)
        assert not any(r["key"] in gone for r in after)


# Made-up envelopes.
@pytest.mark.parametrize(
    ("value", "places", "want"),
    [
        ('{"data": [1, {"a":"],["} , 3 ],"x":[5]}', [1], '{"data": [1, 3 ],"x":[5]}'),
        ('{"data":[1,2,3]}', [0], '{"data":[2,3]}'),
        ('{"data":[1, 2, 3 ]}', [1, 2], '{"data":[1 ]}'),
        ('{"data":[1,2,3]}', [0, 2], '{"data":[2]}'),
        ('{"data":[ {"b":[1,{}]} ]}', [0], '{"data":[  ]}'),
        ("{x:{data:[0]},data:['a\\'b',\"}\",[[]]],y:'data:[1]'}", [1], "{x:{data:[0]},data:['a\\'b',[[]]],y:'data:[1]'}"),
        ('{"data":[7,8],"data":[1,2]}', [1], '{"data":[7,8],"data":[1]}'),
    ],
)
def test_only_the_elements_are_cut(value, places, want):
    assert er.without_elements(value, places) == want


def test_cut_elements_match_the_parser():
    rng = random.Random(1)
    pieces = [1, None, "a,b]", {"k": ["}", {"x": "\\\""}]}, [], {}, [[1], "["], -1.5e-3, True, "中\n"]
    for _ in range(300):
        data = rng.choices(pieces, k=rng.randrange(1, 7))
        gone = rng.sample(range(len(data)), rng.randrange(1, len(data) + 1))
        text = json.dumps({"b": {"data": [1]}, "data": data, "z": data}, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2]))
        left = json.loads(er.without_elements(text, gone))
        assert left == {"b": {"data": [1]}, "data": [x for i, x in enumerate(data) if i not in gone], "z": data}


def test_payments_are_credited_to_the_last_promotion(spark):
    # Made-up events: promotions at one time, on an earlier day, after the payment, and of another user.
    rows = [
        ("u", "1", "share", "2024-03-01 10:00:00"),
        ("u", "2", "push_open", "2024-03-01 10:00:00"),
        ("u", "3", "pay_success", "2024-03-01 10:00:00"),
        ("u", "4", "pay_success", "2024-03-05 00:00:00"),
        ("u", "5", "coupon_get", "2024-03-05 00:00:01"),
        ("u", "6", "pay_success", "2024-03-01 09:59:59"),
        ("v", "7", "pay_success", "2024-03-09 12:00:00"),
        ("u", "8", "pay_success", "2024-02-30 12:00:00"),
        (None, "9", "pay_success", None),
    ]
    events = spark.createDataFrame(rows, "outer_user_id string, event_id string, event_name string, event_time string")
    got = {r.event_id: (r.promo_name, str(r.promo_time)) for r in bh.credited_payments(events).collect()}
    first = ("push_open", "2024-03-01 10:00:00")
    assert got == {"3": first, "4": first, "6": (None, "None"), "7": (None, "None")}
