"""Runs of arrived offsets and live user activity, cut into batches, out of order and restarted."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from clickpath.plans import messages as pm
from clickpath.streaming import activity as sa
from clickpath.streaming import messages as sm
from clickpath.streaming import offsets as so
from tests import brute
from tests.test_streaming import NOW, T0, Topic, _stream


def plain_runs(arrived):
    counts = Counter(arrived)
    runs = []
    for topic, partition, offset in sorted(counts):
        extra = counts[topic, partition, offset] - 1
        if runs and runs[-1][:2] == [topic, partition] and runs[-1][3] == offset - 1:
            runs[-1][3:] = [offset, runs[-1][4] + extra]
        else:
            runs.append([topic, partition, offset, offset, extra])
    return [tuple(run) for run in runs]


def test_runs_survive_any_order_and_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(so, "BLOCK_OFFSETS", 16)
    rng = random.Random(2)
    offsets = [o for o in range(100) if o not in (0, 31, 32, 50)]
    arrived = [("t", rng.randrange(2), o) for o in offsets + rng.choices(offsets, k=40)]
    rng.shuffle(arrived)
    topic, cp, out = Topic(f"{scratch}/topic"), f"{scratch}/cp", f"{scratch}/out"
    for start in range(0, len(arrived), 30):
        topic.append(None, records=[(t, p, o, T0, None, f"{p}-{o}") for t, p, o in arrived[start : start + 30]])
        if start in (60, 120):
            sm.run_to_end(so.track_offsets(_stream(spark, topic), cp, out, NOW))
    sm.run_to_end(so.track_offsets(_stream(spark, topic), cp, out, NOW))
    assert sorted(map(tuple, so.arrived_offsets(spark, out).collect())) == plain_runs(arrived)
    passed = [(r.topic, r.partition, r.offset) for r in spark.read.parquet(f"{out}/records").collect()]
    assert sorted(passed) == sorted(set(arrived))


def test_a_repeated_batch_changes_nothing(spark, scratch):
    schema = "topic string, partition int, offset bigint"
    first, second = (spark.createDataFrame([("t", 0, o) for o in rows], schema) for rows in ([1, 2, 2, 5], [3, 5, 4, 4]))
    assert so.take_new(first, 0, scratch).count() == 3
    for _ in range(2):
        assert sorted(r.offset for r in so.take_new(second, 1, scratch).collect()) == [3, 4]
        assert [tuple(r) for r in so.arrived_offsets(spark, scratch).collect()] == [("t", 0, 1, 5, 3)]


def plain_activity(data_dir, events, records):
    owners = defaultdict(set)
    for i in brute.identity_lines(data_dir):
        if i["decrypt_ok"]:
            owners[i["outer_user_id"]].add(i["biz_user_id"])
    counts, last = Counter(), {}
    for key, outer in events:
        for biz in owners.get(outer, {None}):
            counts[biz] += 1
            last[biz] = max(last.get(biz, records[key]), records[key])
    return {biz: (n, last[biz]) for biz, n in counts.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_on_the_tables(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = brute.rows(data_dir, "messages")
    got = pm.track_arrived_offsets(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == plain_runs([(r["topic"], r["partition"], r["offset"]) for r in rows])
    carried = pm.explode_envelopes(spark, data_dir).where("business_type = 'CollectEvent'").collect()
    events = {((r.topic, r.partition, r.offset), r.pos): r.outer_user_id for r in carried}
    times = {(r["topic"], r["partition"], r["offset"]): r["timestamp"].replace(tzinfo=None) for r in rows}
    want = plain_activity(data_dir, [(key, outer) for (key, _), outer in events.items()], times)
    assert {r.biz_user_id: (r.n_events, r.last_time) for r in pm.live_user_activity(spark, data_dir).collect()} == want


def test_activity_writes_only_changed_users(spark, scratch):
    # Made-up envelopes of two tracker users, one of them with two business ids.
    ids = spark.createDataFrame([("a", "1", True), ("a", "2", True), ("b", None, False)], "outer_user_id string, biz_user_id string, decrypt_ok boolean")
    topic, cp, out = Topic(f"{scratch}/topic"), f"{scratch}/cp", f"{scratch}/out"

    def envelope(*users):
        return '{businessType:"CollectEvent",data:[' + ",".join(f'{{outerUserId:"{u}"}}' for u in users) + "]}"

    def run():
        sm.run_to_end(sa.keep_activity(_stream(spark, topic), ids, cp, out, NOW))
        return {r.biz_user_id: r.n_events for r in sa.user_activity(spark, out).collect()}

    sent = topic.append([envelope("a", "a", "b"), envelope("b")])
    assert run() == {"1": 2, "2": 2, None: 2}
    sa.merge_changes(spark, out)
    topic.append(None, records=sent)
    topic.append([envelope("b", "b")])
    assert run() == {"1": 2, "2": 2, None: 4}
    changes = Counter(r.batch for r in spark.read.parquet(f"{out}/changes").collect())
    assert changes == {0: 3, 2: 1}
    sa.merge_changes(spark, out)
    sa.merge_changes(spark, out)
    assert run() == {"1": 2, "2": 2, None: 4}
