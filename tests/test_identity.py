"""Identity jobs against a plain-Python AES and brute-force loops."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from clickpath.functions.crypto import BadKeyError, check_key
from clickpath.plans import identity as pi
from tests import brute
from tests.aes_plain import decrypt_status


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_build_identities_matches_python_aes(spark, data_dir):
    got = Counter(tuple(r) for r in pi.build_identities(spark, data_dir).collect())
    want = Counter(
        (i["outer_user_id"], i["cipher"], i["biz_user_id"], i["decrypt_ok"]) for i in brute.identity_lines(data_dir)
    )
    assert got == want


def test_decrypt_failures_reasons(spark, data_dir):
    got = Counter(tuple(r) for r in pi.decrypt_failures(spark, data_dir).collect())
    want = Counter(
        (i["src_file"], i["line_no"], i["outer_user_id"], i["cipher"], i["reason"])
        for i in brute.identity_lines(data_dir)
        if i["reason"]
    )
    assert got == want
    assert {r[-1] for r in want} <= {"not_hex", "bad_padding", "bad_utf8"}


def test_rotate_id_key(spark, data_dir):
    got = {(r.src_file, r.line_no, r.old_cipher): (r.new_cipher, r.rotated) for r in pi.rotate_id_key(spark, data_dir).collect()}
    new_key = b"N3w-K3y-2024-rot"
    for i in brute.identity_lines(data_dir):
        new = brute.rotate(i["cipher"], new_key)
        assert got[(i["src_file"], i["line_no"], i["cipher"])] == (new, new is not None)


def test_pseudonymise_round_trip(spark, data_dir):
    out = pi.pseudonymise_ids(spark, data_dir).collect()
    users = {r["user_id"] for r in brute.rows(data_dir, "auth_records")}
    assert {r.user_id for r in out} == users
    for r in out:
        assert decrypt_status(r.cipher, brute.KEY) == (r.user_id, None)
        assert r.cipher == r.cipher.upper()


def test_identity_fanout(spark, data_dir):
    pairs = defaultdict(set)
    for i in brute.identity_lines(data_dir):
        if i["decrypt_ok"]:
            pairs[i["outer_user_id"]].add(i["biz_user_id"])
    want = {u: (len(b), sorted(b, key=lambda s: s.encode())) for u, b in pairs.items() if len(b) >= 2}
    got = {r.outer_user_id: (r.n_biz, list(r.biz_user_ids)) for r in pi.identity_fanout(spark, data_dir).collect()}
    assert got == want


def test_unmatched_event_users(spark, data_dir):
    ok = {i["outer_user_id"] for i in brute.identity_lines(data_dir) if i["decrypt_ok"]}
    lines = Counter(i["outer_user_id"] for i in brute.identity_lines(data_dir))
    counts = Counter(e["outer_user_id"] for e in brute.events(data_dir))
    want = {u: (n, lines.get(u, 0)) for u, n in counts.items() if u not in ok}
    got = {r.outer_user_id: (r.n_lines, r.n_identity_lines) for r in pi.unmatched_event_users(spark, data_dir).collect()}
    assert got == want


def test_identity_coverage_by_day(spark, data_dir):
    ok = {i["outer_user_id"] for i in brute.identity_lines(data_dir) if i["decrypt_ok"]}
    n, res = Counter(), Counter()
    for e in brute.events(data_dir):
        n[e["event_day"]] += 1
        res[e["event_day"]] += e["outer_user_id"] in ok
    got = {r.event_day: (r.n_events, r.n_resolved, r.share) for r in pi.identity_coverage_by_day(spark, data_dir).collect()}
    assert got == {d: (n[d], res[d], pytest.approx(res[d] / n[d])) for d in n}


def test_stitch_identities_matches_union_find(spark, data_dir):
    want = brute.components(data_dir)
    got = {r.outer_user_id: (r.group_id, r.group_size) for r in pi.stitch_identities(spark, data_dir).collect()}
    assert got == want


def test_merge_identity_files_in_batches(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/property_lines.parquet")
    files = sorted(r.src_file for r in lines.select("src_file").distinct().collect())
    store = f"{scratch}/store"
    # Merge the files one at a time, in reverse, and then everything again.
    for name in reversed(files):
        pi.merge_identities(spark, lines.where(lines.src_file == name), store)
    final = pi.merge_identities(spark, lines, store)
    got = Counter(tuple(r) for r in final.collect())
    want = Counter(
        {(i["outer_user_id"], i["cipher"], i["biz_user_id"], i["decrypt_ok"]) for i in brute.identity_lines(data_dir)}
    )
    assert got == want
    merged = spark.read.parquet(f"{store}/merged_files").select("src_file").distinct().collect()
    assert sorted(r.src_file for r in merged) == files


def test_key_length_is_checked_before_any_job(spark, sf001):
    with pytest.raises(BadKeyError):
        check_key("short")
    with pytest.raises(BadKeyError):
        pi.build_identities(spark, sf001, key="12345")


def test_key_stays_out_of_plans(spark, sf001):
    df = pi.decrypt_failures(spark, sf001)
    plan = df._jdf.queryExecution().toString()
    assert "tb7Qm2xWc9Lp4Rz8" not in plan
    assert "tb7Qm2xWc9Lp4Rz8".encode().hex() not in plan.lower()


def test_decrypt_failure_summary(spark, data_dir):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    order = {"not_hex": 2, "bad_padding": 3, "bad_utf8": 4}
    for i in brute.identity_lines(data_dir):
        row = want[i["src_file"]]
        row[0] += 1
        row[order[i["reason"]] if i["reason"] else 1] += 1
    got = {r.src_file: list(r)[1:] for r in pi.decrypt_failure_summary(spark, data_dir).collect()}
    assert got == dict(want)
