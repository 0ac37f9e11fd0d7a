"""Approximate jobs within their error bounds, and the shape of the physical plans."""

from __future__ import annotations

import io
import re
from collections import Counter, defaultdict
from contextlib import redirect_stdout

import pytest

from clickpath.operators import events as ev
from clickpath.operators import keyed as kd
from clickpath.plans import events as pe
from clickpath.plans import export as px
from clickpath.plans import identity as pi
from clickpath.plans import stores as ps
from tests import brute


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_within_five_percent(spark, data_dir):
    users, devices, names = defaultdict(set), defaultdict(set), defaultdict(set)
    for e in brute.events(data_dir):
        users[e["event_day"]].add(e["outer_user_id"])
        devices[e["event_day"]].add(e["device_id"])
        names[e["event_name"]].add(e["outer_user_id"])
    got = {r.event_day: r for r in pe.approx_daily_active_users(spark, data_dir).collect()}
    assert set(got) == set(users)
    for day, r in got.items():
        assert abs(r.n_users - len(users[day])) <= 0.05 * len(users[day])
        assert abs(r.n_devices - len(devices[day])) <= 0.05 * len(devices[day])
    by_name = {r.event_name: r.n_users for r in pe.approx_users_per_event_name(spark, data_dir).collect()}
    assert set(by_name) == set(names)
    for name, n in by_name.items():
        assert abs(n - len(names[name])) <= 0.05 * len(names[name])


def test_quantiles_within_one_percent_of_position(spark, data_dir):
    per_day = defaultdict(Counter)
    for e in brute.events(data_dir):
        per_day[e["event_day"]][e["outer_user_id"]] += 1
    for r in pe.approx_events_per_user_quantiles(spark, data_dir).collect():
        counts = sorted(per_day[r.event_day].values())
        n = len(counts)
        assert r.n_users == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i for i, c in enumerate(counts) if c == value]
            assert positions, (r.event_day, q, value)
            best = min(abs(i - q * n) for i in positions + [p + 1 for p in positions])
            assert best <= 0.01 * n + 1


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_key_ranges_reach_the_scan(spark, sf001):
    plan = _plan(ps.scan_key_range(spark, sf001))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(row_key,D20240310)" in plan and "LessThan(row_key,D20240311!)" in plan
    plan = _plan(ps.count_auth_records(spark, sf001))
    assert "GreaterThanOrEqual(row_key,D20240310000000D!)" in plan and "LessThan(row_key,D20240320000000D~)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(pe.daily_active_users(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize(
    "job",
    [pe.daily_event_counts, pe.top_users_by_events, pi.identity_coverage_by_day, pi.decrypt_failures,
     px.preview_enriched, ps.latest_auth_per_user, ps.label_value_counts],
)
def test_no_python_evaluation_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Operators inside whole-stage code generation are starred in the formatted plan.
    assert "AdaptiveSparkPlan" in plan or re.search(r"^[ +|-]*\* ", plan, re.M)


def test_top_k_is_not_a_global_sort(spark, sf001):
    plan = _plan(pe.top_users_by_events(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    plan = _plan(px.preview_enriched(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job", [ps.activity_by_user_range, ps.activity_by_device, ps.activity_by_user_time,
            ps.activity_by_user_days, ps.activity_by_date, ps.scan_score_details],
)
def test_lookups_store_nothing_and_filter_before_grouping(spark, sf001, job, monkeypatch):
    def no_folder(*_):
        raise AssertionError("a look-up must not store anything")

    monkeypatch.setattr(ps, "folder", no_folder)
    plan = _plan(job(spark, sf001))
    nodes = plan[: plan.index("\n\n\n")] if "\n\n\n" in plan else plan
    # The tree is printed from the result down to the scan: the last filter lies below the first grouping step.
    assert nodes.rindex("Filter") > nodes.rindex("Aggregate")


def test_lookups_read_a_given_store(spark, sf0001, scratch):
    kd.write_activity(ev.valid_events(spark.read.parquet(f"{sf0001}/event_lines.parquet")), scratch + "/store")
    stored = ps.activity_by_user_range(spark, "no such folder", 1, 10**9, store=f"{scratch}/store")
    assert stored.count() > 0
    assert sorted(stored.collect()) == sorted(ps.activity_by_user_range(spark, sf0001, 1, 10**9).collect())


@pytest.mark.parametrize(
    "job", [pe.daily_event_counts, pe.top_event_names_per_day, pe.session_summary, pe.join_event_attrs]
)
def test_line_texts_are_not_shuffled(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    exchanges = re.findall(r"\) Exchange\nInput[^\n]*", plan)
    assert exchanges and not any(re.search(r"\bline#", e) for e in exchanges)
