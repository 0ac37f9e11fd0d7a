"""The command-line entry point."""

from __future__ import annotations

import pytest

from clickpath.__main__ import find_job, job_names, job_settings, main
from clickpath.plans.export import export_events_for_users
from clickpath.plans.stores import count_auth_records


def test_jobs_are_listed():
    names = job_names()
    assert {"export_events", "count_message_types", "count_auth_records", "make_labels"} <= set(names)


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job_into_parquet(spark, sf0001, scratch):
    out = f"{scratch}/out"
    main(["daily_active_users", sf0001, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_job_parameters_are_passed(spark, sf0001, scratch):
    out = f"{scratch}/out"
    bounds = ["20240305000000", "20240312000000"]
    main(["count_auth_records", sf0001, "--output", out, "--set", f"start={bounds[0]}", "--set", f"end={bounds[1]}"])
    want = count_auth_records(spark, sf0001, *bounds).first().n
    assert spark.read.parquet(out).first().n == want != count_auth_records(spark, sf0001).first().n
    assert job_settings(export_events_for_users, ["user_ids=7,42"]) == {"user_ids": ["7", "42"]}
    with pytest.raises(SystemExit):
        job_settings(count_auth_records, ["until=now"])
