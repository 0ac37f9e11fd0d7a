"""Each job against its expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from clickpath.plans import events as pe
from clickpath.plans import identity as pi
from clickpath.plans import messages as pm
from clickpath.plans import stores as ps
from clickpath.plans import users as pu
from tests.conftest import assert_same

CASES = [
    (pe.ingest_event_lines, pe.INGEST_EVENT_LINES_SQL),
    (pe.ingest_event_attrs, pe.INGEST_EVENT_ATTRS_SQL),
    (pe.events_of_users, pe.EVENTS_OF_USERS_SQL),
    (pe.event_attrs_of_users, pe.EVENT_ATTRS_OF_USERS_SQL),
    (pe.join_event_attrs, pe.JOIN_EVENT_ATTRS_SQL),
    (pe.dedupe_event_lines, pe.DEDUPE_EVENT_LINES_SQL),
    (pe.event_reject_summary, pe.EVENT_REJECT_SUMMARY_SQL),
    (pe.late_event_report, pe.LATE_EVENT_REPORT_SQL),
    (pe.event_day_mismatch, pe.EVENT_DAY_MISMATCH_SQL),
    (pe.daily_event_counts, pe.DAILY_EVENT_COUNTS_SQL),
    (pe.daily_active_users, pe.DAILY_ACTIVE_USERS_SQL),
    (pe.top_users_by_events, pe.TOP_USERS_BY_EVENTS_SQL),
    (pe.first_seen_users, pe.FIRST_SEEN_USERS_SQL),
    (pe.device_user_links, pe.DEVICE_USER_LINKS_SQL),
    (pe.top_event_names_per_day, pe.TOP_EVENT_NAMES_PER_DAY_SQL),
    (pe.session_summary, pe.SESSION_SUMMARY_SQL),
    (pu.purchase_funnel, pu.PURCHASE_FUNNEL_SQL),
    (pu.user_retention, pu.USER_RETENTION_SQL),
    (pu.attribute_payments, pu.ATTRIBUTE_PAYMENTS_SQL),
    (pi.ingest_property_lines, pi.INGEST_PROPERTY_LINES_SQL),
    (ps.write_activity_keys, ps.WRITE_ACTIVITY_KEYS_SQL),
    (ps.activity_by_user_range, ps.ACTIVITY_BY_USER_RANGE_SQL),
    (ps.activity_by_device, ps.ACTIVITY_BY_DEVICE_SQL),
    (ps.activity_by_user_time, ps.ACTIVITY_BY_USER_TIME_SQL),
    (ps.activity_by_user_days, ps.ACTIVITY_BY_USER_DAYS_SQL),
    (ps.activity_by_date, ps.ACTIVITY_BY_DATE_SQL),
    (ps.write_score_keys, ps.WRITE_SCORE_KEYS_SQL),
    (ps.scan_score_details, ps.SCAN_SCORE_DETAILS_SQL),
    (ps.scan_key_range, ps.SCAN_KEY_RANGE_SQL),
    (ps.count_auth_records, ps.COUNT_AUTH_RECORDS_SQL),
    (ps.auth_daily_counts, ps.AUTH_DAILY_COUNTS_SQL),
    (ps.latest_auth_per_user, ps.LATEST_AUTH_PER_USER_SQL),
    (ps.validate_auth_records, ps.VALIDATE_AUTH_RECORDS_SQL),
    (ps.latest_score_per_user_dimension, ps.LATEST_SCORE_PER_USER_DIMENSION_SQL),
    (ps.score_value_counts, ps.SCORE_VALUE_COUNTS_SQL),
    (pm.messages_from_offsets, pm.MESSAGES_FROM_OFFSETS_SQL),
    (pm.archive_messages, pm.ARCHIVE_MESSAGES_SQL),
    (pm.dedupe_messages, pm.DEDUPE_MESSAGES_SQL),
    (pm.running_word_counts, pm.RUNNING_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)
