"""Session and account jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.plans import session_reports as SR
from tests.oracle import assert_same, duck

CASES = [
    (SR.session_purge_job, SR.SESSION_PURGE_SQL),
    (SR.session_revoke_job, SR.SESSION_REVOKE_SQL),
    (SR.live_sessions_as_of_job, SR.LIVE_SESSIONS_AS_OF_SQL),
    (SR.session_store_merge_job, SR.SESSION_STORE_MERGE_SQL),
    (SR.effective_session_end_job, SR.EFFECTIVE_SESSION_END_SQL),
    (SR.unmatched_logouts_job, SR.UNMATCHED_LOGOUTS_SQL),
    (SR.request_validity_job, SR.REQUEST_VALIDITY_SQL),
    (SR.request_rejection_reasons_job, SR.REQUEST_REJECTION_REASONS_SQL),
    (SR.session_request_activity_job, SR.SESSION_REQUEST_ACTIVITY_SQL),
    (SR.daily_active_users_job, SR.DAILY_ACTIVE_USERS_SQL),
    (SR.login_activity_daily_job, SR.LOGIN_ACTIVITY_DAILY_SQL),
    (SR.orphan_account_references_job, SR.ORPHAN_ACCOUNT_REFERENCES_SQL),
    (SR.login_name_collisions_job, SR.LOGIN_NAME_COLLISIONS_SQL),
    (SR.account_activity_summary_job, SR.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    (SR.concurrent_sessions_peak_job, SR.CONCURRENT_SESSIONS_PEAK_SQL),
    (SR.hourly_live_sessions_job, SR.HOURLY_LIVE_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_session_issue_laws(spark, small_dir):
    issued = SR.session_issue_job(spark, small_dir)
    con = duck(small_dir)
    assert_same(issued.drop("session_id"), con, SR.SESSION_ISSUE_SQL)
    again = SR.session_issue_job(spark, small_dir)
    pairs = issued.select("event_id", "session_id").join(
        again.select("event_id", F.col("session_id").alias("again")), "event_id"
    )
    assert pairs.where(F.col("session_id") != F.col("again")).count() == 0
    assert issued.select("session_id").distinct().count() == issued.count()
