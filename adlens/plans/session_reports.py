"""Session-store and request-log jobs.

They apply the login module's rules (fixed one-hour sessions, strict
expiry, logout ends a session, purge of expired sessions) to whole tables:
``auth_sessions`` (the store's export), ``page_requests``,
``logout_events``, ``login_events`` and ``app_users``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import new_run_dir
from adlens.functions.labels import trim_space
from adlens.functions.times import utc_date
from adlens.operators import intervals
from adlens.operators import sessions as S
from adlens.operators.materialize import reuse
from adlens.schema import SESSION_COLUMNS
from adlens.sources.snapshots import write_snapshot
from adlens.sources.tables import append_table, read_table

DEFAULT_AS_OF = dt.datetime(2024, 5, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --- issue, purge, revoke, merge ----------------------------------------------

def session_issue_job(
    spark: SparkSession,
    tables_dir: str,
    ttl: dt.timedelta = S.DEFAULT_TTL,
    store_dir: str | None = None,
) -> DataFrame:
    """Open one fixed-lifetime session per login event and append the
    sessions to the session store; returns the sessions this run appended.

    Each run appends under its own ``issue_run`` partition of the store,
    so the rows of one run are read back by partition pruning."""
    (logins,) = _tables(spark, tables_dir, "login_events")
    issued = S.issue_sessions(logins, ttl)
    store = store_dir or f"{new_run_dir(spark, 'session_issue')}/session_store"
    run = uuid.uuid4().hex
    append_table(issued.withColumn("issue_run", F.lit(run)), store, partition_by=["issue_run"])
    return (
        spark.read.schema(issued.withColumn("issue_run", F.lit(run)).schema).parquet(store)
        .where(F.col("issue_run") == run)
        .select("event_id", "session_id", "user_id", "created_at", "expires_at")
    )


SESSION_ISSUE_SQL = """
SELECT event_id, user_id, ts AS created_at, ts + INTERVAL 1 HOUR AS expires_at
FROM login_events
"""


def session_purge_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sessions left after purging those that expired before ``as_of``."""
    (sessions,) = _tables(spark, tables_dir, "auth_sessions")
    return S.purge_sessions(sessions, as_of)


SESSION_PURGE_SQL = """
SELECT * FROM auth_sessions
WHERE expires_at IS NULL OR expires_at >= TIMESTAMPTZ '2024-05-15 12:00:00+00'
"""


def session_revoke_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sessions left after removing those logged out by ``as_of``."""
    sessions, logouts = _tables(spark, tables_dir, "auth_sessions", "logout_events")
    return S.revoke_sessions(sessions, logouts, as_of)


SESSION_REVOKE_SQL = """
SELECT s.* FROM auth_sessions s
WHERE NOT EXISTS (
  SELECT 1 FROM logout_events l WHERE l.session_id = s.session_id
    AND l.ts >= s.created_at AND l.ts <= TIMESTAMPTZ '2024-05-15 12:00:00+00')
"""


def live_sessions_as_of_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sessions valid at ``as_of``. The time filters are pushed into the
    store scan, so only sessions alive at that instant are read."""
    sessions, logouts = _tables(spark, tables_dir, "auth_sessions", "logout_events")
    return S.live_sessions(sessions, logouts, as_of)


LIVE_SESSIONS_AS_OF_SQL = """
SELECT s.* FROM auth_sessions s
WHERE s.created_at <= TIMESTAMPTZ '2024-05-15 12:00:00+00'
  AND s.expires_at > TIMESTAMPTZ '2024-05-15 12:00:00+00'
  AND NOT EXISTS (
    SELECT 1 FROM logout_events l WHERE l.session_id = s.session_id
      AND l.ts >= s.created_at AND l.ts <= TIMESTAMPTZ '2024-05-15 12:00:00+00')
"""


def session_store_merge_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Bring the store to ``as_of`` (issued by then, not purged, not
    revoked) and replace the store snapshot with the result; the new
    snapshot becomes visible only once completely written."""
    sessions, logouts = _tables(spark, tables_dir, "auth_sessions", "logout_events")
    merged = S.merge_store(sessions, logouts, as_of).select(*SESSION_COLUMNS)
    store = store_dir or f"{new_run_dir(spark, 'session_store_merge')}/session_store"
    return spark.read.parquet(write_snapshot(merged, store))


SESSION_STORE_MERGE_SQL = """
SELECT s.* FROM auth_sessions s
WHERE s.created_at <= TIMESTAMPTZ '2024-05-15 12:00:00+00'
  AND (s.expires_at IS NULL OR s.expires_at >= TIMESTAMPTZ '2024-05-15 12:00:00+00')
  AND NOT EXISTS (
    SELECT 1 FROM logout_events l WHERE l.session_id = s.session_id
      AND l.ts >= s.created_at AND l.ts <= TIMESTAMPTZ '2024-05-15 12:00:00+00')
"""


def effective_session_end_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, when and how it ended: logout, expiry, or still open."""
    sessions, logouts = _tables(spark, tables_dir, "auth_sessions", "logout_events")
    return S.effective_end(sessions, logouts)


FIRST_LOGOUT_CTE = """
WITH fl AS (
  SELECT s.session_id, min(l.ts) AS first_logout_at
  FROM auth_sessions s JOIN logout_events l ON l.session_id = s.session_id
  WHERE l.ts >= s.created_at GROUP BY s.session_id
), b AS (
  SELECT s.*, fl.first_logout_at FROM auth_sessions s LEFT JOIN fl USING (session_id)
)
"""

EFFECTIVE_SESSION_END_SQL = FIRST_LOGOUT_CTE + """
SELECT session_id, user_id, created_at,
  CASE WHEN first_logout_at IS NOT NULL AND (expires_at IS NULL OR first_logout_at < expires_at)
       THEN first_logout_at ELSE expires_at END AS ended_at,
  CASE WHEN first_logout_at IS NOT NULL AND (expires_at IS NULL OR first_logout_at < expires_at)
       THEN 'logout' WHEN expires_at IS NOT NULL THEN 'expiry' ELSE 'open' END AS end_reason
FROM b
"""


def unmatched_logouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logout rows that close no live session, with the reason."""
    logouts, sessions = _tables(spark, tables_dir, "logout_events", "auth_sessions")
    joined = logouts.join(
        sessions.select("session_id", "created_at", "expires_at"), "session_id", "left"
    )
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("unknown_session"))
        .when(F.col("ts") < F.col("created_at"), F.lit("before_issue"))
        .when(F.col("expires_at").isNotNull() & (F.col("ts") >= F.col("expires_at")), F.lit("after_expiry"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("session_id", "ts", "reason")
    )


UNMATCHED_LOGOUTS_SQL = """
SELECT l.session_id, l.ts,
  CASE WHEN s.session_id IS NULL THEN 'unknown_session'
       WHEN l.ts < s.created_at THEN 'before_issue'
       WHEN s.expires_at IS NOT NULL AND l.ts >= s.expires_at THEN 'after_expiry' END AS reason
FROM logout_events l LEFT JOIN auth_sessions s ON s.session_id = l.session_id
WHERE s.session_id IS NULL OR l.ts < s.created_at
   OR (s.expires_at IS NOT NULL AND l.ts >= s.expires_at)
"""


# --- requests -----------------------------------------------------------------

def marked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page request with its session's columns, validity and reason."""
    requests, sessions, logouts = _tables(spark, tables_dir, "page_requests", "auth_sessions", "logout_events")
    return S.mark_requests(requests, sessions, logouts)


def request_validity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page request, repeats included, marked valid or invalid."""
    return marked_requests(spark, tables_dir).select("request_id", "session_id", "page", "ts", "is_valid")


MARKED_REQUESTS_CTE = FIRST_LOGOUT_CTE + """
, m AS (
  SELECT r.request_id, r.session_id, r.page, r.ts, b.user_id,
    coalesce(b.created_at <= r.ts AND b.expires_at IS NOT NULL AND r.ts < b.expires_at
             AND (b.first_logout_at IS NULL OR r.ts < b.first_logout_at), false) AS is_valid,
    CASE WHEN r.session_id IS NULL THEN 'no_session_id'
         WHEN b.session_id IS NULL THEN 'unknown_session'
         WHEN r.ts < b.created_at THEN 'not_yet_issued'
         WHEN b.expires_at IS NULL THEN 'no_expiry'
         WHEN r.ts >= b.expires_at THEN 'expired'
         WHEN b.first_logout_at <= r.ts THEN 'logged_out'
         ELSE 'valid' END AS reason
  FROM page_requests r LEFT JOIN b ON b.session_id = r.session_id
)
"""

REQUEST_VALIDITY_SQL = MARKED_REQUESTS_CTE + """
SELECT request_id, session_id, page, ts, is_valid FROM m
"""


def request_rejection_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests per UTC day, page and first rule broken."""
    return (
        marked_requests(spark, tables_dir)
        .groupBy(utc_date("ts").alias("day"), "page", "reason")
        .agg(F.count_distinct("request_id").alias("requests"))
    )


REQUEST_REJECTION_REASONS_SQL = MARKED_REQUESTS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, page, reason, count(DISTINCT request_id) AS requests
FROM m GROUP BY 1, 2, 3
"""


def session_request_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: distinct valid and invalid requests and the span of
    its valid activity; sessions without requests included."""
    requests, sessions, logouts = _tables(spark, tables_dir, "page_requests", "auth_sessions", "logout_events")
    bounds = reuse(S.session_bounds(sessions, logouts))
    hits = (
        S.join_sessions(requests.where(F.col("session_id").isNotNull()), bounds)
        .where(F.col("created_at").isNotNull())
        .withColumn("is_valid", S.valid_at(F.col("ts")))
        .groupBy("session_id")
        .agg(
            F.count_distinct(F.when(F.col("is_valid"), F.col("request_id"))).alias("valid_requests"),
            F.count_distinct(F.when(~F.col("is_valid"), F.col("request_id"))).alias("invalid_requests"),
            F.min(F.when(F.col("is_valid"), F.col("ts"))).alias("first_valid_at"),
            F.max(F.when(F.col("is_valid"), F.col("ts"))).alias("last_valid_at"),
        )
    )
    return sessions.select("session_id", "user_id").join(hits, "session_id", "left").select(
        "session_id",
        "user_id",
        F.coalesce("valid_requests", F.lit(0)).cast("bigint").alias("valid_requests"),
        F.coalesce("invalid_requests", F.lit(0)).cast("bigint").alias("invalid_requests"),
        "first_valid_at",
        "last_valid_at",
    )


SESSION_REQUEST_ACTIVITY_SQL = MARKED_REQUESTS_CTE + """
SELECT s.session_id, s.user_id,
  count(DISTINCT m.request_id) FILTER (WHERE m.is_valid) AS valid_requests,
  count(DISTINCT m.request_id) FILTER (WHERE NOT m.is_valid) AS invalid_requests,
  min(m.ts) FILTER (WHERE m.is_valid) AS first_valid_at,
  max(m.ts) FILTER (WHERE m.is_valid) AS last_valid_at
FROM auth_sessions s LEFT JOIN m ON m.session_id = s.session_id
GROUP BY s.session_id, s.user_id
"""


def daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct accounts with a valid request and distinct
    valid requests."""
    return (
        marked_requests(spark, tables_dir)
        .where(F.col("is_valid"))
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("request_id").alias("valid_requests"),
        )
    )


DAILY_ACTIVE_USERS_SQL = MARKED_REQUESTS_CTE + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT user_id) AS active_users,
  count(DISTINCT request_id) AS valid_requests
FROM m WHERE is_valid GROUP BY 1
"""


# --- accounts -----------------------------------------------------------------

def login_activity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: logins, distinct accounts, logins by unknown accounts."""
    logins, users = _tables(spark, tables_dir, "login_events", "app_users")
    known = users.select("user_id", F.lit(True).alias("_known")).dropDuplicates(["user_id"])
    return (
        logins.join(known, "user_id", "left")
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("logins"),
            F.count_distinct("user_id").alias("accounts"),
            F.count(F.when(F.col("_known").isNull(), F.lit(1))).alias("unknown_account_logins"),
        )
    )


LOGIN_ACTIVITY_DAILY_SQL = """
SELECT CAST(timezone('UTC', l.ts) AS DATE) AS day, count(*) AS logins, count(DISTINCT l.user_id) AS accounts,
  count(*) FILTER (WHERE u.user_id IS NULL) AS unknown_account_logins
FROM login_events l LEFT JOIN app_users u ON u.user_id = l.user_id
GROUP BY 1
"""


def orphan_account_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins and sessions whose account is missing from app_users."""
    logins, sessions, users = _tables(spark, tables_dir, "login_events", "auth_sessions", "app_users")
    ids = users.select("user_id")
    from_logins = logins.join(ids, "user_id", "left_anti").select(
        F.lit("login_events").alias("source"),
        F.col("event_id").cast("string").alias("record_id"),
        "user_id",
    )
    from_sessions = sessions.join(ids, "user_id", "left_anti").select(
        F.lit("auth_sessions").alias("source"), F.col("session_id").alias("record_id"), "user_id"
    )
    return from_logins.unionByName(from_sessions)


ORPHAN_ACCOUNT_REFERENCES_SQL = """
SELECT 'login_events' AS source, CAST(event_id AS VARCHAR) AS record_id, user_id
FROM login_events l WHERE NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = l.user_id)
UNION ALL
SELECT 'auth_sessions', session_id, user_id
FROM auth_sessions s WHERE NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = s.user_id)
"""


def login_name_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login names shared by several accounts once surrounding white space
    and letter case (Unicode rules) are ignored; inner spaces still count."""
    (users,) = _tables(spark, tables_dir, "app_users")
    keyed = users.select(F.lower(trim_space("login")).alias("login_key"), "user_id")
    return (
        keyed.groupBy("login_key")
        .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("accounts") >= 2)
    )


LOGIN_NAME_COLLISIONS_SQL = """
SELECT lower(regexp_replace(login, '^\\s+|\\s+$', '', 'g')) AS login_key, count(*) AS accounts,
  list_sort(list(user_id)) AS user_ids
FROM app_users GROUP BY 1 HAVING count(*) >= 2
"""


def account_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: logins, sessions, distinct valid requests and the last
    valid request time; accounts without activity get zeros and NULL."""
    users, logins, sessions = _tables(spark, tables_dir, "app_users", "login_events", "auth_sessions")
    login_counts = logins.groupBy("user_id").agg(F.count(F.lit(1)).alias("logins"))
    session_counts = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    valid = (
        marked_requests(spark, tables_dir)
        .where(F.col("is_valid"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("request_id").alias("valid_requests"),
            F.max("ts").alias("last_valid_at"),
        )
    )
    return (
        users.select("user_id", "login")
        .join(login_counts, "user_id", "left")
        .join(session_counts, "user_id", "left")
        .join(valid, "user_id", "left")
        .select(
            "user_id",
            "login",
            F.coalesce("logins", F.lit(0)).cast("bigint").alias("logins"),
            F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
            F.coalesce("valid_requests", F.lit(0)).cast("bigint").alias("valid_requests"),
            "last_valid_at",
        )
    )


ACCOUNT_ACTIVITY_SUMMARY_SQL = MARKED_REQUESTS_CTE + """
, lc AS (SELECT user_id, count(*) AS n FROM login_events GROUP BY 1),
sc AS (SELECT user_id, count(*) AS n FROM auth_sessions GROUP BY 1),
vc AS (SELECT user_id, count(DISTINCT request_id) AS n, max(ts) AS last_valid_at
       FROM m WHERE is_valid GROUP BY 1)
SELECT u.user_id, u.login, coalesce(lc.n, 0) AS logins, coalesce(sc.n, 0) AS sessions,
  coalesce(vc.n, 0) AS valid_requests, vc.last_valid_at
FROM app_users u LEFT JOIN lc USING (user_id) LEFT JOIN sc USING (user_id)
LEFT JOIN vc USING (user_id)
"""


# --- overlap ------------------------------------------------------------------

def concurrent_sessions_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: sessions held and the most live at one instant."""
    (sessions,) = _tables(spark, tables_dir, "auth_sessions")
    return intervals.peak_concurrency(sessions, "user_id")


CONCURRENT_SESSIONS_PEAK_SQL = """
WITH ev AS (
  SELECT user_id, created_at AS t, 1 AS delta FROM auth_sessions WHERE expires_at IS NOT NULL
  UNION ALL
  SELECT user_id, expires_at, -1 FROM auth_sessions WHERE expires_at IS NOT NULL
), run AS (
  SELECT user_id, sum(delta) OVER (PARTITION BY user_id ORDER BY t, delta
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS live
  FROM ev
), pk AS (SELECT user_id, max(live) AS peak FROM run GROUP BY 1)
SELECT s.user_id, count(*) AS sessions, CAST(coalesce(max(pk.peak), 0) AS BIGINT) AS peak_concurrent
FROM auth_sessions s LEFT JOIN pk USING (user_id) GROUP BY s.user_id
"""


def hourly_live_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sessions at the start of every UTC hour of the store's span."""
    (sessions,) = _tables(spark, tables_dir, "auth_sessions")
    return intervals.hourly_live(spark, sessions)


HOURLY_LIVE_SESSIONS_SQL = """
WITH s AS (SELECT * FROM auth_sessions WHERE expires_at IS NOT NULL),
hours AS (
  SELECT g.h AS hour_start
  FROM (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', min(created_at)))) AS lo,
               timezone('UTC', date_trunc('hour', timezone('UTC', max(expires_at)))) AS hi
        FROM s) b,
       generate_series(b.lo, b.hi, INTERVAL 1 HOUR) AS g(h)
)
SELECT h.hour_start, count(s.session_id) AS live_sessions
FROM hours h LEFT JOIN s ON s.created_at <= h.hour_start AND h.hour_start < s.expires_at
GROUP BY h.hour_start
"""
