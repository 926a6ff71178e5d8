"""Jobs over the accounts of the login module: retention, and removing what
is left of deleted accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.config import new_run_dir
from adlens.functions.times import utc_date
from adlens.operators.materialize import reuse
from adlens.sources.tables import read_table


def weekly_retention(logins: DataFrame) -> DataFrame:
    """Per week of first login, how many of its accounts logged in again in
    each later week, up to the last week with a login.

    Weeks start on Monday, in UTC. Logins without an account or a time are
    left out. The only shuffle of logins carries one set of weeks per
    account, so very active accounts weigh no more than others.
    """
    week = F.trunc(utc_date("ts"), "week")
    active = reuse(
        logins.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id")
        .agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
        .select("cohort_week", F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    last = active.agg(F.max("week")).scalar()
    cohorts = active.where("week = cohort_week").select(
        "cohort_week",
        F.col("active").alias("accounts"),
        F.explode(F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))).alias("week"),
    )
    return cohorts.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        "accounts",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("accounts")).alias("retention"),
    )


def account_weekly_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many accounts come back to the dashboard, week after week."""
    return weekly_retention(read_table(spark, tables_dir, "login_events"))


ACCOUNT_WEEKLY_RETENTION_SQL = """
WITH logins AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week
  FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
firsts AS (SELECT user_id, min(week) AS cohort_week FROM logins GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS accounts FROM firsts GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, accounts,
    CAST(unnest(range(0, (SELECT max(week) FROM logins) - cohort_week + 1, 7)) AS INTEGER) // 7 AS week_number
  FROM cohorts
)
SELECT g.cohort_week, g.week_number, g.accounts, count(l.user_id) AS active, count(l.user_id) / g.accounts AS retention
FROM grid g
LEFT JOIN (SELECT cohort_week, week, user_id FROM firsts JOIN logins USING (user_id)) l
  ON l.cohort_week = g.cohort_week AND l.week = g.cohort_week + 7 * g.week_number
GROUP BY g.cohort_week, g.week_number, g.accounts
"""


def without_deleted_accounts(
    users: DataFrame, logins: DataFrame, sessions: DataFrame, requests: DataFrame, logouts: DataFrame
) -> dict[str, DataFrame]:
    """The four tables without rows of accounts that ``users`` lacks.

    Logins and sessions belong to an account directly, requests and logouts
    through the session they name. Rows that name no account or no session,
    or a session that the store does not know, are kept.
    """
    known = users.select("user_id").distinct()
    removed = (
        sessions.where("user_id IS NOT NULL AND session_id IS NOT NULL")
        .join(known, "user_id", "left_anti")
        .select("session_id")
        .distinct()
    )

    def of_known(table: DataFrame) -> DataFrame:
        deleted = table.select("user_id").where("user_id IS NOT NULL").distinct().join(known, "user_id", "left_anti")
        return table.join(deleted, "user_id", "left_anti").select(table.columns)

    return {
        "login_events": of_known(logins),
        "auth_sessions": of_known(sessions),
        "page_requests": requests.join(removed, "session_id", "left_anti").select(requests.columns),
        "logout_events": logouts.join(removed, "session_id", "left_anti").select(logouts.columns),
    }


def deleted_account_purge_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the login tables without deleted accounts; returns how many
    rows of each table were kept and removed.

    The cleaned tables go to ``output_dir``, by default a new folder of this
    run; the input tables stay as they are.
    """
    output = output_dir or new_run_dir(spark, "deleted_account_purge")
    names = ["login_events", "auth_sessions", "page_requests", "logout_events"]
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    cleaned = without_deleted_accounts(read_table(spark, tables_dir, "app_users"), *tables.values())
    counts = []
    for name, rows in cleaned.items():
        path = f"{output}/{name}.parquet"
        rows.write.parquet(path)
        kept = spark.read.schema(rows.schema).parquet(path)
        counts.append(
            tables[name].select(F.lit(0).alias("kept"), F.lit(1).alias("had"))
            .unionByName(kept.select(F.lit(1).alias("kept"), F.lit(0).alias("had")))
            .agg(F.coalesce(F.sum("kept"), F.lit(0)).alias("kept"), F.coalesce(F.sum("had"), F.lit(0)).alias("had"))
            .select(F.lit(name).alias("table_name"), "kept", (F.col("had") - F.col("kept")).alias("removed"))
        )
    return reduce(DataFrame.unionByName, counts)


DELETED_ACCOUNT_PURGE_SQL = """
WITH gone AS (
  SELECT DISTINCT session_id FROM auth_sessions
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
),
marked AS (
  SELECT 'login_events' AS table_name,
    user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) AS out FROM login_events
  UNION ALL
  SELECT 'auth_sessions',
    user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL) FROM auth_sessions
  UNION ALL
  SELECT 'page_requests', session_id IS NOT NULL AND session_id IN (SELECT session_id FROM gone) FROM page_requests
  UNION ALL
  SELECT 'logout_events', session_id IS NOT NULL AND session_id IN (SELECT session_id FROM gone) FROM logout_events
)
SELECT table_name, count(*) FILTER (NOT out) AS kept, count(*) FILTER (out) AS removed FROM marked GROUP BY table_name
"""
