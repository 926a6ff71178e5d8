"""The login module's session rules, applied to whole tables and logs.

A login opens one session with a fixed lifetime (activity never extends
it); a request is valid when its session exists, has been issued, has not
expired and has not been logged out; the store purges expired sessions
and revokes logged-out ones. The login module applies these rules one
browser at a time; here they are joins and aggregates over logs.

Every join below is an equi-join on a key that is unique on one side
(session id, or a per-account pre-aggregate), so no key ever pairs many
rows with many rows. Rows with a NULL key can never match; they are
salted or split off so that they do not pile into a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.materialize import reuse

DEFAULT_TTL = dt.timedelta(hours=1)


def ttl_micros(ttl: dt.timedelta) -> int:
    return int(ttl / dt.timedelta(microseconds=1))


def plus(ts: Column, ttl: dt.timedelta) -> Column:
    """``ts + ttl`` exactly, to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(ttl_micros(ttl)))


def as_timestamp(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def session_id_of(event_id: Column) -> Column:
    """A uuid-shaped session id derived from the login event id alone.

    The same event always gets the same id (reruns and restarts agree) and
    different events get different ids. It is an analytic key computed
    with SHA-256, not a secret token.
    """
    h = F.sha2(F.concat(F.lit("login-session:"), event_id.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def issue_sessions(logins: DataFrame, ttl: dt.timedelta = DEFAULT_TTL) -> DataFrame:
    """One session per login row: created at the login, expiring ``ttl``
    later. Nothing is merged, so one account's sessions may overlap."""
    return logins.select(
        "event_id",
        session_id_of(F.col("event_id")).alias("session_id"),
        "user_id",
        F.col("ts").alias("created_at"),
        plus(F.col("ts"), ttl).alias("expires_at"),
    )


def purge_sessions(sessions: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Drop sessions that expired before ``as_of``. A session expiring
    exactly then is kept (invalid but not yet purged); an unknown expiry
    is kept, as SQL ``DELETE`` skips an unknown predicate."""
    at = as_timestamp(as_of)
    return sessions.where(F.col("expires_at").isNull() | (F.col("expires_at") >= at))


def first_logouts(sessions: DataFrame, logouts: DataFrame) -> DataFrame:
    """Per session id, the earliest logout at or after its creation.

    Logouts before creation are ignored. Each logout row meets exactly one
    session row (ids are unique in the store), so the join is many-to-one.
    Its key is not the column grouped by afterwards, so a session with very
    many logouts can be split over several tasks.
    """
    return (
        join_sessions(logouts.where(F.col("session_id").isNotNull()), sessions.select("session_id", "created_at"))
        .where(F.col("ts") >= F.col("created_at"))
        .groupBy("session_id")
        .agg(F.min("ts").alias("first_logout_at"))
    )


def session_bounds(sessions: DataFrame, logouts: DataFrame) -> DataFrame:
    """Sessions with ``first_logout_at``: a request at ``ts`` is valid
    exactly when created_at <= ts < expires_at and no logout precedes it
    (ts < first_logout_at)."""
    return sessions.join(first_logouts(sessions, logouts), "session_id", "left")


def valid_at(ts: Column) -> Column:
    """Validity of an instant against the columns of ``session_bounds``;
    never NULL."""
    return F.coalesce(
        (F.col("created_at") <= ts)
        & F.col("expires_at").isNotNull()
        & (ts < F.col("expires_at"))
        & (F.col("first_logout_at").isNull() | (ts < F.col("first_logout_at"))),
        F.lit(False),
    )


def rejection_reason(ts: Column) -> Column:
    """The first rule a request breaks, or 'valid'."""
    return (
        F.when(F.col("session_id").isNull(), F.lit("no_session_id"))
        .when(F.col("created_at").isNull(), F.lit("unknown_session"))
        .when(ts < F.col("created_at"), F.lit("not_yet_issued"))
        .when(F.col("expires_at").isNull(), F.lit("no_expiry"))
        .when(ts >= F.col("expires_at"), F.lit("expired"))
        .when(F.col("first_logout_at") <= ts, F.lit("logged_out"))
        .otherwise(F.lit("valid"))
    )


def join_sessions(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """Left-join requests to their session's bounds on ``session_id``.

    A NULL id can match nothing, but hashing it would send every such
    request to one task. It is replaced in the join key by a salt derived
    from the row (a hash behind a NUL character, which no session id
    carries), so those requests spread over all tasks, still in one scan
    and one shuffle, and come back with NULL session columns."""
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*requests.columns).cast("string"))
    keyed = requests.withColumn("_join_key", F.coalesce(F.col("session_id"), salt))
    right = bounds.where(F.col("session_id").isNotNull()).withColumnRenamed("session_id", "_join_key")
    return keyed.join(right, "_join_key", "left").drop("_join_key")


def mark_requests(requests: DataFrame, sessions: DataFrame, logouts: DataFrame) -> DataFrame:
    """Every request row with its session's columns, ``is_valid`` and
    ``reason`` (repeated rows kept). The bounds are materialised first: a
    busy session can be split only where the other side is no join itself."""
    joined = join_sessions(requests, reuse(session_bounds(sessions, logouts)))
    return joined.withColumn("is_valid", valid_at(F.col("ts"))).withColumn(
        "reason", rejection_reason(F.col("ts"))
    )


def revoked_by(sessions: DataFrame, logouts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Session ids with a logout in [created_at, as_of].

    The logouts are first reduced to the latest one at or before ``as_of``
    per session, which exists in that window exactly when it is at or
    after creation."""
    at = as_timestamp(as_of)
    latest = (
        logouts.where(F.col("session_id").isNotNull() & (F.col("ts") <= at))
        .groupBy("session_id")
        .agg(F.max("ts").alias("last_logout_at"))
    )
    return (
        sessions.select("session_id", "created_at")
        .join(latest, "session_id")
        .where(F.col("last_logout_at") >= F.col("created_at"))
        .select("session_id")
    )


def revoke_sessions(sessions: DataFrame, logouts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Drop sessions logged out by ``as_of``; expired ones stay."""
    return sessions.join(revoked_by(sessions, logouts, as_of), "session_id", "left_anti")


def live_sessions(sessions: DataFrame, logouts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Sessions valid at ``as_of``: issued, not expired, not logged out."""
    at = as_timestamp(as_of)
    alive = sessions.where(
        (F.col("created_at") <= at) & F.col("expires_at").isNotNull() & (at < F.col("expires_at"))
    )
    return revoke_sessions(alive, logouts, as_of)


def merge_store(sessions: DataFrame, logouts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The store brought to ``as_of``: issued by then, not purged, not
    revoked."""
    at = as_timestamp(as_of)
    issued = purge_sessions(sessions.where(F.col("created_at") <= at), as_of)
    return revoke_sessions(issued, logouts, as_of)


def effective_end(sessions: DataFrame, logouts: DataFrame) -> DataFrame:
    """When and how each session ended: its first logout before expiry,
    else its expiry, else still open."""
    b = session_bounds(sessions, logouts)
    by_logout = F.col("first_logout_at").isNotNull() & (
        F.col("expires_at").isNull() | (F.col("first_logout_at") < F.col("expires_at"))
    )
    return b.select(
        "session_id",
        "user_id",
        "created_at",
        F.when(by_logout, F.col("first_logout_at")).otherwise(F.col("expires_at")).alias("ended_at"),
        F.when(by_logout, F.lit("logout"))
        .when(F.col("expires_at").isNotNull(), F.lit("expiry"))
        .otherwise(F.lit("open"))
        .alias("end_reason"),
    )


# --- sessions keyed by account ------------------------------------------------

def revoke_by_account(sessions: DataFrame, logouts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Drop sessions whose account logged out in [created_at, as_of].

    Logouts are reduced to each account's latest one at or before
    ``as_of`` before the join, so a busy account meets its sessions once,
    not once per logout."""
    at = as_timestamp(as_of)
    latest = (
        logouts.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") <= at))
        .groupBy("user_id")
        .agg(F.max("ts").alias("last_logout_at"))
    )
    keyed = sessions.where(F.col("user_id").isNotNull()).join(latest, "user_id", "left")
    kept = keyed.where(
        F.col("last_logout_at").isNull()
        | F.col("created_at").isNull()
        | (F.col("last_logout_at") < F.col("created_at"))
    ).drop("last_logout_at")
    return kept.select(*sessions.columns).unionByName(sessions.where(F.col("user_id").isNull()))


def mark_requests_by_account(
    requests: DataFrame,
    logins: DataFrame,
    logouts: DataFrame,
    ttl: dt.timedelta = DEFAULT_TTL,
    slices: int = 1,
) -> DataFrame:
    """Validity of requests when sessions are known only by account.

    A request at ``ts`` is valid when some login of its account lies in
    (ts - ttl, ts] with no logout of the account between that login and
    ``ts`` (both ends included). Only the latest login at or before
    ``ts`` matters, and it must lie within one lifetime, so time is cut
    into buckets of ``ttl / slices``: each login and logout is copied into
    its own bucket and the ``slices`` buckets after it, and a running
    maximum per (account, bucket) answers every request. A busy account is
    thus spread over many small window partitions (more slices, smaller
    partitions, more copies of the logins and logouts), and no login is
    paired with many requests.
    """
    if slices < 1 or ttl_micros(ttl) % slices:
        raise ValueError("slices must be a positive divisor of the lifetime in microseconds")
    width = ttl_micros(ttl)
    step = width // slices
    micros = F.unix_micros(F.col("ts"))
    bucket = ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("bigint")
    payload = [c for c in requests.columns]
    usable = F.col("user_id").isNotNull() & F.col("ts").isNotNull()

    reqs = requests.where(usable).select(
        *payload,
        micros.alias("_micros"),
        bucket.alias("_bucket"),
        F.lit(None).cast("bigint").alias("_login"),
        F.lit(None).cast("bigint").alias("_logout"),
        F.lit(True).alias("_is_request"),
    )

    def copies(df: DataFrame, which: str) -> DataFrame:
        return df.where(usable).select(
            *[
                (F.col(c) if c == "user_id" else F.lit(None).cast(requests.schema[c].dataType)).alias(c)
                for c in payload
            ],
            micros.alias("_micros"),
            F.explode(F.sequence(bucket, bucket + F.lit(slices).cast("bigint"))).alias("_bucket"),
            (micros if which == "login" else F.lit(None).cast("bigint")).alias("_login"),
            (micros if which == "logout" else F.lit(None).cast("bigint")).alias("_logout"),
            F.lit(False).alias("_is_request"),
        )

    events = reqs.unionByName(copies(logins, "login")).unionByName(copies(logouts, "logout"))
    w = (
        Window.partitionBy("user_id", "_bucket")
        .orderBy("_micros")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = events.withColumns(
        {"_last_login": F.max("_login").over(w), "_last_logout": F.max("_logout").over(w)}
    ).where(F.col("_is_request"))
    valid = F.coalesce(
        F.col("_last_login").isNotNull()
        & (F.col("_micros") < F.col("_last_login") + F.lit(width))
        & (F.col("_last_logout").isNull() | (F.col("_last_logout") < F.col("_last_login"))),
        F.lit(False),
    )
    decided = scanned.select(*payload, valid.alias("is_valid"))
    undecidable = requests.where(~usable).select(*payload, F.lit(False).alias("is_valid"))
    return decided.unionByName(undecidable)


__all__ = [
    "DEFAULT_TTL",
    "as_timestamp",
    "effective_end",
    "first_logouts",
    "issue_sessions",
    "live_sessions",
    "mark_requests",
    "mark_requests_by_account",
    "merge_store",
    "purge_sessions",
    "rejection_reason",
    "revoke_by_account",
    "revoke_sessions",
    "session_bounds",
    "session_id_of",
    "valid_at",
]
