"""Deciding for each page request whether its session is live, while logins,
logouts and requests all still arrive.

The three streams become one, told apart by ``kind``, and Spark keeps what is
known of each session. A request waits there until the watermark has passed it.
No earlier session or logout can arrive after that, so the decision is final
and equals the one that a batch job over the whole tables makes.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adlens.config import new_run_dir
from adlens.schema import LOGOUT_EVENT_SCHEMA, PAGE_REQUEST_SCHEMA, SESSION_SCHEMA
from adlens.sources.tables import table_path
from adlens.streaming.streams import read_stream

DEFAULT_DELAY = dt.timedelta(minutes=10)
#: Sessions are kept in so many groups by a hash of their id, since a state of its
#: own for each costs far more time than its few rows. More suit a busier service.
SESSION_GROUPS = 256
#: Parts that the requests of one session are dealt to, so that a busy one is more
#: than one task; its login and logouts go to each.
SESSION_PARTS = 4
#: A clock row of this time says that no more rows will come.
END_OF_TIME = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)

_CLOCK_SCHEMA = "at timestamp"
_DECISION_SCHEMA = "request_id long, session_id string, user_id long, page string, ts_us long, is_valid boolean"


def tick(spark: SparkSession, clock_dir: str, at: dt.datetime = END_OF_TIME) -> None:
    """Tell the stream that rows older than ``at``, less the allowed delay, have all arrived.

    Rows move the watermark by themselves; a tick is for quiet hours, when
    the last requests would otherwise wait for the next row."""
    spark.createDataFrame([(at,)], _CLOCK_SCHEMA).coalesce(1).write.mode("append").parquet(clock_dir)


def _one_stream(sessions: DataFrame, logouts: DataFrame, requests: DataFrame, clock: DataFrame, groups: int, parts: int) -> DataFrame:
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    own_part = F.pmod(F.xxhash64("request_id"), F.lit(parts)).cast("int").alias("part")
    rows = (
        sessions.select(
            F.lit("session").alias("kind"), "session_id", F.col("created_at").alias("at"),
            F.unix_micros("expires_at").alias("ends_us"), F.col("user_id").alias("id"), every_part,
        ),
        logouts.select(F.lit("logout").alias("kind"), "session_id", F.col("ts").alias("at"), every_part),
        requests.select(
            F.lit("request").alias("kind"), "session_id", F.col("ts").alias("at"),
            F.col("request_id").alias("id"), "page", own_part,
        ),
        clock.select(F.lit("tick").alias("kind"), "at", F.lit(0).alias("part")),
    )
    whole = rows[0]
    for other in rows[1:]:
        whole = whole.unionByName(other, allowMissingColumns=True)
    # Requests without a session id need no login and may go anywhere.
    group = F.pmod(F.xxhash64(F.coalesce("session_id", F.col("id").cast("string"))), F.lit(groups))
    return whole.withColumns({"at_us": F.unix_micros("at"), "group": group})


class Session:
    """What is known of one session: its logins as [start, end, account],
    logouts that a login may still precede, and undecided requests by id."""

    def __init__(self, logins: list | None = None, logouts: list | None = None, waiting: dict | None = None):
        self.logins, self.logouts, self.waiting = logins or [], logouts or [], waiting or {}

    def decide(self, passed: int) -> list[tuple]:
        """Decide the requests that the watermark has passed; forget what no later one needs."""
        for login in self.logins:
            login[1] = min([login[1], *(at for at in self.logouts if at >= login[0])])
        done = []
        for id_, (at, page) in list(self.waiting.items()):
            if at <= passed:
                del self.waiting[id_]
                accounts = [account for start, end, account in self.logins if start <= at < end]
                done.append((int(id_), min(accounts, default=None), page, at, bool(accounts)))
        self.logins = [login for login in self.logins if login[1] > passed]
        self.logouts = [at for at in self.logouts if at > passed]
        return done

    def next_look(self) -> int | None:
        """When the watermark next allows a decision, or the last thing kept is over."""
        if self.waiting:
            return min(at for at, _ in self.waiting.values())
        return max([*(end for _, end, _ in self.logins), *self.logouts], default=None)


def _take_in(sessions: dict[str | None, Session], rows: pd.DataFrame) -> None:
    columns = ("kind", "session_id", "at_us", "ends_us", "id", "page")
    for kind, name, at, ends, id_, page in zip(*(rows[c].astype(object) for c in columns)):
        session = sessions.setdefault(name, Session())
        if kind == "session" and not pd.isna(ends):
            session.logins.append([int(at), int(ends), int(id_)])
        elif kind == "logout":
            session.logouts.append(int(at))
        elif kind == "request":
            session.waiting[str(int(id_))] = [int(at), page]


def _check_group(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    passed = state.getCurrentWatermarkMs() * 1000
    sessions = {name: Session(*known) for name, *known in json.loads(state.get[0])} if state.exists else {}
    if not state.hasTimedOut:
        for rows in batches:
            # Rows that the watermark has passed are too late.
            _take_in(sessions, rows[rows["at_us"] > passed])
    done = [(name, *decision) for name, session in sessions.items() for decision in session.decide(passed)]
    looks = {name: session.next_look() for name, session in sessions.items()}
    kept = [(name, s.logins, s.logouts, s.waiting) for name, s in sessions.items() if looks[name] is not None]
    if kept:
        state.update((json.dumps(kept),))
        state.setTimeoutTimestamp(-(-min(looks[name] for name, *_ in kept) // 1000))
    elif state.exists:
        state.remove()
    if done:
        names, ids, accounts, pages, at, valid = zip(*done)
        yield pd.DataFrame(
            {
                "request_id": ids, "session_id": names, "user_id": pd.array(accounts, "Int64"),
                "page": pages, "ts_us": at, "is_valid": valid,
            }
        )


def run_live_checks(
    spark: SparkSession,
    sessions: str,
    logouts: str,
    requests: str,
    clock: str,
    table_dir: str,
    checkpoint_dir: str,
    delay: dt.timedelta = DEFAULT_DELAY,
    groups: int = SESSION_GROUPS,
    parts: int = SESSION_PARTS,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process what has arrived in the four folders and append each decision
    to the table once.

    A row may come after later ones of any stream by at most ``delay``; rows
    later than that are ignored. Copies of a request count once. A run with
    the same checkpoint goes on where the last one stopped, and must have the
    same ``groups`` and ``parts``. What is kept are
    sessions that have not ended, and requests and logouts within the delay;
    to work off a long backlog in bounded memory, deliver it as files in
    order of time and set ``max_files_per_trigger``.
    """
    rows = _one_stream(
        *(
            read_stream(spark, path, schema, max_files_per_trigger)
            for path, schema in (
                (sessions, SESSION_SCHEMA), (logouts, LOGOUT_EVENT_SCHEMA), (requests, PAGE_REQUEST_SCHEMA), (clock, _CLOCK_SCHEMA),
            )
        ),
        groups,
        parts,
    )
    # Spark drops rows at the watermark itself; the extra millisecond keeps those late by exactly the delay.
    allowed = f"{delay // dt.timedelta(milliseconds=1) + 1} milliseconds"
    decided = (
        rows.withWatermark("at", allowed)
        .groupBy("group", "part")
        .applyInPandasWithState(_check_group, _DECISION_SCHEMA, "saved string", "append", GroupStateTimeout.EventTimeTimeout)
    )
    (
        decided.select("request_id", "session_id", "user_id", "page", F.timestamp_micros("ts_us").alias("ts"), "is_valid")
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def live_session_check_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page request with its account if its session was live, from
    streams of sessions, logouts and requests that have come to their end."""
    run = new_run_dir(spark, "live_session_check_stream")
    tick(spark, f"{run}/clock")
    run_live_checks(
        spark,
        *(table_path(tables_dir, name) for name in ("auth_sessions", "logout_events", "page_requests")),
        f"{run}/clock", f"{run}/table", f"{run}/checkpoint",
    )
    return spark.read.parquet(f"{run}/table")


#: Each request once, with the account of its live session.
LIVE_SESSION_CHECKS_SQL = """
WITH r AS (SELECT DISTINCT request_id, session_id, page, ts FROM page_requests),
live AS (
  SELECT r.request_id, min(s.user_id) AS user_id
  FROM r JOIN auth_sessions s ON s.session_id = r.session_id AND s.created_at <= r.ts AND r.ts < s.expires_at
  WHERE NOT EXISTS (SELECT 1 FROM logout_events l
                    WHERE l.session_id = s.session_id AND l.ts >= s.created_at AND l.ts <= r.ts)
  GROUP BY r.request_id
)
SELECT r.request_id, r.session_id, live.user_id, r.page, r.ts, live.request_id IS NOT NULL AS is_valid
FROM r LEFT JOIN live ON live.request_id = r.request_id
"""
