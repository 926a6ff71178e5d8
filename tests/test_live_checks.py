"""Live session checks over three streams equal one batch run."""

from __future__ import annotations

import datetime as dt

import pytest

from adlens.schema import LOGOUT_EVENT_SCHEMA, PAGE_REQUEST_SCHEMA, SESSION_SCHEMA
from adlens.streaming import live_checks as L
from tests.oracle import assert_same, duck

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables_equal_batch(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(L.live_session_check_stream_job(spark, tables), duck(tables), L.LIVE_SESSION_CHECKS_SQL)


def test_rows_out_of_order_and_restarts(spark, tmp_path):
    """Deliveries mix early and late rows; each is followed by a stop."""
    deliveries = [
        # The request comes before its login, and the logout before both.
        {"requests": [(1, "a", "home", at(5)), (2, "a", "home", at(7)), (3, None, "home", at(5))], "logouts": [("a", at(7))]},
        {"sessions": [("a", 10, at(0), at(60)), ("b", 11, at(9), at(20)), ("c", 12, at(9), None)], "requests": [(1, "a", "home", at(5))]},
        # Exactly the allowed delay after the latest row so far.
        {"requests": [(4, "b", "ads", at(19))]},
        {"requests": [(5, "b", "ads", at(9)), (6, "c", "ads", at(10)), (7, "b", None, at(20))]},
        {"requests": [(8, "a", "home", at(90)), (9, "unknown", "home", at(90))], "logouts": [("unknown", at(90))]},
    ]
    schemas = {"sessions": SESSION_SCHEMA, "logouts": LOGOUT_EVENT_SCHEMA, "requests": PAGE_REQUEST_SCHEMA}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
    L.tick(spark, f"{tmp_path}/clock", at(0))

    def run():
        folders = [f"{tmp_path}/{name}" for name in ("sessions", "logouts", "requests", "clock", "table", "checkpoint")]
        L.run_live_checks(spark, *folders)
        return {r["request_id"]: (r["is_valid"], r["user_id"]) for r in rows()}

    def rows():
        return spark.read.parquet(f"{tmp_path}/table").collect()

    for delivery in deliveries:
        for name, new in delivery.items():
            spark.createDataFrame(new, schemas[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        so_far = run()
    no = (False, None)
    early = {1: (True, 10), 2: no, 3: no, 4: (True, 11), 5: (True, 11), 6: no, 7: no}
    assert so_far == early
    L.tick(spark, f"{tmp_path}/clock")
    assert run() == early | {8: no, 9: no}
    assert len(rows()) == 9


def test_what_has_ended_is_forgotten():
    session = L.Session([[0, 100, 1], [50, 300, 2]], [60])
    assert session.decide(200) == [] and session.next_look() is None
