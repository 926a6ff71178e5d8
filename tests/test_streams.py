"""Streams equal their batch counterparts whatever the file split, order
and restarts."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from adlens.operators import sessions as S
from adlens.plans import ad_reports as R
from adlens.plans import session_reports as SR
from adlens.sources.tables import read_table, table_path
from adlens.streaming import jobs, streams
from tests.oracle import spark_rows


def split_table(src: str, parts: int, seed: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files in shuffled
    order into a new folder; returns the file paths."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    out = tempfile.mkdtemp(prefix="adlens-split-")
    paths = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def deliver(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        shutil.copy(p, os.path.join(landing, os.path.basename(p)))


def _same(a, b):
    ra, rb = spark_rows(a), spark_rows(b)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 2e-6 * max(1.0, abs(v))
            else:
                assert u == v


@pytest.mark.parametrize("shape", ["daily", "monthly"])
def test_ad_stream_with_restart_equals_batch(spark, odd_dir, shape):
    files = split_table(table_path(odd_dir, "ad_performance"), 5, seed=3)
    work = tempfile.mkdtemp(prefix="adlens-stream-")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    fn = streams.daily_metrics if shape == "daily" else streams.monthly_usage_from_state
    deliver(files[:2], landing)
    streams.run_ad_stream(spark, landing, table, ckpt, fn, max_files_per_trigger=1)
    deliver(files[2:], landing)
    streams.run_ad_stream(spark, landing, table, ckpt, fn, max_files_per_trigger=1)
    got = streams.read_table_version(spark, table)
    if shape == "daily":
        want = R.daily_campaign_usage_job(spark, odd_dir).join(
            R.daily_campaign_cost_job(spark, odd_dir), ["date", "campaign_number"]
        ).select("date", "campaign_number", "cost", "usage_count", "avg_romi")
    else:
        want = R.monthly_usage_report_job(spark, odd_dir)
    _same(got.select(*want.columns), want)


def test_stream_jobs_over_whole_tables(spark, small_dir):
    _same(
        jobs.ads_stream_monthly_usage_job(spark, small_dir),
        R.monthly_usage_report_job(spark, small_dir),
    )
    _same(jobs.request_stream_validity_job(spark, small_dir), SR.request_validity_job(spark, small_dir))


def test_request_stream_with_restart_equals_batch(spark, odd_dir):
    files = split_table(table_path(odd_dir, "page_requests"), 4, seed=5)
    work = tempfile.mkdtemp(prefix="adlens-stream-")
    landing = f"{work}/landing"
    sessions = read_table(spark, odd_dir, "auth_sessions")
    logouts = read_table(spark, odd_dir, "logout_events")
    for chunk in (files[:1], files[1:]):
        deliver(chunk, landing)
        streams.run_request_validity_stream(
            spark, landing, sessions, logouts, f"{work}/table", f"{work}/ckpt", max_files_per_trigger=1
        )
    _same(spark.read.parquet(f"{work}/table"), SR.request_validity_job(spark, odd_dir))


def test_login_stream_issues_each_session_once(spark, odd_dir):
    files = split_table(table_path(odd_dir, "login_events"), 3, seed=9)
    work = tempfile.mkdtemp(prefix="adlens-stream-")
    landing = f"{work}/landing"
    for chunk in (files[:2], files[2:], []):
        deliver(chunk, landing)
        streams.run_login_session_stream(
            spark, landing, f"{work}/store", f"{work}/ckpt", max_files_per_trigger=1
        )
    got = spark.read.parquet(f"{work}/store")
    want = S.issue_sessions(read_table(spark, odd_dir, "login_events"))
    _same(got.select(*want.columns), want)


def _stop_after(query, batches: int, timeout_s: float = 120.0) -> None:
    import time

    deadline = time.time() + timeout_s
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches:
            break
        time.sleep(0.2)
    query.stop()


def test_ad_stream_stopped_mid_run_resumes_exactly(spark, small_dir):
    files = split_table(table_path(small_dir, "ad_performance"), 6, seed=11)
    work = tempfile.mkdtemp(prefix="adlens-stream-")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    deliver(files, landing)
    q = streams.start_ad_stream(
        spark, landing, table, ckpt, streams.monthly_usage_from_state,
        max_files_per_trigger=1, trigger={"processingTime": "0 seconds"},
    )
    _stop_after(q, 2)
    streams.run_ad_stream(spark, landing, table, ckpt, streams.monthly_usage_from_state, max_files_per_trigger=1)
    _same(streams.read_table_version(spark, table), R.monthly_usage_report_job(spark, small_dir))


def test_incremental_append_stopped_mid_run_neither_loses_nor_repeats(spark, small_dir):
    from adlens.plans import load

    files = split_table(table_path(small_dir, "ad_performance"), 6, seed=13)
    work = tempfile.mkdtemp(prefix="adlens-load-")
    landing, table, ckpt = f"{work}/landing", f"{work}/load", f"{work}/ckpt"
    deliver(files, landing)
    q = load.start_deliveries(
        spark, landing, table, ckpt, max_files_per_trigger=1, trigger={"processingTime": "0 seconds"}
    )
    _stop_after(q, 2)
    load.append_deliveries(spark, landing, table, ckpt, max_files_per_trigger=1)
    _same(load.clean_rows(spark, table), load.ads_load_clean_job(spark, small_dir))
