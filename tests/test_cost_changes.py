"""The daily cost table and its change feed over different batch splits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adlens.streaming import changes
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_one_batch_matches_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(changes.daily_cost_change_feed_job(spark, tables), duck(tables), changes.DAILY_COST_CHANGE_FEED_SQL)


def land(rows, folder: str, place: int) -> None:
    """One file of ad rows that the stream sees after all earlier ones."""
    rows.coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if os.path.getmtime(path) > 10**9:
            os.utime(path, (place, place))


def test_any_batch_split_gives_the_same_feed(spark, small_dir, tmp_path):
    landing, tables, checkpoint = (str(tmp_path / n) for n in ("landing", "tables", "checkpoint"))
    ads = spark.read.parquet(f"{small_dir}/ad_performance.parquet")
    # The second cut lies within a day, so that one delivery reaches over two batches.
    cuts = ["2024-01-01", "2024-05-03", "2024-06-10 13:00:00", "2026-01-01"]
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        land(ads.where((F.col("received_at") >= start) & (F.col("received_at") < end)), landing, 10**6 + i)
        changes.run_cost_change_stream(spark, landing, tables, checkpoint, max_files_per_trigger=1)
    feed = changes.cost_changes(spark, tables)
    assert_same(feed, duck(small_dir), changes.DAILY_COST_CHANGE_FEED_SQL)
    last = feed.groupBy("date", "campaign_number").agg(F.max_by(F.struct("cost", "usage_count"), "delivered_on").alias("x"))
    assert spark_rows(last.select("date", "campaign_number", "x.*")) == spark_rows(changes.daily_costs(spark, tables))


def test_a_batch_touches_only_its_dates_and_may_be_replayed(spark, small_dir, tmp_path):
    table = str(tmp_path / "tables")
    ads = spark.read.parquet(f"{small_dir}/ad_performance.parquet")
    changes.apply_batch(ads.where("received_at < '2024-06-01'"), "1", table)
    late = ads.where("received_at >= '2024-06-01' AND month = 'May' AND day = 30")
    for _ in range(2):
        changes.apply_batch(late, "2", table)
    written = spark.read.parquet(f"{table}/daily/ledger").where("run_id = '2'").collect()
    assert [[str(d) for d in r["parts"]] for r in written] == [["2024-05-30"]]
    both = ads.where("received_at < '2024-06-01'").unionByName(late)
    want = changes.delivered_costs(both).groupBy("date", "campaign_number").agg(F.sum("added_cost"), F.sum("added_count"))
    assert spark_rows(changes.daily_costs(spark, table)) == spark_rows(want)
