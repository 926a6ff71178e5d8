"""Clean load, quarantine and the one-read dashboard refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adlens.plans import dashboard, load
from adlens.plans.ad_quality import ADS_DATE_QUARANTINE_SQL
from adlens.schema import AD_ROW_SCHEMA
from adlens.sources.snapshots import latest_snapshot
from adlens.sources.tables import MissingColumnsError, read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_load_matches_sql_and_splits_every_row(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    assert_same(load.ads_load_clean_job(spark, tables), duck(tables), load.ADS_LOAD_CLEAN_SQL)
    table = str(tmp_path / "load")
    raw = read_table(spark, tables, "ad_performance", AD_ROW_SCHEMA)
    load.load_clean(raw, table)
    clean = load.clean_rows(spark, table).count()
    held = load.quarantined_rows(spark, table)
    assert clean + held.count() == raw.count()
    assert held.where(F.col("reason").isNull()).count() == 0


def test_quarantine_reasons_match_date_rules(spark, odd_dir, tmp_path):
    table = str(tmp_path / "load")
    load.load_clean(read_table(spark, odd_dir, "ad_performance", AD_ROW_SCHEMA), table)
    got = load.quarantined_rows(spark, table).select("month", "day", "campaign_number", "received_at", "reason")
    # Text tokens are nulled by the clean load only; the odd tables carry none in month.
    assert_same(got, duck(odd_dir), ADS_DATE_QUARANTINE_SQL)


def test_text_tokens_become_null(spark):
    # Made-up rows for the test: missing-value tokens in text columns.
    df = spark.createDataFrame(
        [("NA", "null", " NA", "NaN", "x", "")],
        "month string, campaign_number string, user_engagement string, banner string, placement string, extra string",
    )
    row = load.null_text_tokens(df).first()
    assert row["month"] is None and row["campaign_number"] is None and row["banner"] is None
    assert row["user_engagement"] == " NA" and row["placement"] == "x" and row["extra"] == ""


def test_missing_column_fails_the_load(spark, small_dir, tmp_path):
    path = str(tmp_path / "t")
    spark.read.parquet(f"{small_dir}/ad_performance.parquet").drop("day").write.parquet(
        f"{path}/ad_performance.parquet"
    )
    with pytest.raises(MissingColumnsError):
        load.ads_load_clean_job(spark, path)


def test_dashboard_refresh_writes_every_report(spark, data_root, tmp_path):
    tiny = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "dash")
    manifest = {r["report"]: r["row_count"] for r in dashboard.refresh_dashboard(spark, tiny, out).collect()}
    assert set(manifest) == set(dashboard.REPORT_NAMES)
    for name, job in dashboard.EQUIVALENT_JOBS.items():
        if name == "top_features":
            continue
        assert manifest[name] == job(spark, tiny).count()
        written = spark.read.parquet(latest_snapshot(spark, os.path.join(out, name)))
        want = job(spark, tiny)
        assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0
    assert manifest["top_features"] == 10


def test_dashboard_refresh_removes_only_its_staging(spark, data_root, tmp_path):
    tiny = os.path.join(data_root, "sf0.001")
    out = tmp_path / "dash"
    dashboard.refresh_dashboard(spark, tiny, str(out))
    assert not any((out / "_staging").iterdir())
    assert spark.read.parquet(latest_snapshot(spark, str(out / "_manifest"))).count() == len(dashboard.REPORT_NAMES)
    assert all((out / name).is_dir() for name in dashboard.REPORT_NAMES)
    assert os.path.exists(os.path.join(tiny, "ad_performance.parquet"))
