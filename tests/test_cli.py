"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from adlens.__main__ import available_jobs, main
from adlens.plans import ad_reports
from adlens.sources.csv import write_csv
from tests.oracle import spark_rows


def test_cli_runs_a_job(spark, small_dir, tmp_path):
    assert "cost_and_ratio_report" in available_jobs()
    out = str(tmp_path / "out")
    assert main(["monthly_pooled_ratio_job", small_dir, out]) == 0
    written = spark.read.parquet(out)
    want = ad_reports.monthly_pooled_ratio_job(spark, small_dir)
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0


def test_cli_reads_exported_csv(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    write_csv(spark.read.parquet(f"{small_dir}/ad_performance.parquet").drop("received_at"), str(tmp_path / "csv"))
    assert main(["monthly_pooled_ratio", str(tmp_path / "csv"), out, "--csv"]) == 0
    assert spark_rows(spark.read.parquet(out)) == spark_rows(ad_reports.monthly_pooled_ratio_job(spark, small_dir))


def test_cli_lists_jobs_and_rejects_unknown(capsys):
    import pytest

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "request_validity" in listed and "dashboard_refresh" in listed
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere/out"])
