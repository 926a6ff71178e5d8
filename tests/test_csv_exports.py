"""The dashboard's own twelve-column CSV files in a report and a stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens import reports
from adlens.plans import load
from adlens.schema import AD_COLUMNS, AD_ROW_SCHEMA
from adlens.sources.csv import scan_csv
from tests.oracle import spark_rows

NAMES = [c for c in AD_COLUMNS if c != "received_at"]
# Made-up ad rows for the test; the last two have no valid date.
ROWS = [
    dict(zip(NAMES, row.split("|")))
    for row in (
        "April|1|camp 1|High|240x400|web:a|10|1.5|2|3.0|1|9.0",
        "April|1|camp 1|Low|other|NA|20|2.5|1|1.0|0|0.0",
        "April|2|camp 2|High|other|\"  two\nlines, one name \"|5|0.5|0|0.0|NA|0.0",
        "April|31|camp 2|High|other|web:b|5|0.5|0|0.0|NaN|",
        "null|2|camp 2|High|other|web:b|5|0.5|0|0.0|2|0.0",
    )
]


def write(folder, name: str, order: list[str], rows: list[dict], blank: int = 0) -> None:
    lines = [",".join(order), *(",".join(r[c] for c in order) for r in rows)]
    (folder / name).write_text("".join(f"{line}{',' * blank}\n" for line in lines))


@pytest.fixture
def exported(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    write(folder, "a.csv", NAMES, ROWS[:2], blank=2)
    write(folder, "b with spaces.csv", NAMES[::-1], ROWS[2:4])
    write(folder, "c.csv", [*NAMES[5:], *NAMES[:5]], ROWS[4:], blank=1)
    return folder


def test_values_follow_the_header_of_their_file(spark, exported):
    rows = {(r["month"], r["day"], r["user_engagement"]): r for r in scan_csv(spark, str(exported), AD_ROW_SCHEMA).collect()}
    assert len(rows) == 5
    assert rows["April", 2, "High"]["placement"] == "  two\nlines, one name "
    assert rows["April", 1, "High"]["displays"] == 10 and rows["April", 1, "Low"]["placement"] is None
    assert rows["April", 31, "High"]["post_click_conversions"] is None and rows[None, 2, "High"]["cost"] == 0.5


def test_swapped_columns_with_a_blank_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y,\n1,2,\n")
    (tmp_path / "b.csv").write_text("y,x,\n20,10,\n")
    assert sorted((r["x"], r["y"]) for r in scan_csv(spark, str(tmp_path)).collect()) == [(1, 2), (10, 20)]


@pytest.mark.parametrize("files_at_once", [1, None])
def test_stream_over_exports_equals_batch(spark, exported, tmp_path, files_at_once):
    table, checkpoint, batch = (str(tmp_path / name) for name in ("table", "checkpoint", "batch"))
    load.append_exports(spark, str(exported), table, checkpoint, max_files_per_trigger=files_at_once)
    write(exported, "d.csv", NAMES, ROWS[:1])
    load.append_exports(spark, str(exported), table, checkpoint)
    load.append_exports(spark, str(exported), table, checkpoint)
    load.load_exports(spark, str(exported), batch, "all")
    rows = load.exported_rows(spark, table)
    assert rows.count() == 4 and spark_rows(rows) == spark_rows(load.exported_rows(spark, batch))
    assert load.loaded_rows(spark, table, "string").where("status = 'quarantine'").count() == 2
    assert reports.report_usage(scan_csv(spark, str(exported), AD_ROW_SCHEMA)).count() > 0


def test_a_replayed_batch_adds_nothing(spark, exported, tmp_path):
    table = str(tmp_path / "table")
    for _ in range(2):
        load.load_exports(spark, str(exported), table, "00000000000000000000")
    assert load.exported_rows(spark, table).count() == 3


def test_a_file_without_a_column_fails_the_load(spark, exported, tmp_path):
    write(exported, "short.csv", NAMES[:-1], ROWS[:1])
    with pytest.raises(Exception, match="post_click_sales_amount"):
        load.append_exports(spark, str(exported), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    assert load.exported_rows(spark, str(tmp_path / "table")).count() == 0


def test_stopped_and_repeated_runs_leave_each_row_once(spark, small_dir, tmp_path, monkeypatch):
    raw = spark.read.parquet(f"{small_dir}/ad_performance.parquet")
    table, days = str(tmp_path / "table"), "received_at < '2024-05-01'"
    load.load_deliveries(raw.where(days), table)

    with monkeypatch.context() as patch:  # stops between the rows and their ledger entries
        patch.setattr(load, "_run_figures", lambda: {"received": F.max(F.raise_error(F.lit("stopped")))})
        with pytest.raises(Exception, match="stopped"):
            load.load_deliveries(raw, table)
    assert load.loaded_rows(spark, table).count() == raw.where(days).count()
    for _ in range(2):
        load.load_deliveries(raw, table)
    entries = load.delivery_ledger(spark, table)
    total = entries.selectExpr("sum(received) r", "sum(appended) a", "sum(quarantined) q", "count(*) n", "count(distinct run_id) d").first()
    assert total["r"] == total["a"] + total["q"] == raw.count() and total["n"] == total["d"]
    assert load.loaded_rows(spark, table).where("status = 'clean'").count() == total["a"]
