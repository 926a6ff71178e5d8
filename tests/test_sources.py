"""CSV reading and writing, table snapshots and the required-column check."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from adlens.sources.csv import scan_csv, write_csv
from adlens.sources.snapshots import latest_snapshot, read_snapshot, write_snapshot
from adlens.sources.tables import MissingColumnsError, read_table

SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("at", T.TimestampType()),
    ]
)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    at = dt.datetime(2024, 4, 1, 2, 29, 51, 635571, tzinfo=dt.timezone.utc)
    # Made-up text values for the test: separators, quotes, line breaks,
    # padding, Unicode, a very long value and missing values.
    rows = [
        ("plain", 1, 1.5, at),
        ('with "quotes", and commas', 2, -0.25, at),
        ("two\nlines", 3, None, None),
        ("  padded  ", None, float("nan"), at),
        ("Кириллица", 5, 0.0, at),
        ("x" * 5000, 6, 1e300, at),
        (None, 7, 2.0, at),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "csv")
    write_csv(df.repartition(3), path)
    got = sorted(map(tuple, scan_csv(spark, path, SCHEMA).collect()), key=lambda r: r[1] or 0)
    want = [(a, b, None if c != c else c, d) for a, b, c, d in rows]
    want = sorted(want, key=lambda r: r[1] or 0)
    assert [r[0] for r in got] == [r[0] for r in want]
    assert [r[1] for r in got] == [r[1] for r in want]
    assert [r[2] for r in got] == [r[2] for r in want]
    assert [r[3] is None for r in got] == [r[3] is None for r in want]


def test_csv_tokens_become_null_and_columns_match_by_name(spark, tmp_path):
    path = tmp_path / "in"
    path.mkdir()
    # Made-up file for the test: columns out of declared order, tokens.
    (path / "a.csv").write_text("x,n,label,at\nNA,NaN,null,\n1.5,2,\"\",2024-04-01T00:00:00Z\n")
    got = scan_csv(spark, str(path), SCHEMA).collect()
    assert [tuple(r) for r in got][0] == (None, None, None, None)
    assert got[1]["label"] is None and got[1]["n"] == 2 and got[1]["x"] == 1.5


def test_csv_missing_required_column_fails(spark, tmp_path):
    path = tmp_path / "in"
    path.mkdir()
    (path / "a.csv").write_text("label,n\nq,1\n")
    with pytest.raises(MissingColumnsError):
        scan_csv(spark, str(path), SCHEMA)
    assert scan_csv(spark, str(path), SCHEMA, required=["label"]).first()["x"] is None


def test_snapshot_reader_skips_incomplete_versions(spark, tmp_path):
    table = str(tmp_path / "t")
    first = write_snapshot(spark.range(3), table)
    assert latest_snapshot(spark, table) == first
    second = write_snapshot(spark.range(5), table)
    assert read_snapshot(spark, table).count() == 5
    # A newer version without its commit mark, as a failed run leaves it.
    broken = os.path.join(table, "v=99999999999999999999-broken")
    os.makedirs(broken)
    (tmp_path / "t" / "v=99999999999999999999-broken" / "part-0.parquet").write_bytes(b"partial")
    assert latest_snapshot(spark, table) == second


def test_read_table_requires_declared_columns(spark, tmp_path):
    folder = tmp_path / "tables"
    spark.createDataFrame([(1, "x")], "user_id bigint, login string").write.parquet(
        str(folder / "app_users.parquet")
    )
    with pytest.raises(MissingColumnsError):
        read_table(spark, str(folder), "app_users")


def test_csv_type_inference_ignores_missing_tokens(spark, tmp_path):
    path = tmp_path / "in"
    path.mkdir()
    # Made-up file for the test: numbers with missing-value tokens mixed in.
    (path / "a.csv").write_text(
        "month,day,cost,label,at\nApril,1,1.5,camp 1,2024-04-01T00:00:00Z\n"
        "NA,NA,NaN,null,\nMay,2,2,x,2024-05-01T10:00:00Z\n"
    )
    df = scan_csv(spark, str(path))
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types == {
        "month": T.StringType(), "day": T.LongType(), "cost": T.DoubleType(),
        "label": T.StringType(), "at": T.TimestampType(),
    }
    rows = sorted(df.collect(), key=lambda r: r["day"] or 0)
    assert rows[0]["month"] is None and rows[0]["cost"] is None and rows[2]["cost"] == 2.0
