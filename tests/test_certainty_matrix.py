"""Ranking certainty against plain resampling, the encoded training matrix
against reference SQL, and row numbering."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators.numbering import number_rows
from adlens.plans import ad_reports, certainty
from tests.oracle import  spark_rows


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x"), F.lit("y").alias("same")).repartition(5)
    assert sorted((r["position"], r["x"]) for r in number_rows(rows, F.desc("x")).collect()) == [(i, 999 - i) for i in range(1000)]
    assert number_rows(rows.limit(0), "x").count() == 0


def test_intervals_match_plain_resampling(spark):
    # Made-up costs per conversion: spread, skewed, repeated, and single values.
    random = np.random.default_rng(8)
    groups = {"even": random.uniform(1, 9, 300), "skewed": 1 + random.lognormal(0, 1.2, 400), "repeated": random.choice([2.0, 3.0, 50.0], 500), "few": random.uniform(1, 9, 30)}
    rows = spark.createDataFrame([(c, float(v)) for c, values in groups.items() for v in values] + [("one", 4.0)], "campaign_number string, romi double")
    found = {r["campaign_number"]: r for r in certainty.mean_intervals(rows).collect()}
    assert found.keys() == {*groups, "one"} and (found["one"]["low"], found["one"]["high"]) == (4.0, 4.0)
    for c, values in groups.items():
        means = random.choice(values, (20_000, len(values))).mean(axis=1)
        error = values.std() / len(values) ** 0.5
        assert found[c]["kept_rows"] == len(values) and found[c]["romi"] == pytest.approx(values.mean())
        assert abs(found[c]["low"] - np.quantile(means, 0.025)) < 0.5 * error
        assert abs(found[c]["high"] - np.quantile(means, 0.975)) < 0.5 * error
    again = certainty.mean_intervals(rows.orderBy(F.desc("romi")).repartition(3))
    assert spark_rows(again) == spark_rows(certainty.mean_intervals(rows))


def test_places_are_those_of_the_ranking(spark, small_dir):
    found = certainty.ranking_certainty_job(spark, small_dir)
    want = ad_reports.above_threshold_ranking_job(spark, small_dir)
    assert spark_rows(found.select("campaign_number", "position", "romi")) == spark_rows(want.select("campaign_number", "position", "romi"))
    assert found.where("low > romi OR high < romi").count() <= 0.02 * found.count()
