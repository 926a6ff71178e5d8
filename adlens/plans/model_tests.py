"""Testing the cost-per-conversion forest on days that it has not seen.

A forest that is fitted and judged on the same rows always looks good. Here
the days before a date train it and the later ones test it, without the two
columns whose quotient it predicts. Texts that occur only in later days set
no indicator, as a missing text does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.dates import DEFAULT_YEAR
from adlens.operators import forest as FR
from adlens.operators.derive import with_date
from adlens.operators.materialize import reuse
from adlens.operators.numbering import number_rows
from adlens.plans.model_reports import DEFAULT_EXCLUDE
from adlens.sources.tables import ad_rows

SPLIT_DATE = dt.date(DEFAULT_YEAR, 6, 1)


def _error(prediction: Column) -> Column:
    return F.pow(F.col(FR.LABEL) - prediction, F.lit(2))


def fit_and_hold_out(
    rows: DataFrame, split_date: dt.date = SPLIT_DATE, settings: FR.ForestSettings = FR.ForestSettings()
) -> tuple[FR.ForestFit, DataFrame, DataFrame]:
    """The forest fitted on the dated rows before ``split_date``, those
    rows, and the usable rows of later days (with their raw texts)."""
    numeric, _ = FR.feature_columns(DEFAULT_EXCLUDE)
    usable = FR.training_rows(with_date(rows), numeric).where("date IS NOT NULL")
    train, test = usable.where(F.col("date") < split_date), usable.where(F.col("date") >= split_date)
    return FR.fit_forest(train, DEFAULT_EXCLUDE, settings), train, test


def predicted(fit: FR.ForestFit, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the forest's prediction as ``name``."""
    scored = fit.model.transform(FR.training_rows(rows, FR.feature_columns(DEFAULT_EXCLUDE)[0]))
    return scored.select(*rows.columns, F.col("prediction").alias(name))


def backtest(
    rows: DataFrame, split_date: dt.date = SPLIT_DATE, settings: FR.ForestSettings = FR.ForestSettings()
) -> DataFrame:
    """Per campaign the forest's mean squared error on the later days, next
    to that of always predicting the earlier days' mean."""
    fit, train, test = fit_and_hold_out(rows, split_date, settings)
    mean = train.agg(F.avg(FR.LABEL)).first()[0]
    return (
        predicted(fit, test, "predicted")
        .groupBy("campaign_number")
        .agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(FR.LABEL).alias("mean_romi"),
            F.avg(_error(F.lit(mean))).alias("baseline_mse"),
            F.avg(_error(F.col("predicted"))).alias("model_mse"),
        )
    )


def ratio_forest_backtest_job(
    spark: SparkSession, tables_dir: str, split_date: dt.date = SPLIT_DATE, settings: FR.ForestSettings = FR.ForestSettings()
) -> DataFrame:
    """How well the forest predicts each campaign's cost per conversion on
    later days, to tell whether its importances can be trusted."""
    return backtest(ad_rows(spark, tables_dir), split_date, settings)


def permutation_importance(
    rows: DataFrame, split_date: dt.date = SPLIT_DATE, settings: FR.ForestSettings = FR.ForestSettings()
) -> DataFrame:
    """Per source column the error that scrambling its values adds on later
    days; a column that the forest does not use adds exactly 0.

    The test rows are put in an order that depends on nothing but their hash
    and each row meets the one half a table further on, so every value is
    used again once and all columns are scrambled by one join.
    """
    fit, _, test = fit_and_hold_out(rows, split_date, settings)
    numeric, text = FR.feature_columns(DEFAULT_EXCLUDE)
    sources = [*numeric, *text]
    scored = predicted(fit, test, "predicted").select(*sources, "cost", "post_click_conversions", FR.LABEL, "predicted")
    placed = reuse(number_rows(scored.withColumn("mixed", F.xxhash64(*sources, FR.LABEL)), "mixed"))
    n, base = placed.agg(F.count(F.lit(1)), F.avg(_error(F.col("predicted")))).first()
    others = placed.select(
        F.pmod(F.col("position") + n // 2, F.lit(max(n, 1))).alias("position"), F.struct(*sources).alias("other")
    )
    replaced = [
        F.struct(
            F.lit(c).alias("source_column"),
            *(F.col(f"other.{s}" if s == c else s).alias(s) for s in sources),
        )
        for c in sources
    ]
    kept = ["cost", "post_click_conversions", FR.LABEL, "predicted"]
    scrambled = placed.join(others, "position").select(*kept, F.explode(F.array(*replaced)).alias("row")).select(*kept, "row.*")
    return (
        predicted(fit, scrambled, "scrambled")
        .groupBy("source_column")
        .agg(F.count(F.lit(1)).alias("test_rows"), F.avg(_error(F.col("scrambled")) - _error(F.col("predicted"))).alias("added_error"))
        .select(
            "source_column", "test_rows", F.lit(base).alias("base_mse"),
            (F.lit(base) + F.col("added_error")).alias("shuffled_mse"), "added_error",
        )
    )


def feature_permutation_importance_job(
    spark: SparkSession, tables_dir: str, split_date: dt.date = SPLIT_DATE, settings: FR.ForestSettings = FR.ForestSettings()
) -> DataFrame:
    """How much worse the forest predicts later days once a column is
    scrambled, to learn which columns truly matter."""
    return permutation_importance(ad_rows(spark, tables_dir), split_date, settings)
