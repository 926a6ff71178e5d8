"""The dashboard's six reports as DataFrame -> DataFrame functions.

Each takes ad rows from any source (Parquet, CSV, JDBC, a stream's
micro-batch) with the ad columns, normalises NaN to NULL and returns the
table behind one chart, built from the same operators as the
table-folder jobs in ``adlens.plans`` (which return the same rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adlens.functions.dates import DEFAULT_YEAR
from adlens.operators import aggregates as agg
from adlens.operators.derive import with_date_and_romi, with_romi
from adlens.operators.filters import check_selection, filter_in
from adlens.operators.materialize import reuse
from adlens.plans.ad_reports import above_threshold_ranking, cost_report
from adlens.plans.model_reports import top_features
from adlens.sources.tables import normalise_ad_rows


def daily_summary_of(ads: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The checkpointed daily summary of the ad rows."""
    return reuse(agg.daily_summary(with_date_and_romi(normalise_ad_rows(ads), year)))


def report_cost_and_ratio(
    ads: DataFrame, series: Sequence[str] | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Daily cost per campaign and in total over a gap-free calendar, with
    monthly cost-per-conversion points on each month's 15th; ``series``
    filters only the returned series."""
    return cost_report(ads.sparkSession, daily_summary_of(ads, year), series)


def report_usage(
    ads: DataFrame, campaigns: Sequence[str] | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Monthly rows per campaign and the mean over active days of each
    day's mean cost per conversion."""
    campaigns = check_selection(campaigns, "campaign selection")
    summary = agg.daily_summary(with_date_and_romi(normalise_ad_rows(ads), year))
    monthly = agg.monthly_usage(agg.daily_usage(summary))
    return filter_in(monthly, "campaign_number", campaigns).select(
        "month", "campaign_number", "usage_count", "avg_romi"
    )


def report_placement(ads: DataFrame) -> DataFrame:
    """One (placement, cost per conversion) point per row with both known."""
    rows = with_romi(normalise_ad_rows(ads))
    return rows.select("placement", "romi").dropna(how="any", subset=["placement", "romi"])


def report_engagement(ads: DataFrame, campaigns: Sequence[str] | None = None) -> DataFrame:
    """Conversions per observed engagement level and campaign, for the
    selected campaigns."""
    campaigns = check_selection(campaigns, "campaign selection")
    return agg.engagement_conversions(filter_in(normalise_ad_rows(ads), "campaign_number", campaigns))


def report_above_threshold(ads: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Campaigns ranked by the mean cost per conversion of their rows above
    ``threshold``."""
    return above_threshold_ranking(with_romi(normalise_ad_rows(ads)), threshold)


def report_top_features(ads: DataFrame, k: int = 10, exclude: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most important encoded features of the cost-per-conversion
    forest, optionally without some input columns."""
    return top_features(ads.sparkSession, normalise_ad_rows(ads), k, exclude)


__all__ = [
    "daily_summary_of",
    "report_above_threshold",
    "report_cost_and_ratio",
    "report_engagement",
    "report_placement",
    "report_top_features",
    "report_usage",
]
