"""How certain a campaign's place in the "successful campaigns" ranking is.

A mean over a few rows can be high by chance. Drawing the rows again with
replacement many times shows how much it varies. Instead of drawing rows,
each one gets a random number of copies per draw (Poisson with mean 1), which
comes to the same for all but the smallest campaigns and needs one pass over
the rows. Equal values are counted first: ``k`` of them together get Poisson
copies with mean ``k``, drawn from a hash of the value, so neither the order
nor the partitions of the rows matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.derive import with_romi
from adlens.operators.ordering import with_position
from adlens.sources.tables import ad_rows

THRESHOLD = 1.0
SEED = 42
DRAWS = 400
_STEP = 4096


def _drawn(batches: Iterator[pd.DataFrame], draws: int) -> Iterator[pd.DataFrame]:
    """Per campaign in a stretch of sorted rows, the copies and their sum in each draw."""
    for batch in batches:
        for at in range(0, len(batch), _STEP):
            rows = batch.iloc[at : at + _STEP]
            copies = np.array([np.random.default_rng(h).poisson(k, draws) for h, k in zip(rows["hash"], rows["n"])], np.float64)
            names = rows["campaign_number"].to_numpy()
            starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            totals = np.add.reduceat(copies * rows["romi"].to_numpy()[:, None], starts)
            yield pd.DataFrame({"campaign_number": names[starts], "copies": list(np.add.reduceat(copies, starts)), "total": list(totals)})


def mean_intervals(rows: DataFrame, seed: int = SEED, draws: int = DRAWS) -> DataFrame:
    """Per ``campaign_number`` the mean ``romi`` and the bounds ``low`` and
    ``high`` between which 95% of the means of redrawn rows lie."""
    values = rows.groupBy("campaign_number", "romi").agg(F.count(F.lit(1)).alias("n"))
    hashed = values.withColumn("hash", F.xxhash64(F.lit(seed), "campaign_number", "romi").bitwiseAND(F.lit((1 << 63) - 1)))
    # Ranges of values, so that a campaign with very many rows spreads over several tasks.
    dealt = hashed.repartitionByRange("campaign_number", "romi").sortWithinPartitions("campaign_number", "romi")
    sums = dealt.mapInPandas(
        lambda batches: _drawn(batches, draws), "campaign_number string, copies array<double>, total array<double>"
    )
    means = (
        sums.select("campaign_number", F.posexplode(F.arrays_zip("copies", "total")).alias("draw", "sums"))
        .groupBy("campaign_number", "draw")
        .agg((F.sum("sums.total") / F.nullif(F.sum("sums.copies"), F.lit(0.0))).alias("mean"))
        .groupBy("campaign_number")
        .agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    )
    plain = values.groupBy("campaign_number").agg(
        F.sum("n").alias("kept_rows"),
        (F.sum(F.col("romi") * F.col("n")) / F.sum("n")).alias("romi"),
        F.min("romi").alias("least"),
        F.max("romi").alias("most"),
    )

    def within(i: int) -> Column:
        """A bound; without any draw that holds a row, the value itself. Rounding may not carry it past the rows."""
        return F.least("most", F.greatest("least", F.coalesce(F.col("bounds")[i], F.col("romi"))))

    return plain.join(means, "campaign_number").select(
        "campaign_number", "kept_rows", "romi", within(0).alias("low"), within(1).alias("high")
    )


def ranking_certainty_job(
    spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD, seed: int = SEED
) -> DataFrame:
    """The "successful campaigns" ranking with a 95% interval around each
    campaign's mean cost per conversion."""
    rows = with_romi(ad_rows(spark, tables_dir)).where((F.col("romi") > threshold) & F.col("campaign_number").isNotNull())
    ranked = with_position(mean_intervals(rows, seed), [F.desc("romi"), F.asc("campaign_number")])
    return ranked.select("campaign_number", "position", "kept_rows", "romi", "low", "high")
