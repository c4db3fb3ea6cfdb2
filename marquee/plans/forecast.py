"""Tomorrow's popularity of each title, from a regression on its history."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans import gold
from marquee.workspace import materialize

# How far the title's levels so far lie from today's, as logarithms: what the next day's change is estimated from.
FEATURES = {
    "usual": "_usual - _now",
    "recent": "_recent - _now",
    "before": "coalesce(_before - _now, 0D)",
}
RECENT_ROWS = 3
# Rare leaps teach no more than a change of this size, and weights need evidence to leave zero ("as today").
MOST_CHANGE = 0.5
RIDGE = 5.0


def with_history(titles: DataFrame) -> DataFrame:
    """Each row with the title's levels so far: today's, the mean of all and of recent rows, the row before, and the next day's."""
    so_far = Window.partitionBy("tmdb_id").orderBy("snapshot_date")
    next_day = Window.partitionBy("tmdb_id").orderBy(F.unix_date("snapshot_date")).rangeBetween(1, 1)
    return (titles.withColumn("_now", F.log("popularity"))
            .withColumn("_usual", F.avg("_now").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_recent", F.avg("_now").over(so_far.rowsBetween(1 - RECENT_ROWS, 0)))
            .withColumn("_before", F.lag("_now").over(so_far))
            .withColumn("next_popularity", F.max("popularity").over(next_day)))


def fit(rows: DataFrame) -> np.ndarray:
    """Weights of ``FEATURES``, solved from their sums of products, which are all that leaves the executors."""
    names, limit = list(FEATURES), F.lit(MOST_CHANGE)
    target = F.greatest(-limit, F.least(limit, F.log("next_popularity") - F.col("_now")))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.filter(F.col("next_popularity").isNotNull()).agg(
        *(F.sum(F.expr(FEATURES[a]) * F.expr(FEATURES[b])).alias(f"{a} {b}") for a, b in pairs),
        *(F.sum(F.expr(FEATURES[a]) * target).alias(a) for a in names)).first()
    products = np.array([[sums[f"{a} {b}" if (a, b) in pairs else f"{b} {a}"] or 0.0 for b in names] for a in names])
    answers = np.array([sums[a] or 0.0 for a in names])
    return np.linalg.solve(products + RIDGE * np.eye(len(names)), answers)


def popularity_forecast(silver: DataFrame) -> DataFrame:
    """Popularity and its forecast for the next day, for each title on the last third of the days.

    ``silver`` has snapshot_date, tmdb_id and popularity; rows without a
    popularity above 0 don't count. The earlier two thirds of the days are
    learned from. A forecast uses no row after its day.
    """
    titles = materialize(silver.select("snapshot_date", "tmdb_id", "popularity").filter("popularity > 0"))
    # Calendar days only.
    days = sorted(row[0] for row in titles.select("snapshot_date").distinct().collect())
    learning = days[:math.ceil(len(days) * 2 / 3)]
    if not learning:
        return titles.selectExpr("*", "popularity AS next_popularity", "popularity AS predicted_popularity")
    weights = fit(with_history(titles.filter(F.col("snapshot_date") <= learning[-1])))
    forecast = F.col("_now") + sum(float(weight) * F.expr(feature) for weight, feature in zip(weights, FEATURES.values()))
    return with_history(titles).filter(F.col("snapshot_date") > learning[-1]).select(
        "snapshot_date", "tmdb_id", "popularity", "next_popularity",
        F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), forecast))).alias("predicted_popularity"))


def build_popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity_forecast(gold.trending_silver(spark, data_dir))
