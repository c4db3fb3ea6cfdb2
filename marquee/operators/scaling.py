"""Min-max scaling of a measure within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_max_scale_within(df: DataFrame, groups: Sequence[str], measure: str, out: str,
                         scale: float = 100.0, flat: float = 50.0) -> DataFrame:
    """``scale * (x - lo) / (hi - lo)`` with lo and hi taken per group; ``flat`` when hi = lo.

    The extremes come from a partial aggregation, one row per group, joined back
    by broadcast. Groups are calendar dates here, so that side is bounded by the
    number of days in the data, never by the number of titles.
    """
    bounds = df.groupBy(*groups).agg(F.min(measure).alias("_lo"), F.max(measure).alias("_hi"))
    joined = df.join(F.broadcast(bounds), list(groups), "left")
    x, lo, hi = F.col(measure), F.col("_lo"), F.col("_hi")
    score = F.when(hi == lo, F.lit(flat)).otherwise(F.lit(scale) * (x - lo) / (hi - lo))
    return joined.withColumn(out, score).drop("_lo", "_hi")
