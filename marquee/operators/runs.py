"""Runs of consecutive calendar days per key (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_runs(df: DataFrame, key: str, date_col: str,
                         start: str = "streak_start", end: str = "streak_end",
                         length: str = "days") -> DataFrame:
    """One row per maximal run of consecutive dates of each key.

    Dates of a run share ``unix_date(d) - row_number()``. The window is
    partitioned by the key, whose group holds one row per distinct date.
    """
    dated = df.select(key, date_col).distinct()
    w = Window.partitionBy(key).orderBy(date_col)
    islands = dated.withColumn(
        "_island", F.unix_date(F.col(date_col)) - F.row_number().over(w))
    return (islands.groupBy(key, "_island")
                   .agg(F.min(date_col).alias(start), F.max(date_col).alias(end),
                        F.count(F.lit(1)).alias(length))
                   .drop("_island"))
