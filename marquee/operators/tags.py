"""Explode pipe-joined tag text into one row per tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_tags(df: DataFrame, column: str, out: str) -> DataFrame:
    """One row per '|'-separated part, trimmed of spaces; empty parts dropped, repeats kept."""
    parts = F.explode(F.split(F.coalesce(F.col(column), F.lit("")), "[|]")).alias("_part")
    exploded = df.select("*", parts)
    return (exploded.withColumn(out, F.trim(F.col("_part")))
                    .drop("_part")
                    .filter(F.col(out) != F.lit("")))
