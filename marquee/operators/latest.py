"""Keep one row per key: the first under a total order.

``row_number() == 1`` over the key lets Spark plan a partial group limit before
the shuffle, so each map task sends at most one row per key; a key holding a
large share of the rows (repeated landings, a dominant title) never reaches
one reduce task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (make it total for determinism)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1)
              .drop("_rn"))


def tie_break(columns: Sequence[str]) -> list[Column]:
    """Ascending, nulls last, on each column: a deterministic tiebreak."""
    return [F.col(c).asc_nulls_last() for c in columns]
