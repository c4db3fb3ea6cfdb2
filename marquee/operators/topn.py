"""Top n rows per group with a 1-based position.

The ``row_number() <= n`` filter is planned as a partial group limit before the
shuffle and a final one after it, so no group is gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                    n: int | None, position: str = "position") -> DataFrame:
    """Rows numbered 1.. within each group under ``order``; all rows when n is None."""
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(position, F.row_number().over(w))
    if n is not None:
        ranked = ranked.filter(F.col(position) <= n)
    return ranked
