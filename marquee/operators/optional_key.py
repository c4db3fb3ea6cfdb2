"""Left join on a key that many rows lack."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_optional(left: DataFrame, right: DataFrame, key: str, right_key: str, identity: Sequence[str]) -> DataFrame:
    """Left join ``left.key`` to ``right.right_key``; rows with a null key never match.

    Such rows get a key of their own from the ``identity`` columns, so they spread
    over the partitions instead of all hashing to the partition of null.
    """
    own = F.concat_ws("/", F.lit("\u0000"), *[F.col(c).cast("string") for c in identity])
    keyed = left.withColumn("_left_key", F.coalesce(F.col(key), own))
    other = right.withColumnRenamed(right_key, "_right_key")
    matches = (F.col("_left_key") == F.col("_right_key")) & F.col(key).isNotNull()
    return keyed.join(other, matches, "left").drop("_left_key", "_right_key")
