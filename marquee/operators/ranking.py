"""Exact 1-based positions within groups, without gathering a group in one task.

A window over a whole group puts the group in one task, and one date can hold a
large share of all titles. Instead the rows are range-partitioned on the full
sort key, so a large group spans several balanced partitions, and each
partition numbers its rows in sort order through ``monotonically_increasing_id``
(partition index in the upper bits, row index in the lower 33). The numbered
rows are checkpointed so the numbering is fixed, then per (group, partition)
counts - at most partitions + groups rows - give each partition's offset within
its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.workspace import materialize

_ROW_BITS = 33


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                       out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: position 1.. of each row within its group under ``order``.

    ``order`` must be total within a group (end it with a unique key), so the
    positions run from 1 to the group's size without gaps or repeats.
    """
    sort_key = [F.col(g).asc() for g in groups] + list(order)
    if partitions is None:
        ranged = df.repartitionByRange(*sort_key)
    else:
        ranged = df.repartitionByRange(partitions, *sort_key)
    numbered = materialize(
        ranged.sortWithinPartitions(*sort_key)
              .withColumn("_rid", F.monotonically_increasing_id()))
    numbered = (numbered
                .withColumn("_part", F.shiftright(F.col("_rid"), _ROW_BITS))
                .withColumn("_row", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    pieces = numbered.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (group, range partition): bounded by partitions + groups.
    joined = numbered.join(F.broadcast(offsets.drop("_n")), list(groups) + ["_part"], "inner")
    return (joined.withColumn(out, F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(1))
                  .drop("_rid", "_part", "_row", "_first", "_offset"))
