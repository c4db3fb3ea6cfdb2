"""The days on which a title's popularity moved to a new level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans import history

# What a further level costs, against squared deviations of log popularity from its level.
PENALTY = 0.5
TIE = 1e-9


def level_starts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the levels of a series start, at the least cost: ``penalty`` for each, and the squared deviations from their means.

    Of cuts that cost the same but for ``TIE``, the one with the fewest levels, then with the earliest starts.
    """
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))

    def costs(start: int) -> np.ndarray:
        """Of one level from ``start`` up to each later end."""
        ends = np.arange(start + 1, n + 1)
        return penalty + np.maximum(0, squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start))

    # The least cost of all rows from a place on, with any number of levels.
    least = np.zeros(n + 1)
    for start in reversed(range(n)):
        least[start] = (costs(start) + least[start + 1:]).min()
    budget = least[0] + TIE
    # The same with one level, two levels and so on, until that is as good.
    with_levels = [np.append(np.full(n, np.inf), 0.0)]
    while with_levels[-1][0] > budget:
        fewer = with_levels[-1]
        with_levels.append(np.append([(costs(start) + fewer[start + 1:]).min() for start in range(n)], np.inf))
    starts, spent = [0], 0.0
    for fewer in with_levels[-2:0:-1]:
        cost = costs(starts[-1])
        after = int(np.flatnonzero(spent + cost + fewer[starts[-1] + 1:] <= budget)[0])
        spent += cost[after]
        starts.append(starts[-1] + 1 + after)
    return starts


def popularity_breakpoints(snapshots: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per level of each title: its first and last day, its rows, its height and the change against the level before.

    Rows without a finite popularity above 0 don't count, and missing days are
    ignored. A title's series has a row per day at most, so it fits one task.
    """
    finite = snapshots.filter("popularity > 0 AND popularity < double('infinity')")
    series = finite.groupBy("tmdb_id").agg(F.sort_array(F.collect_list(F.struct("snapshot_date", F.log("popularity").alias("log")))).alias("days"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = [level_starts(np.array(logs), penalty) for logs in batch.column("logs").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("tmdb_id"), batch.column("dates"), batch.column("logs"), pa.array(starts, pa.list_(pa.int32()))],
                                             names=["tmdb_id", "dates", "logs", "starts"])

    levels = (series.select("tmdb_id", F.col("days.snapshot_date").alias("dates"), F.col("days.log").alias("logs"))
              .mapInArrow(cut, "tmdb_id long, dates array<date>, logs array<double>, starts array<int>")
              .select("*", F.posexplode("starts").alias("place", "start"))
              .withColumn("end", F.coalesce(F.get("starts", F.col("place") + 1), F.size("dates")))
              .withColumn("own", F.slice("logs", F.col("start") + 1, F.col("end") - F.col("start"))))
    mean = F.aggregate("own", F.lit(0.0), lambda a, b: a + b) / F.size("own")
    before = F.lag("level").over(Window.partitionBy("tmdb_id").orderBy("level_start"))
    return levels.select(
        "tmdb_id", F.get("dates", F.col("start")).alias("level_start"), F.get("dates", F.col("end") - 1).alias("level_end"),
        F.size("own").cast("long").alias("days"), F.exp(mean).alias("level")).withColumn("change", F.col("level") / before)


def build_popularity_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity_breakpoints(history.build_history_merge_export(spark, data_dir))
