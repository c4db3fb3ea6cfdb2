"""Titles whose popularity rose and fell alike over the whole history."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans import history
from marquee.workspace import materialize

NEIGHBOURS = 10
LEAST_DAYS = 7
# Titles per block: two blocks of curves are compared by one task, in strips of so many rows.
BLOCK_TITLES = 2048
STRIP_ROWS = 256
# Sums in another order differ beyond this place, so equal curves tie.
DIGITS = 12


def curves(snapshots: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Per title with enough days and a curve that isn't constant: its centred curve of length 1, as bytes of doubles.

    A curve has a value for every date of ``snapshots``: 0 where the title has no
    row or no finite popularity. If a date has several rows of a title, the greatest counts.
    """
    # One row per calendar day comes to the driver.
    days = sorted(r.snapshot_date for r in history.dates_of(snapshots).filter("snapshot_date IS NOT NULL").collect())
    places = snapshots.sparkSession.createDataFrame(list(zip(days, range(len(days)))), "snapshot_date date, place int")
    finite = F.when(F.abs("popularity") < float("inf"), F.col("popularity")).otherwise(0.0)
    daily = snapshots.filter("tmdb_id IS NOT NULL").groupBy("tmdb_id", "snapshot_date").agg(F.max(finite).alias("value"))
    series = (daily.join(F.broadcast(places), "snapshot_date").groupBy("tmdb_id")
              .agg(F.collect_list("place").alias("places"), F.collect_list("value").alias("values"))
              .filter(F.size("places") >= least_days))

    def unit(batches):
        for batch in batches:
            ids, units = [], []
            for title, at, values in zip(*(batch.column(c).to_pylist() for c in ("tmdb_id", "places", "values"))):
                curve = np.zeros(len(days))
                curve[at] = values
                if curve.min() < curve.max():
                    curve = curve / np.abs(curve).max()
                    curve -= curve.mean()
                    ids.append(title)
                    units.append((curve / np.linalg.norm(curve)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.binary())], names=["tmdb_id", "curve"])

    return series.select("tmdb_id", "places", "values").mapInArrow(unit, "tmdb_id long, curve binary")


def nearest(ids: np.ndarray, units: np.ndarray, other_ids: np.ndarray, others: np.ndarray, neighbours: int) -> tuple[np.ndarray, ...]:
    """For each title its most similar ones among the others, which are sorted by id: ids, neighbours and similarities."""
    found = []
    for start in range(0, len(ids), STRIP_ROWS):
        strip = ids[start:start + STRIP_ROWS]
        alike = np.round(units[start:start + STRIP_ROWS] @ others.T, DIGITS)
        alike[strip[:, None] == other_ids] = 0
        enough = np.partition(alike, -neighbours, axis=1)[:, -neighbours, None] if len(other_ids) > neighbours else 0
        row, at = np.nonzero((alike >= enough) & (alike > 0))
        order = np.lexsort((at, -alike[row, at], row))
        row, at = row[order], at[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < neighbours
        found.append((strip[row[first]], other_ids[at[first]], alike[row[first], at[first]]))
    return tuple(map(np.concatenate, zip(*found)))


def similar_trajectories(snapshots: DataFrame, neighbours: int = NEIGHBOURS, least_days: int = LEAST_DAYS,
                         block_titles: int = BLOCK_TITLES) -> DataFrame:
    """Per title the titles with the highest correlation of popularity over all dates, above 0: neighbour_id, similarity, rank.

    Exact. Titles are dealt into blocks, and each two blocks are compared as a
    product of matrices that keeps just the best of each title; so memory and
    results stay small, while the work grows with the square of the titles, not
    with the days' rows. Titles with constant curves or on fewer than ``least_days`` dates take no part.
    """
    known = materialize(curves(snapshots, least_days))
    blocks = max(1, math.ceil(known.count() / block_titles))
    own = F.pmod(F.xxhash64("tmdb_id"), F.lit(blocks)).cast("int")
    pairs = (known.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("tmdb_id", "curve", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("tmdb_id")
        ids, own = table.column("tmdb_id").to_numpy(), table.column("own").to_numpy()
        units = np.frombuffer(b"".join(table.column("curve").to_pylist())).reshape(len(ids), -1)
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        one, two = own == low, own == high
        sides = [(one, two)] if low == high else [(one, two), (two, one)]
        best = [nearest(ids[a], units[a], ids[b], units[b], neighbours) for a, b in sides if a.any() and b.any()]
        columns = map(np.concatenate, zip(*best)) if best else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("tmdb_id", "neighbour_id", "similarity"), columns)))

    best = pairs.groupBy("low", "high").applyInArrow(compare, "tmdb_id long, neighbour_id long, similarity double")
    order = Window.partitionBy("tmdb_id").orderBy(F.desc("similarity"), "neighbour_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)


def build_similar_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_trajectories(history.build_history_merge_export(spark, data_dir))
