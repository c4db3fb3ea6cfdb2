"""Similar popularity curves against the correlation of all pairs."""

import math
import random

import numpy as np
import pytest
from helpers import day, silver_df

from marquee.plans.trajectories import similar_trajectories

DRAW = random.Random(11)
DAYS = 12


def made_history():
    """Titles with gaps, ties (equal and scaled curves), constant curves, few days and unusable values."""
    rows = {}
    for title in range(1, 60):
        present = DRAW.sample(range(1, DAYS + 1), DRAW.randrange(5, DAYS + 1))
        rows[title] = {d: DRAW.choice([None, float("nan"), float("inf"), 3.0, DRAW.random() * 50]) for d in present}
    for copy in range(60, 85):
        rows[copy] = {d: None if p is None else p * (1 + copy % 2) for d, p in rows[7].items()}
    rows[90] = dict.fromkeys(range(1, DAYS + 1), 4.0)
    rows[91] = dict.fromkeys(range(1, 9), None)
    return rows


def all_pairs(rows, neighbours):
    curves = {}
    for title, series in rows.items():
        curve = [series.get(d) or 0.0 for d in range(1, DAYS + 1)]
        curve = [p if math.isfinite(p) else 0.0 for p in curve]
        if len(series) >= 7 and len(set(curve)) > 1:
            curves[title] = curve
    found = {}
    for a in curves:
        near = sorted((-round(np.corrcoef(curves[a], curves[b])[0, 1], 9), b) for b in curves if a != b)
        found[a] = [(b, -s) for s, b in near[:neighbours] if s < 0]
    return found


@pytest.mark.parametrize("block_titles", [9, 2048])
def test_neighbours_equal_the_best_of_all_pairs(spark, block_titles):
    rows = made_history()
    snapshots = silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": t, "popularity": p} for t, series in rows.items() for d, p in series.items()])
    got = {}
    for r in similar_trajectories(snapshots, block_titles=block_titles).orderBy("tmdb_id", "rank").collect():
        got.setdefault(r.tmdb_id, []).append((r.neighbour_id, round(r.similarity, 9)))
        assert r.rank == len(got[r.tmdb_id])
    assert got == {t: near for t, near in all_pairs(rows, 10).items() if near}


def test_no_snapshots_give_no_neighbours(spark):
    assert similar_trajectories(silver_df(spark, [])).count() == 0
