"""Levels of popularity against trying every cut."""

import itertools
import math
import random

import numpy as np
from helpers import day, silver_df

from marquee.plans.levels import level_starts, popularity_breakpoints

DRAW = random.Random(6)


def tried(values, penalty):
    def cost(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
        return sum(penalty + sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts)

    cuts = [[0, *later] for k in range(len(values)) for later in itertools.combinations(range(1, len(values)), k)]
    costs = [cost(starts) for starts in cuts]
    return min((len(s), s) for s, c in zip(cuts, costs) if c <= min(costs) + 1e-9)[1]


def test_starts_equal_the_best_of_all_cuts():
    for _ in range(300):
        values = [DRAW.choice([0.0, 1.0, 1.0, 2.0, DRAW.random()]) for _ in range(DRAW.randrange(1, 9))]
        assert level_starts(np.array(values), 0.5) == tried(values, 0.5)


def test_levels_of_a_title(spark):
    series = [(1, 10.0), (2, 10.0), (4, 10.0), (5, 40.0), (7, 40.0), (8, None), (9, float("nan")), (10, float("inf")), (11, 0.0)]
    got = popularity_breakpoints(silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": 3, "popularity": p} for d, p in series])).collect()
    first, second = sorted(got, key=lambda r: r.level_start)
    assert (first.level_start, first.level_end, first.days, first.change) == (day(1), day(4), 3, None)
    assert (second.level_start, second.level_end, second.days) == (day(5), day(7), 2)
    assert math.isclose(first.level, 10) and math.isclose(second.level, 40) and math.isclose(second.change, 4)
