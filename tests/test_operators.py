"""Generic operators against brute-force versions."""

import random

from pyspark.sql import functions as F

from marquee.operators.ranking import rank_within_groups
from marquee.operators.runs import consecutive_day_runs
from marquee.operators.topn import top_n_per_group


def test_rank_within_groups_matches_sorting_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = 0 if i < 2000 else rng.randint(1, 5)   # one group holds two thirds of the rows
        pop = None if i % 97 == 0 else float(rng.randint(0, 50))
        rows.append((g, i, pop))
    df = spark.createDataFrame(rows, "g int, id long, pop double")
    ranked = rank_within_groups(df, ["g"], [F.col("pop").desc_nulls_last(), F.col("id").asc()], "r", partitions=13)
    got = {(r.g, r.id): r.r for r in ranked.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g),
                         key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        for pos, r in enumerate(members, start=1):
            expected[(g, r[1])] = pos
    assert got == expected


def test_top_n_per_group(spark):
    df = spark.createDataFrame([(1, i, float(i % 4)) for i in range(10)], "g int, id int, v double")
    top = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3).orderBy("position").collect()
    assert [(r.id, r.position) for r in top] == [(3, 1), (7, 2), (2, 3)]


def test_consecutive_day_runs(spark):
    import datetime as dt
    days = [1, 2, 3, 5, 7, 8]
    df = spark.createDataFrame([(1, dt.date(2026, 1, d)) for d in days] + [(1, dt.date(2026, 1, 2))],
                               "k int, d date")
    runs = sorted((r.streak_start.day, r.days) for r in consecutive_day_runs(df, "k", "d").collect())
    assert runs == [(1, 3), (5, 1), (7, 2)]
