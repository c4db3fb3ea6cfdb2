"""Forecasts of the next day's popularity."""

import math
import random

from helpers import day, silver_df

from marquee.plans.forecast import popularity_forecast

DRAW = random.Random(2)


def noisy(days=30, titles=60):
    """Titles that keep their level but for daily noise."""
    return [{"snapshot_date": day(d), "tmdb_id": t, "popularity": (t + 5) * math.exp(DRAW.gauss(0, 0.2))}
            for t in range(titles) for d in range(1, days + 1) if DRAW.random() < 0.9]


def forecasts(spark, rows):
    return {(r.snapshot_date, r.tmdb_id): r for r in popularity_forecast(silver_df(spark, rows)).collect()}


def test_a_noisy_level_is_forecast_better_than_by_today(spark):
    rows = noisy()
    got = forecasts(spark, rows)
    assert set(got) == {(r["snapshot_date"], r["tmdb_id"]) for r in rows if r["snapshot_date"] > day(20)}
    known = [r for r in got.values() if r.next_popularity]
    error = sum(abs(math.log(r.predicted_popularity / r.next_popularity)) for r in known)
    assert error < 0.85 * sum(abs(math.log(r.popularity / r.next_popularity)) for r in known)


def test_later_days_change_no_forecast(spark):
    rows = noisy(titles=12)
    changed = [r | {"popularity": 9999.0} if r["snapshot_date"] > day(25) else r for r in rows]
    before, after = forecasts(spark, rows), forecasts(spark, changed)
    assert all(after[key].predicted_popularity == r.predicted_popularity for key, r in before.items() if key[0] <= day(25))


def test_odd_rows(spark):
    rows = [{"snapshot_date": day(d), "tmdb_id": 1, "popularity": p} for d, p in ((1, 5.0), (2, None), (3, 0.0), (4, 8.0), (6, 8.0))]
    rows.append({"snapshot_date": day(6), "tmdb_id": 2, "popularity": 1e-300})
    got = forecasts(spark, rows)
    assert set(got) == {(day(6), 1), (day(6), 2)} and all(r.predicted_popularity > 0 and r.next_popularity is None for r in got.values())
    assert forecasts(spark, rows[1:3]) == {}
