"""Ratings as they were known on each day."""

import datetime as dt

import pytest
from helpers import day, silver_df

from marquee import schemas, storage
from marquee.plans.backfill import backfill_ratings, ratings_as_of
from marquee.workspace import new_run_dir


def landed(spark, rows):
    """rows: (time, id, rating, votes)."""
    return spark.createDataFrame([(at, "drop", *row) for at, *row in rows], schemas.BRONZE_RATINGS)


def at(d, hour=2):
    return dt.datetime(2026, 10, d, hour)


@pytest.fixture(scope="module")
def silver(spark):
    return silver_df(spark, [
        {"snapshot_date": day(d), "tmdb_id": i, "imdb_id": imdb, "title": "T", "media_type": "movie", "genres": "Drama", "imdb_rating": 1.0}
        for d in (1, 2, 3, 9) for i, imdb in ((1, "tt1"), (2, "tt1"), (3, None), (4, ""), (5, "tt9"))])


RATINGS = [(at(2, 23), "tt1", 7.0, 10), (at(2, 3), "tt1", 5.0, 90), (at(9), "tt1", None, None), (at(9), "tt1", None, None),
           (at(3), None, 9.9, 9), (at(30), "tt9", 8.0, 8), (at(3), "tt1", 6.0, 4), (at(3), "tt1", 6.0, 3)]


def test_a_day_sees_the_newest_rating_landed_by_then(spark, silver):
    rows = ratings_as_of(silver, landed(spark, RATINGS)).collect()
    assert len(rows) == silver.count()
    got = {(r.snapshot_date.day, r.tmdb_id): (r.imdb_rating, r.imdb_vote_count, r.rating_landed_at) for r in rows}
    known = {1: (None, None, None), 2: (7.0, 10, at(2, 23)), 3: (6.0, 3, at(3)), 9: (None, None, at(9))}
    assert got == {(d, i): known[d] if i < 3 else (None,) * 3 for d in (1, 2, 3, 9) for i in range(1, 6)}


def test_days_and_metrics_are_replaced_whole(spark, silver):
    path = new_run_dir(spark, "test")
    for _ in range(2):
        assert backfill_ratings(spark, silver, landed(spark, RATINGS), path).count() == silver.count()
    genres = storage.read_dated(spark, f"{path}/genre_performance", schemas.METRIC_SCHEMAS["genre_performance"]).collect()
    assert {r.snapshot_date.day: r.weighted_imdb_rating for r in genres} == {1: None, 2: 7.0, 3: 6.0, 9: None} and len(genres) == 4
    with pytest.raises(storage.KeyViolation):
        backfill_ratings(spark, silver.union(silver), landed(spark, RATINGS), path)
