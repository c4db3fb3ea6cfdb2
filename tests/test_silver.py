"""Silver snapshot rules: newest rows, tag names, years and the joins."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import T0
from marquee import schemas
from marquee.functions.json import tag_names
from marquee.functions.text import leading_year
from marquee.plans import silver


def names(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.n for r in df.select("i", tag_names(F.col("t")).alias("n")).orderBy("i").collect()]


def test_tag_names(spark):
    got = names(spark, ['[{"id":3,"name":"Film noir"},{"name":" Sci-Fi "}]', None, "", "[]", "null",
                        '[{"name":"É | 1"}]', '{"name":"A"}', '["x"]',
                        '[{"name":"A"}, null]', '[{"name": 5}, {"name": ""}, {"name": null}, {"name": "B|C"}]',
                        '[{"name":"A"},{"name":"A"}]', 'not json'])
    assert got == ["Film noir| Sci-Fi ", "", "", "", "", "É | 1", "A", "", "", "5|B|C", "A|A", ""]


def test_release_year(spark):
    df = spark.createDataFrame([(d,) for d in ["2020-01-01", "99", "", "-123", None, "TBA", " 2020", "１９９９"]],
                               "d string")
    got = [r.y for r in df.select(leading_year(F.col("d")).alias("y")).collect()]
    assert got == [2020, 99, None, None, None, None, None, None]


def trending(spark, rows):
    """rows: (ingested_at, tmdb_id, media_type, title, popularity)."""
    full = [(ts, "tmdb_trending", mt, i, title, None, None, pop, None, None, "2020-01-01", "[]", "{}")
            for ts, i, mt, title, pop in rows]
    return spark.createDataFrame(full, schemas.BRONZE_TRENDING)


def test_newest_row_of_the_day_wins_then_null_titles_drop(spark):
    later = T0 + dt.timedelta(hours=3)
    bt = trending(spark, [(T0, 1, "movie", "Old", 1.0), (later, 1, "movie", None, 2.0),
                          (T0, 2, "tv", "Keep", 3.0), (T0, 3, "movie", "", 4.0)])
    lt = silver.latest_trending(bt)
    empty_d = spark.createDataFrame([], schemas.BRONZE_DETAILS)
    empty_r = spark.createDataFrame([], schemas.BRONZE_RATINGS)
    s = silver.silver_titles(lt, silver.latest_details(empty_d), empty_r).orderBy("tmdb_id").collect()
    assert [(r.tmdb_id, r.title, r.genres, r.networks) for r in s] == [(2, "Keep", "", ""), (3, "", "", "")]


def test_the_newest_rating_ever_landed_counts_for_every_day_that_names_its_id(spark):
    days = [T0, T0 + dt.timedelta(days=1)]
    bt = trending(spark, [(d, i, "tv", f"Show {i}", 1.5) for d in days for i in (31, 32, 33)])
    # Two shows name one IMDb id on the first day; on the second only one still does; the last has a blank id.
    named = [(days[0], 31, "tt52"), (days[0], 32, "tt52"), (days[1], 32, "tt52"), (days[0], 33, "")]
    bd = spark.createDataFrame([(d, "tmdb_details", "tv", i, imdb, 45, None, None, "[]", "[]", "{}") for d, i, imdb in named],
                               schemas.BRONZE_DETAILS)
    br = spark.createDataFrame([(T0 + dt.timedelta(days=n), "imdb_ratings", "tt52", rating, votes)
                                for n, rating, votes in ((-20, 3.1, 7), (12, 4.4, 21), (2, 9.9, 8))], schemas.BRONZE_RATINGS)
    s = silver.silver_titles(silver.latest_trending(bt), silver.latest_details(bd), br)
    rated = sorted((r.snapshot_date.day, r.tmdb_id, r.imdb_rating, r.imdb_vote_count) for r in s.collect() if r.imdb_rating is not None)
    assert rated == [(T0.day, 31, 4.4, 21), (T0.day, 32, 4.4, 21), (days[1].day, 32, 4.4, 21)]


def test_movie_and_show_sharing_an_id_collapse(spark):
    bt = trending(spark, [(T0, 7, "movie", "M", 1.0), (T0, 7, "tv", "S", 1.0)])
    rows = silver.latest_trending(bt).collect()
    assert [(r.media_type, r.title) for r in rows] == [("movie", "M")]
    collisions = silver.media_type_collisions(bt).collect()
    assert [(r.tmdb_id, r.row_count, r.titles) for r in collisions] == [(7, 2, "M|S")]


def test_rating_drift_compares_each_drop_with_the_previous_one(spark):
    d1, d2, d3 = T0, T0 + dt.timedelta(days=15), T0 + dt.timedelta(days=20)
    br = spark.createDataFrame(
        [(d1, "imdb_ratings", "tt1", 7.0, 100), (d2, "imdb_ratings", "tt1", 7.0, 100),
         (d3, "imdb_ratings", "tt1", 7.5, 120), (d1, "imdb_ratings", "tt2", None, 5),
         (d2, "imdb_ratings", "tt2", 6.0, 5), (d2, "imdb_ratings", "tt2", 6.0, 5),
         (d1, "imdb_ratings", "tt3", 5.0, 1)], schemas.BRONZE_RATINGS)
    got = sorted((r.tconst, r.landed_at, r.previous_landed_at, r.rating_change, r.vote_change)
                 for r in silver.rating_drift(br).collect())
    assert got == [("tt1", d3, d2, 0.5, 20), ("tt2", d2, d1, None, 0)]
