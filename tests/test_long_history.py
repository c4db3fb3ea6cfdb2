"""Catalogue links and views over the whole history, on hand-made titles."""

import datetime as dt

from helpers import day, silver_df
from marquee import schemas
from marquee.plans.catalogue import catalog_reach, imdb_link_repair
from marquee.plans.trends import archive_restatement, genre_trend_by_week, metric_rollup, title_versions, trending_survival


def test_week_counts_a_genre_that_no_single_day_holds_three_times(spark):
    # 1 to 4 October 2026 end one ISO week; the 5th starts the next.
    rows = [dict(snapshot_date=day(d), tmdb_id=i, genres="Drama", imdb_rating=r, imdb_vote_count=v)
            for d, i, r, v in ((2, 1, 8.0, 10), (3, 1, 5.0, 20), (4, 2, None, None), (5, 1, 9.0, 1))]
    [week] = genre_trend_by_week(silver_df(spark, rows)).collect()
    assert tuple(week) == (dt.date(2026, 9, 28), "Drama", 3, 3, 6.0)


def test_versions_fill_unknown_values_and_span_gaps(spark):
    rows = [dict(snapshot_date=day(d), tmdb_id=1, title=t, media_type=m)
            for d, t, m in ((1, "A", "tv"), (2, " A ", "unknown"), (5, "B", "tv"), (7, "A", None))]
    versions = title_versions(silver_df(spark, rows)).orderBy("valid_from").collect()
    assert [(v.valid_from, v.valid_to, v.days_seen, v.title, v.media_type) for v in versions] == [
        (day(1), day(4), 2, "A", "tv"), (day(5), day(6), 1, "B", "tv"), (day(7), None, 1, "A", "tv")]


def test_restatement_names_changes_on_shared_days_only(spark):
    def titles(*rows):
        return silver_df(spark, [dict(snapshot_date=day(d), tmdb_id=i, title=t, revenue=r) for d, i, t, r in rows])
    old = titles((1, 1, "A", None), (2, 1, "A", None), (2, 2, "B", 5), (2, 3, "C", 0))
    new = titles((2, 1, "A", None), (2, 2, "b", 6), (2, 4, "D", 0), (3, 1, "A", None))
    assert {tuple(r)[1:] for r in archive_restatement(old, new).collect()} == {
        (2, "changed", "title,revenue"), (3, "removed", ""), (4, "added", "")}


def test_link_needs_exactly_one_match(spark):
    silver = silver_df(spark, [
        dict(snapshot_date=day(1), tmdb_id=i, title=t, media_type="movie", release_year=2020, imdb_id=link)
        for i, t, link in ((1, " one", None), (2, "Two", ""), (3, "One", "tt9"), (4, "None", None))])
    basics = spark.createDataFrame(
        [("tt1", "movie", "One", "one "), ("tt2", "movie", "Two", "Zwei"), ("tt3", "tvMovie", "Deux", "two"),
         ("tt4", "tvSeries", "None", "None")], "tconst string, title_type string, primary_title string, original_title string"
    ).selectExpr("*", "'2020' AS start_year")
    ratings = spark.createDataFrame([(None, "s", "tt1", 7.5, 12)], schemas.BRONZE_RATINGS)
    out = imdb_link_repair(silver, basics, ratings).orderBy("tmdb_id").collect()
    assert [(r.tmdb_id, r.candidates, r.imdb_id, r.imdb_rating) for r in out] == [
        (1, 1, "tt1", 7.5), (2, 2, None, None), (4, 0, None, None)]


def test_survival_counts_open_runs_as_not_over(spark):
    # No title was seen on the 4th, so the 3rd and the 5th are successive days of the feed.
    seen = {1: (1, 2), 2: (2, 3), 3: (2, 3, 5, 6), 4: (3, 6), 5: (5,)}
    rows = [dict(snapshot_date=day(d), tmdb_id=i, media_type=None if i == 5 else "tv") for i, days in seen.items() for d in days]
    got = {(r.media_type, r.days): (r.at_risk, r.ended, round(r.share_remaining, 6)) for r in trending_survival(silver_df(spark, rows)).collect()}
    assert got == {("tv", 1): (4, 1, 0.75), ("tv", 2): (2, 1, 0.375), ("tv", 3): (1, 0, 0.375), ("tv", 4): (1, 0, 0.375), (None, 1): (1, 1, 0.0)}


def test_rollup_gives_days_weeks_and_the_whole(spark):
    rows = [dict(snapshot_date=day(d), tmdb_id=i, media_type=m, genres="Drama|Drama", networks="N", release_year=y, popularity=float(d), imdb_rating=r, imdb_vote_count=v)
            for d, i, m, y, r, v in ((4, 1, "tv", 1999, 8.0, 3), (4, 2, "movie", 1990, None, None), (5, 1, "tv", 1949, 5.0, 1))]
    got = {(r.dimension, r.level, r.period_start): (r.occurrences, r.avg_popularity, r.weighted_imdb_rating) for r in metric_rollup(silver_df(spark, rows), 2).collect()}
    assert got == {
        ("genre", "day", day(4)): (4, 4.0, 8.0), ("genre", "day", day(5)): (2, 5.0, 5.0), ("genre", "week", dt.date(2026, 9, 28)): (4, 4.0, 8.0),
        ("genre", "week", day(5)): (2, 5.0, 5.0), ("genre", "all", None): (6, 13 / 3, 7.25), ("network", "all", None): (2, 4.5, 7.25),
        ("decade", "day", day(4)): (2, 4.0, 8.0), ("decade", "week", dt.date(2026, 9, 28)): (2, 4.0, 8.0), ("decade", "all", None): (2, 4.0, 8.0)}


def test_reach_of_the_catalogue(spark):
    basics = spark.createDataFrame([("tt1", "movie", "1994"), ("tt2", "movie", "1999"), ("tt3", "movie", "1990"), ("tt4", "movie", "199O"), ("tt5", "tvSeries", None)],
                                   "tconst string, title_type string, start_year string")
    ratings = spark.createDataFrame([("tt1", 8.0), ("tt2", 6.0), ("tt3", None), ("tt9", 1.0)], "tconst string, average_rating double")
    rows = [dict(snapshot_date=day(d), tmdb_id=i, imdb_id=imdb) for d, i, imdb in ((1, 1, "tt1"), (2, 7, "tt1"), (1, 3, None), (1, 4, "tt4"))]
    assert sorted(map(tuple, catalog_reach(basics, ratings, silver_df(spark, rows)).collect()), key=str) == [
        ("movie", 1990, 3, 1, 1 / 3, 8.0, 6.0), ("movie", None, 1, 1, 1.0, None, None), ("tvSeries", None, 1, 0, 0.0, None, None)]
