"""Report queries over metric rows."""

from helpers import day, silver_df
from marquee import schemas, storage
from marquee.plans import gold, reports
from marquee.workspace import new_run_dir


def test_top_title_trend_includes_namesakes_and_needs_two_dates(spark):
    rows = [{"snapshot_date": day(d), "tmdb_id": i, "title": t, "popularity": p}
            for d in (1, 2) for i, t, p in ((1, "Same", 90.0), (2, "Same", 1.0), (3, "Other", 5.0))]
    tracker = gold.trending_tracker(silver_df(spark, rows))
    got = sorted((r.snapshot_date.day, r.tmdb_id) for r in reports.top_title_trend(tracker, titles=1).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (2, 2)]
    one_day = gold.trending_tracker(silver_df(spark, [r for r in rows if r["snapshot_date"] == day(1)]))
    assert reports.top_title_trend(one_day).count() == 0


def test_faders_only_see_the_pool(spark):
    rows = [{"snapshot_date": day(1), "tmdb_id": i, "title": "t", "popularity": 10.0} for i in range(60)]
    rows += [{"snapshot_date": day(2), "tmdb_id": i, "title": "t", "popularity": 10.0 + (0 if i == 59 else 5)}
             for i in range(60)]
    velocity = gold.content_velocity(silver_df(spark, rows))
    assert reports.velocity_faders(velocity).filter("snapshot_date = date'2026-10-02'").count() == 0
    assert reports.velocity_faders(velocity, pool=None).filter("snapshot_date = date'2026-10-02'").count() == 1


def test_leaderboard_glyphs_and_order(spark):
    rows = [{"snapshot_date": day(1), "tmdb_id": i, "title": "t", "popularity": float(i)} for i in range(25)]
    board = reports.trending_leaderboard(gold.trending_tracker(silver_df(spark, rows))).orderBy("position").collect()
    assert len(board) == 20 and board[0].tmdb_id == 24 and board[0].glyph == "★"


def test_refresh_status_on_no_rows(spark):
    empty = gold.trending_tracker(silver_df(spark, []))
    (row,) = reports.refresh_status(empty).collect()
    assert (row.latest_date, row.date_count) == (None, 0)


def rows_of(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_rankings_break_ties_by_name_and_put_unrated_last(spark):
    genres = spark.createDataFrame([(day(1), g, 3, r, 1.0) for g, r in (("War", 7.0), ("Art", 7.0000000001), ("New", None), ("Top", 9.0))],
                                   schemas.GENRE_PERFORMANCE)
    assert sorted(rows_of(reports.genre_ranking(genres, 2), "position", "genre")) == [(1, "Top"), (2, "Art")]
    networks = spark.createDataFrame([(day(d), n, 3, r, 1.0) for d, n, r in ((1, "B", 5.0), (1, "A", 5.0), (1, "C", None), (2, "C", None))],
                                     schemas.NETWORK_SCORECARD)
    assert sorted(rows_of(reports.network_ranking(networks), "snapshot_date", "position", "network")) == [
        (day(1), 1, "A"), (day(1), 2, "B"), (day(1), 3, "C"), (day(2), 1, "C")]


def test_velocity_reports_rank_ties_by_id_within_the_pool(spark):
    scores = ((5, 90.0, "breakout"), (2, 90.0, "breakout"), (3, 60.0, "climbing"), (4, 50.0, "steady"), (1, 10.0, "fading"))
    velocity = spark.createDataFrame([(day(1), i, None, None, score, label) for i, score, label in scores], schemas.CONTENT_VELOCITY)
    assert sorted(rows_of(reports.velocity_climbers(velocity, n=2), "pool_rank", "tmdb_id")) == [(1, 2), (2, 5)]
    assert sorted(rows_of(reports.velocity_climbers(velocity, pool=1), "pool_rank", "tmdb_id")) == [(1, 2)]
    assert sorted(rows_of(reports.velocity_label_counts(velocity, pool=4), "velocity_label", "titles")) == [("breakout", 2), ("climbing", 1), ("steady", 1)]


def test_decades_in_order_with_null_types_last(spark):
    rows = [(day(1), 2010, None, 1, 1.0, None), (day(1), 2010, "tv", 1, 1.0, 6.0), (day(1), 1990, "movie", 2, None, 7.0)]
    engagement = spark.createDataFrame(rows, schemas.CATALOG_ENGAGEMENT)
    assert rows_of(reports.decade_report(engagement), "release_decade", "media_type") == [(1990, "movie"), (2010, "tv"), (2010, None)]
    assert rows_of(reports.decade_rating_view(engagement), "release_decade", "media_type") == [(1990, "movie"), (2010, "tv")]


def test_dates_and_one_stored_day(spark):
    tracker = gold.trending_tracker(silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": i, "title": "t"} for d, i in ((3, 1), (1, 1), (1, 2))]))
    assert rows_of(reports.available_dates(tracker), "snapshot_date") == [(day(3),), (day(1),)]
    path = f"{new_run_dir(spark, 'test')}/tracker"
    assert reports.snapshot_slice(spark, path, schemas.TRENDING_TRACKER, day(1)).count() == 0
    storage.write_dated(tracker, path, schemas.TRENDING_TRACKER)
    assert sorted(rows_of(reports.snapshot_slice(spark, path, schemas.TRENDING_TRACKER, day(1)), "tmdb_id")) == [(1,), (2,)]
    assert reports.snapshot_slice(spark, path, schemas.TRENDING_TRACKER, day(2)).count() == 0
