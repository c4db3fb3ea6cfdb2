"""Gold metric rules, threshold edges included."""

import pytest

from helpers import day, silver_df
from marquee.plans import gold, history


def base(i, d, **kw):
    row = {"snapshot_date": day(d), "media_type": "tv", "tmdb_id": i, "title": f"Title {i}",
           "release_year": 1987, "genres": "Western|Noir", "popularity": 8.0,
           "imdb_rating": 5.0, "imdb_vote_count": 16}
    row.update(kw)
    return row


def tracker(spark, rows):
    return {(r.snapshot_date.day, r.tmdb_id): r for r in gold.trending_tracker(silver_df(spark, rows)).collect()}


def test_labels_follow_each_title_over_three_days(spark):
    t = tracker(spark, [base(7, d, popularity=p) for d, p in ((4, 8.0), (5, 2.0), (6, 2.0))] + [base(9, 6, popularity=0.5)])
    assert [(t[(d, 7)].trend_direction, t[(d, 7)].popularity_change) for d in (4, 5, 6)] == [
        ("new", 0.0), ("falling", -6.0), ("stable", 0.0)]
    assert t[(6, 9)].trend_direction == "new"


@pytest.mark.parametrize("today,label", [(105.0, "stable"), (95.0, "stable"), (106.0, "rising"),
                                         (94.0, "falling"), (None, "stable")])
def test_direction_thresholds(spark, today, label):
    t = tracker(spark, [base(1, 1, popularity=100.0), base(1, 2, popularity=today)])
    assert t[(2, 1)].trend_direction == label


def test_gap_of_days_is_new_and_yesterday_only_gives_no_row(spark):
    t = tracker(spark, [base(1, 1), base(1, 3), base(2, 1)])
    assert (t[(3, 1)].trend_direction, t[(3, 1)].popularity_change) == ("new", 0.0)
    assert (3, 2) not in t and (2, 2) not in t


def test_votes_weigh_genre_ratings_and_unvoted_titles_count_for_nothing(spark):
    # 2 * 3 + 10 * 1 = 16 rating points over 4 votes; the last title has a rating but no votes.
    rows = [base(11, 3, imdb_rating=2.0, imdb_vote_count=3), base(12, 3, imdb_rating=10.0, imdb_vote_count=1),
            base(13, 3, imdb_rating=9.0, imdb_vote_count=0, genres="Noir")]
    g = {r.genre: r for r in gold.genre_performance(silver_df(spark, rows)).collect()}
    assert set(g) == {"Noir"}  # two titles are too few for the other genre
    assert (g["Noir"].weighted_imdb_rating, g["Noir"].title_count) == (pytest.approx(4.0), 3)


def test_weighted_rating_edges(spark):
    two = [base(1, 1), base(2, 1)]
    assert gold.genre_performance(silver_df(spark, two)).count() == 0
    unrated = [base(i, 1, imdb_rating=None, imdb_vote_count=None) for i in range(3)]
    (row, _) = gold.genre_performance(silver_df(spark, unrated)).collect()
    assert row.weighted_imdb_rating is None
    mixed = [base(1, 1, imdb_rating=8.0, imdb_vote_count=100), base(2, 1, imdb_rating=8.0, imdb_vote_count=100),
             base(3, 1, imdb_rating=None, imdb_vote_count=200)]
    rows = gold.genre_performance(silver_df(spark, mixed)).collect()
    assert {r.weighted_imdb_rating for r in rows} == {4.0}


def test_tags_trim_and_repeat(spark):
    rows = [base(1, 1, genres=" A | A |"), base(2, 1, genres="A")]
    g = {r.genre: r.title_count for r in gold.genre_performance(silver_df(spark, rows)).collect()}
    assert g == {"A": 3}


def test_networks_need_three_shows_and_unrated_ones_leave_the_mean_alone(spark):
    rated = [(21, "Kanal|Été"), (22, "Kanal"), (23, "Kanal|Été")]
    rows = [base(i, 2, networks=n, imdb_rating=r) for (i, n), r in zip(rated, (4.0, None, 7.0))]
    rows.append(base(24, 2, networks="Été", media_type="movie"))
    got = [(r.network, r.title_count, r.avg_imdb_rating) for r in gold.network_scorecard(silver_df(spark, rows)).collect()]
    assert got == [("Kanal", 3, 5.5)]


def velocity(spark, rows):
    return {r.tmdb_id: r for r in gold.content_velocity(silver_df(spark, rows)).collect()}


def test_velocity_flat_day_is_steady(spark):
    v = velocity(spark, [base(1, 1), base(2, 1)])
    assert {(r.velocity_score, r.velocity_label) for r in v.values()} == {(50.0, "steady")}


def test_velocity_labels(spark):
    changes = [0, 45, 50, 55, 90, 100]
    rows = [base(i, 1, popularity=100.0) for i in range(6)]
    rows += [base(i, 2, popularity=100.0 + c) for i, c in enumerate(changes)]
    v = {k: r for k, r in velocity(spark, rows).items()}
    got = [v[i].velocity_label for i in range(6)]
    assert got == ["fading", "fading", "steady", "climbing", "breakout", "breakout"]


def test_velocity_breakout_needs_popularity_above_fifty(spark):
    rows = [base(1, 1, popularity=10.0), base(2, 1, popularity=40.0),
            base(1, 2, popularity=10.0), base(2, 2, popularity=50.0)]
    v = gold.content_velocity(silver_df(spark, rows)).filter("snapshot_date = date'2026-10-02'").collect()
    top = max(v, key=lambda r: r.velocity_score)
    assert (top.velocity_score, top.velocity_label) == (100.0, "climbing")


def test_decades_split_by_media_type_at_round_years(spark):
    years = [(1959, "tv"), (1960, "tv"), (1969, "movie"), (1969, "tv"), (1970, "movie"), (None, "movie")]
    rows = [base(40 + i, 5, release_year=y, media_type=m) for i, (y, m) in enumerate(years)]
    got = {(r.release_decade, r.media_type, r.title_count) for r in gold.catalog_engagement(silver_df(spark, rows)).collect()}
    assert got == {(1950, "tv", 1), (1960, "tv", 2), (1960, "movie", 1), (1970, "movie", 1)}


def test_summary_counts_each_day_apart(spark):
    s = silver_df(spark, [base(i, d, networks="Kanal") for d, n in ((8, 3), (9, 2)) for i in range(n)])
    summary = {(r.snapshot_date.day, r.metric): r.row_count for r in gold.gold_summary(s, gold.metrics(s)).collect()}
    assert [summary.get((8, m), 0) for m in ("trending_tracker", "genre_performance", "network_scorecard")] == [3, 2, 1]
    assert [summary.get((9, m), 0) for m in ("trending_tracker", "genre_performance", "network_scorecard")] == [2, 0, 0]


def test_streaks_and_summary(spark):
    rows = [base(1, 1, popularity=3.0), base(1, 2, popularity=9.0), base(1, 4, popularity=9.0, title="New"),
            base(2, 3, popularity=None)]
    s = silver_df(spark, rows)
    streaks = sorted((r.tmdb_id, r.streak_start.day, r.streak_end.day, r.days) for r in gold.trending_streaks(s).collect())
    assert streaks == [(1, 1, 2, 2), (1, 4, 4, 1), (2, 3, 3, 1)]
    summ = {r.tmdb_id: r for r in gold.title_trend_summary(s).collect()}
    assert (summ[1].peak_popularity, summ[1].peak_date.day, summ[1].last_title, summ[1].days_present) == (9.0, 2, "New", 3)
    assert (summ[2].peak_popularity, summ[2].peak_date) == (None, None)


def test_key_check_reports_null_media_type_group(spark):
    rows = [base(1, 1, media_type=None)]
    viol = history.key_violations({"catalog_engagement": gold.catalog_engagement(silver_df(spark, rows))}).collect()
    assert [(r.table_name, r.key_text, r.row_count) for r in viol] == [("catalog_engagement", "2026-10-01|1980|\\N", 1)]
