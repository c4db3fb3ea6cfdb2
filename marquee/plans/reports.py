"""Report queries over the stored metrics: the dashboard's table work.

Top-n lists are per snapshot day, ordered with a deterministic tiebreak on the
table key, and planned with partial group limits before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas, storage
from marquee.functions import labels
from marquee.operators.topn import top_n_per_group
from marquee.plans import gold
from marquee.workspace import new_run_dir

LEADERBOARD_SIZE = 20
TREND_TITLES = 5
TREND_SNAPSHOTS = 7
GENRE_RANKING_SIZE = 15
NETWORK_RANKING_SIZE = 25
VELOCITY_POOL = 50
VELOCITY_LIST = 10
DEFAULT_SLICE_DATE = dt.date(2026, 10, 15)
# Ratings are compared after rounding, so summation order cannot reorder near-ties.
RATING_DECIMALS = 6


def snapshot_slice(spark: SparkSession, path: str, schema, day) -> DataFrame:
    """One day of a stored metric table; no rows if the table does not exist."""
    return storage.read_dated(spark, path, schema).filter(
        F.col("snapshot_date") == F.lit(day).cast("date"))


def refresh_status(tracker: DataFrame) -> DataFrame:
    return tracker.agg(F.max("snapshot_date").alias("latest_date"),
                       F.count_distinct("snapshot_date").cast("bigint").alias("date_count"))


def available_dates(tracker: DataFrame) -> DataFrame:
    return tracker.select("snapshot_date").distinct().orderBy(F.col("snapshot_date").desc())


def by_popularity():
    return [F.col("popularity").desc_nulls_last(), F.col("tmdb_id").asc()]


def trending_leaderboard(tracker: DataFrame, n: int = LEADERBOARD_SIZE) -> DataFrame:
    top = top_n_per_group(tracker, ["snapshot_date"], by_popularity(), n)
    return top.select("snapshot_date", F.col("position").cast("int"), "tmdb_id", "title",
                      "media_type", "popularity", "popularity_change", "trend_direction",
                      labels.glyph(F.col("trend_direction")).alias("glyph"))


def top_title_trend(tracker: DataFrame, titles: int = TREND_TITLES,
                    snapshots: int = TREND_SNAPSHOTS) -> DataFrame:
    """Popularity over the newest snapshots of the latest day's leading title texts.

    Matching is on the title text, so namesakes under other ids are included.
    Both the kept dates and the kept texts are bounded by the parameters, so
    they are broadcast into semi joins.
    """
    newest = tracker.select("snapshot_date").distinct().orderBy(F.col("snapshot_date").desc()).limit(snapshots)
    # At most ``snapshots`` rows, so a window over all of them is cheap.
    everything = Window.partitionBy()
    newest = (newest.withColumn("_n", F.count(F.lit(1)).over(everything))
                    .withColumn("_latest", F.max("snapshot_date").over(everything))
                    .filter(F.col("_n") >= 2))
    latest = newest.select(F.col("_latest").alias("snapshot_date")).distinct()
    leaders = (tracker.join(F.broadcast(latest), "snapshot_date", "left_semi")
                      .orderBy(*by_popularity()).limit(titles).select("title").distinct())
    rows = (tracker.join(F.broadcast(newest.select("snapshot_date")), "snapshot_date", "left_semi")
                   .join(F.broadcast(leaders), "title", "left_semi"))
    return rows.select("snapshot_date", "tmdb_id", "title", "popularity")


def genre_ranking(performance: DataFrame, n: int | None = GENRE_RANKING_SIZE) -> DataFrame:
    rated = performance.filter(F.col("weighted_imdb_rating").isNotNull())
    order = [F.round(F.col("weighted_imdb_rating"), RATING_DECIMALS).desc(), F.col("genre").asc()]
    top = top_n_per_group(rated, ["snapshot_date"], order, n)
    return top.select("snapshot_date", "genre", "title_count", "weighted_imdb_rating",
                      "avg_popularity", F.col("position").cast("int"))


def genre_scatter(performance: DataFrame) -> DataFrame:
    return performance.filter(F.col("weighted_imdb_rating").isNotNull())


def network_ranking(scorecard: DataFrame, n: int | None = NETWORK_RANKING_SIZE) -> DataFrame:
    order = [F.round(F.col("avg_imdb_rating"), RATING_DECIMALS).desc_nulls_last(),
             F.col("network").asc()]
    top = top_n_per_group(scorecard, ["snapshot_date"], order, n)
    return top.select("snapshot_date", "network", "title_count", "avg_imdb_rating",
                      "avg_popularity", F.col("position").cast("int"))


def network_scatter(scorecard: DataFrame) -> DataFrame:
    return scorecard.filter(F.col("avg_imdb_rating").isNotNull())


def velocity_pool(velocity: DataFrame, pool: int | None = VELOCITY_POOL) -> DataFrame:
    """The highest velocity scores of each day with their 1-based pool_rank; None keeps all."""
    order = [F.col("velocity_score").desc(), F.col("tmdb_id").asc()]
    return top_n_per_group(velocity, ["snapshot_date"], order, pool, "pool_rank")


def velocity_climbers(velocity: DataFrame, pool: int | None = VELOCITY_POOL,
                      n: int = VELOCITY_LIST) -> DataFrame:
    kept = velocity_pool(velocity, pool).filter(F.col("velocity_label").isin("breakout", "climbing"))
    top = top_n_per_group(kept, ["snapshot_date"], [F.col("pool_rank").asc()], n, "_k")
    return top.select("snapshot_date", F.col("pool_rank").cast("int"), "tmdb_id", "title",
                      "media_type", "velocity_score", "velocity_label")


def velocity_faders(velocity: DataFrame, pool: int | None = VELOCITY_POOL,
                    n: int = VELOCITY_LIST) -> DataFrame:
    kept = velocity_pool(velocity, pool).filter(F.col("velocity_label") == F.lit("fading"))
    top = top_n_per_group(kept, ["snapshot_date"], [F.col("pool_rank").desc()], n)
    return top.select("snapshot_date", F.col("pool_rank").cast("int"), "tmdb_id", "title",
                      "media_type", "velocity_score", "velocity_label",
                      F.col("position").cast("int"))


def velocity_label_counts(velocity: DataFrame, pool: int | None = VELOCITY_POOL) -> DataFrame:
    return (velocity_pool(velocity, pool).groupBy("snapshot_date", "velocity_label")
            .agg(F.count(F.lit(1)).cast("bigint").alias("titles")))


def decade_report(engagement: DataFrame) -> DataFrame:
    out = engagement.select("snapshot_date", "release_decade",
                            labels.decade_label(F.col("release_decade")).alias("decade_label"),
                            "media_type", "title_count", "avg_popularity", "avg_imdb_rating")
    return out.orderBy("snapshot_date", "release_decade", F.col("media_type").asc_nulls_last())


def decade_rating_view(engagement: DataFrame) -> DataFrame:
    return decade_report(engagement.filter(F.col("avg_imdb_rating").isNotNull()))


# From landed tables.

def build_snapshot_slice(spark: SparkSession, data_dir: str, day=DEFAULT_SLICE_DATE) -> DataFrame:
    """Store the tracker partitioned by day, then read one day back with partition pruning."""
    path = f"{new_run_dir(spark, 'tracker')}/trending_tracker"
    storage.write_dated(gold.build_trending_tracker(spark, data_dir), path, schemas.TRENDING_TRACKER)
    return snapshot_slice(spark, path, schemas.TRENDING_TRACKER, day)


def build_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_status(gold.build_trending_tracker(spark, data_dir))


def build_available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return available_dates(gold.build_trending_tracker(spark, data_dir))


def build_trending_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_leaderboard(gold.build_trending_tracker(spark, data_dir))


def build_top_title_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_title_trend(gold.build_trending_tracker(spark, data_dir))


def build_genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_ranking(gold.build_genre_performance(spark, data_dir))


def build_genre_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_scatter(gold.build_genre_performance(spark, data_dir))


def build_network_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_ranking(gold.build_network_scorecard(spark, data_dir))


def build_network_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_scatter(gold.build_network_scorecard(spark, data_dir))


def build_velocity_climbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_climbers(gold.build_content_velocity(spark, data_dir))


def build_velocity_faders(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_faders(gold.build_content_velocity(spark, data_dir))


def build_velocity_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_label_counts(gold.build_content_velocity(spark, data_dir))


def build_decade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return decade_report(gold.build_catalog_engagement(spark, data_dir))


def build_decade_rating_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return decade_rating_view(gold.build_catalog_engagement(spark, data_dir))

