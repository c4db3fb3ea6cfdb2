"""Gold: the five daily metrics over the snapshot, and per-title trend views.

No metric reads another one; all read silver. The day-over-day change uses the
same title's row exactly one calendar day earlier, so a title returning after a
gap is 'new' again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, storage
from marquee.functions import labels
from marquee.operators.previous_day import previous_day_value
from marquee.operators.ranking import rank_within_groups
from marquee.operators.runs import consecutive_day_runs
from marquee.operators.scaling import min_max_scale_within
from marquee.operators.tags import explode_tags
from marquee.plans import silver as silver_plans
from marquee.workspace import materialize, new_run_dir

# Groups smaller than this are left out of the genre and network metrics.
MIN_TITLES = 3
# Release years the decade comparison keeps, inclusive.
MIN_YEAR = 1950
MAX_YEAR = 2025


def with_change(silver: DataFrame) -> DataFrame:
    """Silver rows with ``_prev`` (yesterday's popularity) and ``popularity_change``."""
    prev = previous_day_value("tmdb_id", "popularity")
    p = F.col("popularity")
    return (silver.withColumn("_prev", prev)
                  .withColumn("popularity_change",
                              F.coalesce(p - F.col("_prev"), F.lit(0.0))))


def in_dates(df: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        df = df.filter(F.col("snapshot_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("snapshot_date") <= F.lit(end).cast("date"))
    return df


def trending_tracker(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Change against the previous calendar day, labelled new / rising / falling / stable.

    With a date range, pass silver from the day before ``start`` so the first
    day still sees its previous day; the output is cut to the range afterwards.
    """
    changed = with_change(silver)
    out = changed.withColumn("trend_direction",
                             labels.trend_direction(F.col("popularity"), F.col("_prev")))
    return schemas.select_schema(in_dates(out, start, end), schemas.TRENDING_TRACKER)


def genre_performance(silver: DataFrame, min_titles: int = MIN_TITLES) -> DataFrame:
    """Per day and genre: occurrences, vote-weighted rating and mean popularity."""
    tags = explode_tags(silver, "genres", "genre")
    r = F.coalesce(F.col("imdb_rating"), F.lit(0.0))
    v = F.coalesce(F.col("imdb_vote_count"), F.lit(0))
    agg = tags.groupBy("snapshot_date", "genre").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.sum(r * v).alias("_rv"), F.sum(v).alias("_v"),
        F.avg("popularity").alias("avg_popularity"))
    out = (agg.filter(F.col("title_count") >= min_titles)
              .withColumn("weighted_imdb_rating",
                          F.when(F.col("_v") > 0, F.col("_rv") / F.col("_v"))))
    return schemas.select_schema(out, schemas.GENRE_PERFORMANCE)


def network_scorecard(silver: DataFrame, min_titles: int = MIN_TITLES) -> DataFrame:
    """Shows only, per day and network: occurrences, mean rating and mean popularity."""
    tags = explode_tags(silver.filter(F.col("media_type") == F.lit("tv")), "networks", "network")
    agg = tags.groupBy("snapshot_date", "network").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.avg("imdb_rating").alias("avg_imdb_rating"),
        F.avg("popularity").alias("avg_popularity"))
    return schemas.select_schema(agg.filter(F.col("title_count") >= min_titles),
                                 schemas.NETWORK_SCORECARD)


def content_velocity(silver: DataFrame, start=None, end=None) -> DataFrame:
    """Daily change scaled 0-100 within each day and labelled breakout / climbing / steady / fading."""
    changed = in_dates(with_change(silver), start, end)
    scored = min_max_scale_within(changed, ["snapshot_date"], "popularity_change", "velocity_score")
    out = scored.withColumn("velocity_label",
                            labels.velocity_label(F.col("velocity_score"), F.col("popularity")))
    return schemas.select_schema(out, schemas.CONTENT_VELOCITY)


def catalog_engagement(silver: DataFrame, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> DataFrame:
    """Per day, release decade and media type: count, mean popularity, mean rating."""
    year = F.col("release_year")
    kept = silver.filter(year.between(min_year, max_year)).withColumn(
        "release_decade", year - F.pmod(year, F.lit(10)))
    agg = kept.groupBy("snapshot_date", "release_decade", "media_type").agg(
        F.count(F.lit(1)).alias("title_count"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("imdb_rating").alias("avg_imdb_rating"))
    return schemas.select_schema(agg, schemas.CATALOG_ENGAGEMENT)


def metrics(silver: DataFrame, start=None, end=None) -> dict[str, DataFrame]:
    """The five metrics by name; silver should already be materialised."""
    return {
        "trending_tracker": trending_tracker(silver, start, end),
        "genre_performance": genre_performance(in_dates(silver, start, end)),
        "network_scorecard": network_scorecard(in_dates(silver, start, end)),
        "content_velocity": content_velocity(silver, start, end),
        "catalog_engagement": catalog_engagement(in_dates(silver, start, end)),
    }


def row_counts_per_date(dates: DataFrame, tables: dict[str, DataFrame], name_col: str) -> DataFrame:
    """Rows per (date, table) for every given date and table; 0 when a table has none."""
    counts = None
    for name, df in tables.items():
        c = (df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("row_count"))
               .withColumn(name_col, F.lit(name)))
        counts = c if counts is None else counts.unionByName(c)
    grid = dates.select("snapshot_date",
                        F.explode(F.array(*[F.lit(n) for n in tables])).alias(name_col))
    return (grid.join(counts, ["snapshot_date", name_col], "left")
                .select("snapshot_date", name_col,
                        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))


def gold_summary(silver: DataFrame, built: dict[str, DataFrame]) -> DataFrame:
    dates = silver.select("snapshot_date").distinct()
    return row_counts_per_date(dates, built, "metric")


def trend_direction_counts(tracker: DataFrame) -> DataFrame:
    return (tracker.groupBy("snapshot_date", "trend_direction")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("titles")))


def daily_popularity_rank(silver: DataFrame) -> DataFrame:
    """Position of every title within its day by popularity (desc, nulls last, then id)."""
    rows = silver.select("snapshot_date", "tmdb_id", "popularity")
    ranked = rank_within_groups(rows, ["snapshot_date"],
                                [F.col("popularity").desc_nulls_last(), F.col("tmdb_id").asc()],
                                "popularity_rank")
    return ranked.select("snapshot_date", "tmdb_id", "popularity",
                         F.col("popularity_rank").cast("bigint"))


def trending_streaks(silver: DataFrame) -> DataFrame:
    runs = consecutive_day_runs(silver, "tmdb_id", "snapshot_date")
    return runs.select("tmdb_id", "streak_start", "streak_end", F.col("days").cast("bigint"))


def title_trend_summary(silver: DataFrame) -> DataFrame:
    """Per title: first and last day, days present, peak popularity and its first day."""
    neg_day = -F.unix_date(F.col("snapshot_date"))
    agg = silver.groupBy("tmdb_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("days_present"),
        F.max(F.struct(F.col("popularity"), neg_day.alias("d"))).alias("_peak"),
        F.max_by(F.struct("title", "media_type"), F.col("snapshot_date")).alias("_last"))
    peak = F.col("_peak.popularity")
    return agg.select(
        "tmdb_id", "first_date", "last_date", "days_present",
        peak.alias("peak_popularity"),
        F.when(peak.isNotNull(), F.date_from_unix_date(-F.col("_peak.d"))).alias("peak_date"),
        F.col("_last.title").alias("last_title"),
        F.col("_last.media_type").alias("last_media_type"))


# From landed tables.

def silver_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(silver_plans.silver_from_landed(spark, data_dir))


def trending_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows carrying only trending fields, for metrics that need no details or ratings."""
    t = silver_plans.trending_from_landed(spark, data_dir)
    return t.filter(F.col("title").isNotNull())


def build_trending_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_tracker(trending_silver(spark, data_dir))


def build_genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_performance(silver_plans.silver_from_landed(spark, data_dir))


def build_network_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_scorecard(silver_plans.silver_from_landed(spark, data_dir))


def build_content_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_velocity(trending_silver(spark, data_dir))


def build_catalog_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_engagement(silver_plans.silver_from_landed(spark, data_dir))


def build_trend_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_direction_counts(build_trending_tracker(spark, data_dir))


def build_daily_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_popularity_rank(trending_silver(spark, data_dir))


def build_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_streaks(trending_silver(spark, data_dir))


def build_title_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_trend_summary(trending_silver(spark, data_dir))


def build_gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the five metrics, then count each one's rows per snapshot day."""
    silver = silver_materialized(spark, data_dir)
    root = new_run_dir(spark, "gold")
    dates = [r[0] for r in silver.select("snapshot_date").distinct().collect()]
    stored = {}
    for name, df in metrics(silver).items():
        path = f"{root}/{name}"
        storage.replace_dates(spark, df, path, schemas.METRIC_SCHEMAS[name], dates,
                              table_name=name, keys=schemas.KEYS[name])
        stored[name] = storage.read_dated(spark, path, schemas.METRIC_SCHEMAS[name])
    return gold_summary(silver, stored)
