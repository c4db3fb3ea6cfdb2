"""The daily snapshot against the bulk title catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.optional_key import left_join_optional
from marquee.plans import bronze, gold, history
from marquee.plans import silver as silver_plans
from marquee.sources import bulk
from marquee.tables import snapshot_archive, title_basics
from marquee.workspace import materialize


def title_basics_join(silver: DataFrame, basics: DataFrame) -> DataFrame:
    """Every snapshot row with the catalogue's title type, start year and genres, null without a match."""
    wanted = basics.select("tconst", "title_type", "start_year", F.col("genres").alias("imdb_genres"))
    titles = silver.withColumn("_id", F.nullif(F.col("imdb_id"), F.lit("")))
    return left_join_optional(titles, wanted, "_id", "tconst", ["snapshot_date", "tmdb_id"]).drop("_id")


def comparable(title: Column) -> Column:
    return F.lower(F.trim(title))


def title_kind(title_type: Column) -> Column:
    """The feed's media type for a catalogue title type; null for those that the feed doesn't carry."""
    return (F.when(title_type.isin("movie", "tvMovie"), "movie")
             .when(title_type.isin("tvSeries", "tvMiniSeries"), "tv"))


def imdb_link_repair(silver: DataFrame, basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue matches, by title, year and kind, of titles that never had an IMDb id.

    A title with exactly one match takes its id and newest rating. The catalogue is
    counted per (kind, year, title) first, so the join meets one row per title.
    """
    per_title = silver.groupBy("tmdb_id").agg(
        F.max_by(F.struct("title", "media_type", "release_year"), "snapshot_date").alias("_last"),
        F.max(F.coalesce(F.col("imdb_id"), F.lit("")) != "").alias("_linked"))
    unlinked = (per_title.filter(~F.col("_linked")).select("tmdb_id", "_last.*")
                .filter(F.col("media_type").isin("movie", "tv")))

    names = F.array_distinct(F.array(comparable(F.col("primary_title")), comparable(F.col("original_title"))))
    by_name = (basics.select("tconst", title_kind(F.col("title_type")).alias("media_type"), F.col("start_year").alias("_year"),
                             F.explode(names).alias("_name"))
               .filter(F.col("_name") != "")
               .groupBy("media_type", "_year", "_name")
               .agg(F.count(F.lit(1)).alias("candidates"), F.min("tconst").alias("_tconst")))
    matched = materialize(
        unlinked.withColumn("_year", F.col("release_year").cast("string"))
        .withColumn("_name", comparable(F.col("title")))
        .join(by_name, ["media_type", "_year", "_name"], "left")
        .select("tmdb_id", "title", "media_type", "release_year",
                F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
                F.when(F.col("candidates") == 1, F.col("_tconst")).alias("imdb_id")))

    found = matched.select(F.col("imdb_id").alias("tconst")).filter("tconst IS NOT NULL").distinct()
    newest = silver_plans.latest_ratings(ratings.join(found, "tconst", "left_semi"))
    rated = left_join_optional(matched, newest, "imdb_id", "tconst", ["tmdb_id"])
    return rated.select("tmdb_id", "title", "media_type", "release_year", "candidates", "imdb_id",
                        F.col("average_rating").alias("imdb_rating"), F.col("num_votes").alias("imdb_vote_count"))


def catalog_reach(basics: DataFrame, newest_ratings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per title type and release decade: the catalogue's titles, the share that ever trended, and how both kinds are rated.

    A start year that isn't a number of up to four digits gives a null decade.
    """
    seen = snapshots.select(F.col("imdb_id").alias("tconst")).filter("tconst IS NOT NULL").distinct().withColumn("_seen", F.lit(True))
    year = F.when(F.col("start_year").rlike(r"^[0-9]{1,4}\z"), F.col("start_year")).cast("int")
    titles = (basics.select("tconst", "title_type", (year - year % 10).alias("release_decade"))
              .join(seen, "tconst", "left").join(newest_ratings.select("tconst", "average_rating"), "tconst", "left"))
    trended = F.coalesce("_seen", F.lit(False))
    return titles.groupBy("title_type", "release_decade").agg(
        F.count("*").alias("titles"), F.count_if(trended).alias("trended"),
        (F.count_if(trended) / F.count("*")).alias("share_trended"),
        F.avg(F.when(trended, F.col("average_rating"))).alias("rating_trended"),
        F.avg(F.when(~trended, F.col("average_rating"))).alias("rating_rest"))


# From landed tables.

def build_title_basics_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return title_basics_join(silver_plans.silver_from_landed(spark, data_dir),
                             bulk.title_basics_scan(title_basics(spark, data_dir)))


def build_imdb_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return imdb_link_repair(silver_plans.silver_from_landed(spark, data_dir),
                            bulk.title_basics_scan(title_basics(spark, data_dir)),
                            bronze.ratings_rows(spark, data_dir))


def build_catalog_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = history.history_merge(gold.silver_materialized(spark, data_dir), snapshot_archive(spark, data_dir))
    return catalog_reach(bulk.title_basics_scan(title_basics(spark, data_dir)),
                         silver_plans.latest_ratings(bronze.ratings_rows(spark, data_dir)), snapshots)
