"""Silver: the daily title snapshot, one row per (snapshot_date, tmdb_id).

Trending and details count on the UTC day they were ingested; ratings are the
newest ever landed. The newest trending row of a title on a day wins, and only
then are rows with a null id or title dropped. Details join on (day, id) and
ratings on the IMDb id; both joins are left joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas, storage
from marquee.functions import json as J
from marquee.functions.text import leading_year
from marquee.operators.latest import latest_per_key, tie_break
from marquee.operators.optional_key import left_join_optional
from marquee.plans import bronze
from marquee.workspace import materialize, new_run_dir

TRENDING_COLUMNS = ["snapshot_date", "tmdb_id", "media_type", "title", "popularity",
                    "vote_average", "vote_count", "release_date"]
DETAIL_COLUMNS = ["snapshot_date", "tmdb_id", "media_type", "imdb_id", "runtime", "revenue",
                  "budget", "genres", "networks"]


def with_snapshot_date(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", F.to_date(F.col("ingested_at")))


def latest_trending(bronze_trending: DataFrame) -> DataFrame:
    """Newest trending row per title and ingest day; ties on the other columns."""
    rows = with_snapshot_date(bronze_trending).filter(F.col("tmdb_id").isNotNull())
    order = [F.col("ingested_at").desc()] + tie_break(TRENDING_COLUMNS[2:])
    return latest_per_key(rows, ["snapshot_date", "tmdb_id"], order).select(*TRENDING_COLUMNS)


def latest_details(bronze_details: DataFrame) -> DataFrame:
    """Newest detail row per title and ingest day; details never carry over to another day."""
    rows = with_snapshot_date(bronze_details).filter(F.col("tmdb_id").isNotNull())
    order = [F.col("ingested_at").desc()] + tie_break(DETAIL_COLUMNS[2:])
    return latest_per_key(rows, ["snapshot_date", "tmdb_id"], order).select(*DETAIL_COLUMNS)


def latest_ratings(bronze_ratings: DataFrame) -> DataFrame:
    """Newest rating per IMDb id over all drops; a late re-landing wins."""
    rows = bronze_ratings.filter(F.col("tconst").isNotNull())
    order = [F.col("ingested_at").desc()] + tie_break(["average_rating", "num_votes"])
    return latest_per_key(rows, ["tconst"], order).select("tconst", "average_rating", "num_votes")


def rating_drift(bronze_ratings: DataFrame) -> DataFrame:
    """Titles whose rating or vote count changed since their previous ratings drop.

    A drop is one ingest time; repeated lines of a title within a drop collapse
    to one with the same tiebreak as the newest-rating choice. The window runs
    per title over its drops, one row per drop.
    """
    rows = bronze_ratings.filter(F.col("tconst").isNotNull())
    per_drop = latest_per_key(rows, ["tconst", "ingested_at"], tie_break(["average_rating", "num_votes"]))
    w = Window.partitionBy("tconst").orderBy("ingested_at")
    lagged = (per_drop
              .withColumn("previous_landed_at", F.lag("ingested_at").over(w))
              .withColumn("previous_rating", F.lag("average_rating").over(w))
              .withColumn("previous_votes", F.lag("num_votes").over(w)))
    changed = lagged.filter(F.col("previous_landed_at").isNotNull() & (
        ~F.col("average_rating").eqNullSafe(F.col("previous_rating"))
        | ~F.col("num_votes").eqNullSafe(F.col("previous_votes"))))
    return changed.select(
        F.col("ingested_at").alias("landed_at"), "tconst", "previous_landed_at",
        "previous_rating", "average_rating", "previous_votes", "num_votes",
        (F.col("average_rating") - F.col("previous_rating")).alias("rating_change"),
        (F.col("num_votes") - F.col("previous_votes")).alias("vote_change"))


def genre_names(details: DataFrame) -> DataFrame:
    return details.select("snapshot_date", "tmdb_id", J.tag_names(F.col("genres")).alias("genre_names"))


def network_names(details: DataFrame) -> DataFrame:
    return details.select("snapshot_date", "tmdb_id",
                          J.tag_names(F.col("networks")).alias("network_names"))


def release_year(trending: DataFrame) -> DataFrame:
    return trending.select("snapshot_date", "tmdb_id",
                           leading_year(F.col("release_date")).alias("release_year"))


def silver_titles(trending: DataFrame, details: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join the day's latest trending and details rows with the newest ratings.

    ``trending`` and ``details`` are latest_trending and latest_details rows;
    ``ratings`` are bronze ratings rows. Ratings are first cut to the IMDb ids the
    details name, then reduced to the newest per id, so the shuffle and sort of
    the ratings history only carry rows that can match.
    """
    t = trending.filter(F.col("tmdb_id").isNotNull() & F.col("title").isNotNull())
    d = details.select("snapshot_date", "tmdb_id", "imdb_id", "runtime", "revenue", "budget",
                       J.tag_names(F.col("genres")).alias("genre_names"),
                       J.tag_names(F.col("networks")).alias("network_names"))
    needed = details.select(F.col("imdb_id").alias("tconst")).filter(F.col("tconst").isNotNull()).distinct()
    r = latest_ratings(ratings.join(needed, "tconst", "left_semi"))
    td = t.join(d, ["snapshot_date", "tmdb_id"], "left")
    joined = left_join_optional(td, r, "imdb_id", "tconst", ["snapshot_date", "tmdb_id"])
    out = joined.select(
        "snapshot_date", "media_type", "tmdb_id", "imdb_id", "title",
        leading_year(F.col("release_date")).alias("release_year"),
        F.col("runtime").alias("runtime_minutes"),
        F.coalesce(F.col("genre_names"), F.lit("")).alias("genres"),
        F.coalesce(F.col("network_names"), F.lit("")).alias("networks"),
        "popularity",
        F.col("vote_average").alias("tmdb_vote_average"),
        F.col("vote_count").alias("tmdb_vote_count"),
        F.col("average_rating").alias("imdb_rating"),
        F.col("num_votes").alias("imdb_vote_count"),
        "revenue", "budget")
    return schemas.select_schema(out, schemas.SILVER_TITLES)


def silver_coverage(silver: DataFrame, details: DataFrame,
                    min_year: int = 1950, max_year: int = 2025) -> DataFrame:
    """Per snapshot day: titles, and how many lack details, a rating or a usable year."""
    has_d = details.select("snapshot_date", "tmdb_id").withColumn("_has_details", F.lit(True))
    joined = silver.join(has_d, ["snapshot_date", "tmdb_id"], "left")
    year = F.col("release_year")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")
    return joined.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        n(F.col("_has_details").isNull()).alias("without_details"),
        n(F.col("imdb_rating").isNull()).alias("without_rating"),
        n(year.isNull()).alias("year_null"),
        n(year < min_year).alias("year_before_1950"),
        n(year > max_year).alias("year_after_2025"),
        n(~F.coalesce(F.col("media_type").isin("movie", "tv"), F.lit(False))).alias("other_types"))


def namesake_titles(silver: DataFrame) -> DataFrame:
    """Title texts held by two or more ids on one day, with the ids ascending."""
    pairs = silver.select("snapshot_date", "title", "tmdb_id").distinct()
    grouped = pairs.groupBy("snapshot_date", "title").agg(
        F.count(F.lit(1)).cast("bigint").alias("id_count"),
        F.array_sort(F.collect_list("tmdb_id")).alias("_ids"))
    return (grouped.filter(F.col("id_count") >= 2)
            .select("snapshot_date", "title", "id_count",
                    F.array_join(F.transform("_ids", lambda x: x.cast("string")), ",").alias("ids")))


def media_type_collisions(bronze_trending: DataFrame) -> DataFrame:
    """Ids that arrive as both a movie and a show on one day, with their distinct titles."""
    rows = with_snapshot_date(bronze_trending).filter(F.col("tmdb_id").isNotNull())
    per_id = rows.groupBy("snapshot_date", "tmdb_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.max(F.col("media_type") == F.lit("movie")).alias("_movie"),
        F.max(F.col("media_type") == F.lit("tv")).alias("_tv"))
    colliding = per_id.filter(F.col("_movie") & F.col("_tv")).drop("_movie", "_tv")
    titles = (rows.filter(F.col("title").isNotNull())
                  .select("snapshot_date", "tmdb_id", "title").distinct()
                  .join(colliding.select("snapshot_date", "tmdb_id"), ["snapshot_date", "tmdb_id"], "left_semi")
                  .groupBy("snapshot_date", "tmdb_id")
                  .agg(F.array_join(F.array_sort(F.collect_list("title")), "|").alias("titles")))
    return (colliding.join(titles, ["snapshot_date", "tmdb_id"], "left")
            .select("snapshot_date", "tmdb_id", "row_count",
                    F.coalesce(F.col("titles"), F.lit("")).alias("titles")))


# From landed tables.

def trending_from_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_trending(bronze.trending_rows(spark, data_dir))


def details_from_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_details(bronze.details_rows(spark, data_dir))


def landed_latest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Latest trending and latest details rows of the landed feeds, each computed once.

    The latest details feed both the snapshot join and the IMDb ids that cut
    the ratings, so they are materialised.
    """
    trending, detail = bronze.landed_bronze(spark, data_dir)
    return latest_trending(trending), materialize(latest_details(detail))


def silver_from_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    t, d = landed_latest(spark, data_dir)
    return silver_titles(t, d, bronze.ratings_rows(spark, data_dir))


def build_latest_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_from_landed(spark, data_dir)


def build_latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return details_from_landed(spark, data_dir)


def build_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(bronze.ratings_rows(spark, data_dir))


def build_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_drift(bronze.ratings_rows(spark, data_dir))


def build_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_names(details_from_landed(spark, data_dir))


def build_network_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_names(details_from_landed(spark, data_dir))


def build_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_year(trending_from_landed(spark, data_dir))


def build_silver_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the snapshot's keys, store its dates and read them back."""
    path = f"{new_run_dir(spark, 'snapshot')}/silver_titles"
    storage.replace_dates(spark, silver_from_landed(spark, data_dir), path, schemas.SILVER_TITLES, None,
                          table_name="silver_titles", keys=schemas.KEYS["silver_titles"])
    return storage.read_dated(spark, path, schemas.SILVER_TITLES)


def build_silver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t, d = landed_latest(spark, data_dir)
    return silver_coverage(silver_titles(t, d, bronze.ratings_rows(spark, data_dir)), d)


def build_namesake_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return namesake_titles(trending_from_landed(spark, data_dir).filter(F.col("title").isNotNull()))


def build_media_type_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_type_collisions(bronze.trending_rows(spark, data_dir))
