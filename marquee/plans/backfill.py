"""Past days as they looked then: the snapshot and its metrics with the ratings known on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from marquee import schemas, storage
from marquee.operators.as_of import join_as_of
from marquee.operators.latest import latest_per_key, tie_break
from marquee.plans import bronze, gold
from marquee.workspace import materialize, new_run_dir

BACKFILLED = StructType(schemas.SILVER_TITLES.fields + [StructField("rating_landed_at", TimestampNTZType())])
# The metrics that a rating changes.
RATED_METRICS = ("genre_performance", "network_scorecard", "catalog_engagement")


def ratings_as_of(silver: DataFrame, bronze_ratings: DataFrame) -> DataFrame:
    """Silver rows with the newest rating that had landed by the end of their day, and when it landed.

    A rating never expires, and a newest one without values counts as it is.
    Later landings change no earlier day.
    """
    needed = silver.select(F.col("imdb_id").alias("tconst")).filter("tconst IS NOT NULL").distinct()
    landed = bronze_ratings.join(needed, "tconst", "left_semi").withColumn("snapshot_date", F.to_date("ingested_at"))
    order = [F.col("ingested_at").desc()] + tie_break(["average_rating", "num_votes"])
    states = latest_per_key(landed, ["tconst", "snapshot_date"], order).select(
        F.col("tconst").alias("imdb_id"), "snapshot_date", "average_rating", "num_votes", "ingested_at")
    rated = join_as_of(silver, states, "imdb_id", "snapshot_date")
    return schemas.select_schema(
        rated.withColumns({"imdb_rating": F.col("state.average_rating"), "imdb_vote_count": F.col("state.num_votes"),
                           "rating_landed_at": F.col("state.ingested_at")}), BACKFILLED)


def backfill_ratings(spark: SparkSession, silver: DataFrame, bronze_ratings: DataFrame, warehouse: str) -> DataFrame:
    """Replace the warehouse's snapshot days and their rating metrics by ones with the ratings of the day; returns the snapshot.

    Keys are checked before anything is written. Running it again changes nothing.
    """
    path = f"{warehouse}/silver_titles_as_of"
    backfilled = materialize(ratings_as_of(silver, bronze_ratings))
    storage.replace_dates(spark, backfilled, path, BACKFILLED, None, table_name="silver_titles", keys=schemas.KEYS["silver_titles"])
    # Days only, also those on which a metric has no rows left.
    days = [row[0] for row in backfilled.select("snapshot_date").distinct().collect()]
    built = gold.metrics(backfilled)
    for name in RATED_METRICS:
        storage.replace_dates(spark, built[name], f"{warehouse}/{name}", schemas.METRIC_SCHEMAS[name], days,
                              table_name=name, keys=schemas.KEYS[name])
    return storage.read_dated(spark, path, BACKFILLED)


def build_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_ratings(spark, gold.silver_materialized(spark, data_dir), bronze.ratings_rows(spark, data_dir),
                            new_run_dir(spark, "backfill"))
