"""Bronze: normalised, append-only copies of the landed inputs.

Each bronze row is stamped with its ingest time and a source name and keeps the
raw payload. Movie and show field names are unified with the feed's fallback
rule: the first field unless it is null or '', else the second one as it is.
Array fields keep their JSON text: '[]' when the key is absent, 'null' when null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, storage, tables
from marquee.functions import json as J
from marquee.sources import bulk, details, feed
from marquee.workspace import materialize, new_run_dir

# Source names stamped on each bronze table.
TRENDING_SOURCE = "tmdb_trending"
DETAILS_SOURCE = "tmdb_details"
BASICS_SOURCE = "imdb_basics"
RATINGS_SOURCE = "imdb_ratings"

# Partition column of the bronze tables.
INGEST_DATE = "ingest_date"

# Run time stamped on the catalogue when the caller gives none.
DEFAULT_RUN_AT = dt.datetime(2026, 10, 1, 6, 0, 0)


def bronze_trending(flat: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One bronze row per flattened feed record; ``carry`` columns are kept in front."""
    if "_rec" not in flat.columns:
        flat = flat.withColumn("_rec", J.parse(F.col("record"), schemas.TRENDING_RECORD))
    rec = F.col("_rec")
    media = F.when(rec["media_type"].isNull(), F.lit("unknown")).otherwise(J.variant_text(rec["media_type"]))
    return flat.select(
        *carry,
        F.col("ingested_at"),
        F.lit(TRENDING_SOURCE).alias("source"),
        media.alias("media_type"),
        J.as_long(F.col("_rec.id")).alias("tmdb_id"),
        J.first_or_fallback(F.col("_rec.title"), F.col("_rec.name")).alias("title"),
        J.first_or_fallback(F.col("_rec.original_title"), F.col("_rec.original_name")).alias("original_title"),
        F.col("_rec.overview").alias("overview"),
        J.nan_to_null(J.as_double(F.col("_rec.popularity"))).alias("popularity"),
        J.as_double(F.col("_rec.vote_average")).alias("vote_average"),
        J.as_long(F.col("_rec.vote_count")).alias("vote_count"),
        J.first_or_fallback(F.col("_rec.release_date"), F.col("_rec.first_air_date")).alias("release_date"),
        J.json_text_or_empty_array(F.col("_rec.genre_ids")).alias("genre_ids"),
        J.element_text(F.col("record")).alias("raw_json"),
    )


def bronze_details(attached: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One bronze row per attached detail response; ``carry`` columns are kept in front."""
    body = J.parse(F.col("body"), schemas.DETAIL_PAYLOAD)
    runtime = J.as_int(F.col("_d.runtime"))
    episodes = F.try_variant_get(F.col("_d.episode_run_time"), "$[0]", "int")
    runtime = F.when(runtime.isNull() | (runtime == 0), episodes).otherwise(runtime)
    return attached.withColumn("_d", body).select(
        *carry,
        F.col("ingested_at"),
        F.lit(DETAILS_SOURCE).alias("source"),
        F.col("media_type"),
        J.as_long(F.col("_d.id")).alias("tmdb_id"),
        F.try_variant_get(F.col("_d.external_ids"), "$.imdb_id", "string").alias("imdb_id"),
        runtime.alias("runtime"),
        J.as_long(F.col("_d.revenue")).alias("revenue"),
        J.as_long(F.col("_d.budget")).alias("budget"),
        J.json_text_or_empty_array(F.col("_d.genres")).alias("genres"),
        J.json_text_or_empty_array(F.col("_d.networks")).alias("networks"),
        F.col("body").alias("raw_json"),
    )


def bronze_basics(scan: DataFrame, run_at=DEFAULT_RUN_AT) -> DataFrame:
    """The scanned catalogue stamped with the run time; nothing downstream reads it."""
    return scan.select(F.lit(run_at).cast("timestamp_ntz").alias("ingested_at"),
                       F.lit(BASICS_SOURCE).alias("source"), "*")


def bronze_ratings(scan: DataFrame) -> DataFrame:
    """Scanned ratings stamped with their drop time."""
    return scan.select(F.col("landed_at").alias("ingested_at"),
                       F.lit(RATINGS_SOURCE).alias("source"),
                       "tconst", "average_rating", "num_votes")


# Landed tables to bronze rows.

TRENDING_COLUMNS = [f.name for f in schemas.BRONZE_TRENDING.fields]


def feed_records(pages: DataFrame) -> DataFrame:
    """Flattened records parsed once: bronze trending columns plus what a details lookup needs.

    Plans that need both the bronze trending rows and the details worklist
    materialise this once, so the pages are scanned and chosen a single time.
    """
    flat = feed.flatten_pages(pages, parse_records=True)
    flat = flat.withColumn("_lookup_type", feed.lookup_type(F.col("_rec")))
    return bronze_trending(flat, carry=("fetch_id", "page", "position", "_lookup_type"))


def trending_of(records: DataFrame) -> DataFrame:
    return records.select(*TRENDING_COLUMNS)


def details_of(records: DataFrame, responses: DataFrame) -> DataFrame:
    return bronze_details(details.detail_responses_attach(feed.detail_worklist(records), responses))


def trending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_of(feed_records(tables.trending_pages(spark, data_dir)))


def worklist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.detail_worklist(feed_records(tables.trending_pages(spark, data_dir)))


def attached_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return details.detail_responses_attach(worklist_rows(spark, data_dir),
                                           tables.detail_responses(spark, data_dir))


def details_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_details(attached_rows(spark, data_dir))


def feed_bronze(pages: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze trending and details rows of landed pages and responses, the pages parsed once."""
    records = materialize(feed_records(pages))
    return trending_of(records), details_of(records, responses)


def dated_details(records: DataFrame, responses: DataFrame, fetch_days: DataFrame) -> DataFrame:
    """Bronze details rows of the fetches in ``fetch_days``, those of a day together."""
    return bronze_details(details.attach_by_day(feed.detail_worklist(records), responses, fetch_days))


def landed_bronze(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return feed_bronze(tables.trending_pages(spark, data_dir), tables.detail_responses(spark, data_dir))


def basics_rows(spark: SparkSession, data_dir: str, run_at=DEFAULT_RUN_AT) -> DataFrame:
    return bronze_basics(bulk.title_basics_scan(tables.title_basics(spark, data_dir)), run_at)


def ratings_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_ratings(bulk.title_ratings_scan(tables.title_ratings(spark, data_dir)))


def bronze_duplicate_audit(trending: DataFrame, detail: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rows, distinct rows (raw payload ignored, null equal to null) and repeats per table and day."""
    def audit(df: DataFrame, name: str) -> DataFrame:
        cols = [c for c in df.columns if c != "raw_json"]
        per_row = (df.select(*cols).withColumn("ingest_date", F.to_date("ingested_at"))
                     .groupBy("ingest_date", *cols).agg(F.count(F.lit(1)).alias("_copies")))
        per_day = per_row.groupBy("ingest_date").agg(
            F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        return per_day.select(
            F.lit(name).alias("table_name"), "ingest_date",
            F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"),
            (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"))
    return (audit(trending, "bronze_trending")
            .unionByName(audit(detail, "bronze_details"))
            .unionByName(audit(ratings, "bronze_ratings")))


# Queries over the landed tables.

def append_bronze(rows: DataFrame, path: str) -> DataFrame:
    """Append rows to the bronze table at ``path``, by ingest date, and read the table back."""
    storage.append_partitioned(rows, path, INGEST_DATE, "ingested_at")
    return tables.read_written(rows.sparkSession, path, rows.schema, f"{INGEST_DATE} date").select(*rows.columns)


def build_bronze_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_bronze(trending_rows(spark, data_dir), f"{new_run_dir(spark, 'bronze')}/bronze_trending")


def build_bronze_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_bronze(details_rows(spark, data_dir), f"{new_run_dir(spark, 'bronze')}/bronze_details")


def build_bronze_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_bronze(basics_rows(spark, data_dir), f"{new_run_dir(spark, 'bronze')}/bronze_basics")


def build_bronze_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_bronze(ratings_rows(spark, data_dir), f"{new_run_dir(spark, 'bronze')}/bronze_ratings")


def build_bronze_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    trending, detail = landed_bronze(spark, data_dir)
    return bronze_duplicate_audit(trending, detail, ratings_rows(spark, data_dir))


def build_trending_pages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.trending_pages_flatten(tables.trending_pages(spark, data_dir))


def build_detail_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist_rows(spark, data_dir)


def build_detail_responses_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached_rows(spark, data_dir)


def build_title_basics_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk.title_basics_scan(tables.title_basics(spark, data_dir))


def build_title_ratings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk.title_ratings_scan(tables.title_ratings(spark, data_dir))
