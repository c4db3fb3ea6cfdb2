"""Bulk title catalogue and ratings drops.

Both arrive as tab-separated text with '\\N' for a missing value. They are read
as text with quoting off, so an unmatched quote stays part of its field, and
converted column by column with built-in expressions. A gzipped file is read by
one task, so land it as Parquet once and run the scans over the Parquet copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.text import plain_double, plain_long, tsv_field

# Title types the job keeps: films and series, not episodes, shorts or games.
KEPT_TITLE_TYPES = ("movie", "tvSeries", "tvMiniSeries", "tvMovie")

_BASICS_COLUMNS = {
    "tconst": "tconst", "titleType": "title_type", "primaryTitle": "primary_title",
    "originalTitle": "original_title", "isAdult": "is_adult", "startYear": "start_year",
    "endYear": "end_year", "runtimeMinutes": "runtime_minutes", "genres": "genres",
}


def read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a tab-separated file (optionally gzipped) with a header, every field as text."""
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", True).option("quote", "")
            .option("mode", "PERMISSIVE").csv(path))


def title_basics_scan(basics: DataFrame) -> DataFrame:
    """Kept title types, every column text, '\\N' and '' as null."""
    kept = basics.filter(F.col("titleType").isin(*KEPT_TITLE_TYPES))
    return kept.select([tsv_field(F.col(src)).alias(dst) for src, dst in _BASICS_COLUMNS.items()])


def title_ratings_scan(ratings: DataFrame) -> DataFrame:
    """Typed ratings: a value that is not a plain number becomes null; no trimming."""
    return ratings.select(
        "landed_at", "tconst",
        plain_double(F.col("averageRating")).alias("average_rating"),
        plain_long(F.col("numVotes")).alias("num_votes"))


def ratings_file_with_landing(spark: SparkSession, path: str, landed_at) -> DataFrame:
    """A ratings TSV drop stamped with the time it landed, shaped like the ratings table."""
    raw = read_tsv(spark, path, schemas.RATINGS_TSV)
    return raw.select(F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"), "*")
