"""How many distinct titles trended in any range of days, from one small stored summary per day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from marquee import storage
from marquee.plans import bronze
from marquee.workspace import new_run_dir

SUMMARIES = StructType([StructField("ingest_date", DateType()), StructField("titles", BinaryType())])
# 2 ** 14 registers: a standard error of about 0.7%, whatever the range.
SKETCH_SIZE = 14


def store_daily_titles(spark: SparkSession, bronze_trending: DataFrame, path: str, dates: Iterable | None = None) -> None:
    """Store a sketch of the titles of each ingest date (None: all in the rows); other stored dates are untouched."""
    per_day = bronze_trending.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.hll_sketch_agg("tmdb_id", F.lit(SKETCH_SIZE)).alias("titles"))
    storage.replace_dates(spark, per_day, path, SUMMARIES, dates, date_col="ingest_date")


def distinct_titles_by_range(summaries: DataFrame) -> DataFrame:
    """Estimated distinct titles for every pair of stored dates, the first not after the last.

    Each summary is dealt out to the ranges that begin on or before its date;
    there, one running union gives the answers for all ends of the range.
    """
    # Calendar days only.
    dates = sorted(row[0] for row in summaries.select("ingest_date").collect())
    begins = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda day: day <= F.col("ingest_date"))
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    return (summaries.select(F.explode(begins).alias("from_date"), F.col("ingest_date").alias("to_date"), "titles")
            .select("from_date", "to_date", F.count("*").over(so_far).alias("days"),
                    F.hll_sketch_estimate(F.hll_union_agg("titles").over(so_far)).alias("distinct_titles")))


def build_distinct_titles_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'reach')}/daily_titles"
    store_daily_titles(spark, bronze.trending_rows(spark, data_dir), path)
    return distinct_titles_by_range(storage.read_dated(spark, path, SUMMARIES, "ingest_date"))
