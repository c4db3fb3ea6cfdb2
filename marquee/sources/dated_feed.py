"""The landed feed by date, so that a run of some days opens only the files of those days.

A folder holds ``trending_pages`` and ``detail_responses``, partitioned by
``feed_date``, and ``fetch_dates``: on which dates rows of each fetch lie. A
page's date is the day on which it landed. A response carries no time; it takes
the first known day of its fetch, or none if it landed before any page did.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, tables

FOLDER = "feed_by_date"
FEED_DATE = "feed_date"
TABLES = {"trending_pages": schemas.TRENDING_PAGES, "detail_responses": schemas.DETAIL_RESPONSES}
FETCH_DATES = f"table_name string, fetch_id string, {FEED_DATE} date"


def is_dated(spark: SparkSession, data_dir: str) -> bool:
    """True if the folder of landed tables keeps its feed by date."""
    return tables.path_exists(spark, f"{data_dir.rstrip('/')}/{FOLDER}/fetch_dates")


def fetch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FETCH_DATES).parquet(f"{data_dir.rstrip('/')}/{FOLDER}/fetch_dates")


def land_feed(pages: DataFrame, responses: DataFrame, data_dir: str) -> None:
    """Append newly landed pages and responses to the dated feed of a folder of landed tables.

    The dates are stored before the rows: if a call stops halfway and is
    repeated, some landings are stored twice, which every reader of the feed expects.
    """
    spark, folder = pages.sparkSession, f"{data_dir.rstrip('/')}/{FOLDER}"

    def append(name: str, rows: DataFrame) -> None:
        dates = rows.select(F.lit(name).alias("table_name"), "fetch_id", FEED_DATE).distinct()
        dates.write.mode("append").parquet(f"{folder}/fetch_dates")
        rows.hint("rebalance", F.col(FEED_DATE)).write.mode("append").partitionBy(FEED_DATE).parquet(f"{folder}/{name}")

    append("trending_pages", pages.withColumn(FEED_DATE, F.to_date("ingested_at")))
    first = (fetch_dates(spark, data_dir).filter("table_name = 'trending_pages'")
             .groupBy("fetch_id").agg(F.min(FEED_DATE).alias(FEED_DATE)))
    append("detail_responses", responses.join(first, "fetch_id", "left"))


def read_feed(spark: SparkSession, data_dir: str, needed: Callable[[Column], Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Pages of the fetches with a page on a date that ``needed`` holds for, whole; None takes all fetches.

    With them come the responses on the dates of those fetches, which may hold other fetches' responses.
    """
    known = fetch_dates(spark, data_dir)
    if needed is not None:
        fetches = known.filter((F.col("table_name") == "trending_pages") & needed(F.col(FEED_DATE))).select("fetch_id").distinct()
        # At most one row per table and calendar day comes to the driver.
        lie = known.join(fetches, "fetch_id", "left_semi").select("table_name", FEED_DATE).distinct().collect()
    found = []
    for name, schema in TABLES.items():
        rows = tables.read_written(spark, f"{data_dir.rstrip('/')}/{FOLDER}/{name}", schema, f"{FEED_DATE} date")
        if needed is not None:
            days = [r[FEED_DATE] for r in lie if r.table_name == name]
            held = F.col(FEED_DATE).isin([d for d in days if d is not None])
            rows = rows.filter(held | F.col(FEED_DATE).isNull() if None in days else held)
            if name == "trending_pages":
                rows = rows.join(fetches, "fetch_id", "left_semi")
        found.append(tables.spread(schemas.select_schema(rows, schema)))
    return tuple(found)
