"""Bronze tables are append-only: landing the same rows again stores them again."""

import datetime as dt

from compare import normalised_rows
from helpers import T0, movie, page_body, pages_df, responses_df

from marquee import schemas
from marquee.plans import bronze
from marquee.sources import bulk
from marquee.workspace import new_run_dir


def landed(spark):
    """One row for each bronze table, and a ratings file with unreadable numbers and a repeated line."""
    pages = pages_df(spark, [("f", T0, page_body(1, [movie(7, "Up")], 1))])
    responses = responses_df(spark, [("f", "/movie/7", 200, '{"id": 7, "runtime": 90}')])
    trending, details = bronze.feed_bronze(pages, responses)
    basics = spark.createDataFrame([("tt7", "movie", "Up", "Up", "0", "2009", "\\N", "96", "\\N"), ("tt8", "short", *["x"] * 7)], schemas.TITLE_BASICS_TEXT)
    lines = [("tt7", "8.3", "100"), ("tt7", "8.3", "100"), ("tt8", "\\N", ""), ("tt9", " 7", "1e3")]
    ratings = spark.createDataFrame([(T0, *line) for line in lines], schemas.TITLE_RATINGS_TEXT)
    return {"bronze_trending": trending, "bronze_details": details, "bronze_basics": bronze.bronze_basics(bulk.title_basics_scan(basics)),
            "bronze_ratings": bronze.bronze_ratings(bulk.title_ratings_scan(ratings))}


def test_a_second_landing_stores_every_row_again(spark):
    root = new_run_dir(spark, "test")
    for name, rows in landed(spark).items():
        once = normalised_rows(rows.columns, map(tuple, bronze.append_bronze(rows, f"{root}/{name}").collect()))
        twice = normalised_rows(rows.columns, map(tuple, bronze.append_bronze(rows, f"{root}/{name}").collect()))
        assert once and twice == once + once, name


def test_ratings_that_are_no_plain_numbers_are_null(spark):
    rows = sorted((r.tconst, r.average_rating, r.num_votes) for r in landed(spark)["bronze_ratings"].collect())
    assert rows == [("tt7", 8.3, 100), ("tt7", 8.3, 100), ("tt8", None, None), ("tt9", None, None)]
    assert all(r.ingested_at == dt.datetime(2026, 10, 1, 8) for r in landed(spark)["bronze_ratings"].collect())
