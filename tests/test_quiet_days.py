"""Jobs over inputs that leave a table without rows: its folder then has no data files."""

import datetime as dt

import pytest

from helpers import T0, movie, page_body, pages_df, responses_df
from marquee import schemas, storage
from marquee.plans import refresh
from marquee.streaming.jobs import DetailsStream, TrendingStream


@pytest.fixture
def landed(spark, tmp_path):
    """A folder where one title landed and its lookup failed."""
    pages_df(spark, [("f", T0, page_body(1, [movie(1)], 1))]).write.parquet(f"{tmp_path}/trending_pages.parquet")
    responses_df(spark, [("f", "/movie/1", 503, None)]).write.parquet(f"{tmp_path}/detail_responses.parquet")
    spark.createDataFrame([], schemas.TITLE_BASICS_TEXT).write.parquet(f"{tmp_path}/title_basics.parquet")
    spark.createDataFrame([], schemas.TITLE_RATINGS_TEXT).write.parquet(f"{tmp_path}/title_ratings.parquet")
    return str(tmp_path)


def test_refresh_when_every_lookup_failed(spark, landed):
    counts = {r.table_name: r.row_count for r in refresh.daily_refresh(spark, landed, f"{landed}/warehouse").collect()}
    assert counts["silver_titles"] == counts["trending_tracker"] == 1


def test_resumed_run_rebuilds_missing_days_once(spark, landed):
    first = refresh.resume_refresh(spark, landed, f"{landed}/resumed").collect()
    assert {r.table_name for r in first if r.row_count} == {
        "silver_titles", "trending_tracker", "content_velocity", "catalog_engagement"}
    assert refresh.resume_refresh(spark, landed, f"{landed}/resumed").count() == 0


def test_one_day_run_lands_that_day_and_the_day_before(spark, landed):
    late = T0 + dt.timedelta(days=3)
    pages_df(spark, [("g", late, page_body(1, [movie(1)], 1))]).write.mode("append").parquet(
        f"{landed}/trending_pages.parquet")
    refresh.daily_refresh(spark, landed, f"{landed}/one", late.date(), late.date()).collect()
    assert [r.ingested_at for r in refresh.read_bronze(spark, f"{landed}/one", "bronze_trending").collect()] == [late]


def test_all_key_violations_are_listed(spark):
    twice = spark.range(6).selectExpr("id as tmdb_id", "date'2026-10-01' as snapshot_date")
    with pytest.raises(storage.KeyViolation, match="6 duplicate"):
        storage.check_keys(twice.union(twice), "t", ["snapshot_date", "tmdb_id"])


def test_details_stream_that_starts_with_one_side_only(spark, tmp_path):
    pages = pages_df(spark, [("f", T0, page_body(1, [movie(1)], 1))])
    responses = responses_df(spark, [("f", "/movie/1", 200, '{"id": 1}')])
    for first, then in (((pages, responses.limit(0)), (pages.limit(0), responses)),
                        ((pages.limit(0), responses), (pages, responses.limit(0)))):
        stream = DetailsStream(spark, f"{tmp_path}/{len(list(tmp_path.iterdir()))}")
        stream.handle(stream.combined(*first), 0)
        assert stream.bronze_rows().count() == 0
        stream.handle(stream.combined(*then), 1)
        assert stream.bronze_rows().count() == 1


def test_trending_stream_without_any_usable_page(spark, tmp_path):
    stream = TrendingStream(spark, str(tmp_path))
    stream.handle(pages_df(spark, [("f", T0, "{cut off")]), 0)
    assert stream.bronze_rows().count() == 0
