"""Bronze normalisation of feed records and detail payloads."""

import json

from helpers import T0, page_body, pages_df
from marquee.plans import bronze
from marquee.sources import feed


def bronze_rows(spark, records):
    flat = feed.trending_pages_flatten(pages_df(spark, [("f", T0, page_body(1, records, total_pages=1))]))
    return bronze.bronze_trending(flat).orderBy("tmdb_id").collect()


def test_title_falls_back_to_name_and_type_defaults(spark):
    recs = [{"id": 1, "title": "", "name": "X", "popularity": 1.0},
            {"id": 2, "media_type": None, "title": "Y", "genre_ids": None},
            {"id": 3, "media_type": "tv", "name": "Z", "first_air_date": "2001-02-03", "original_name": "Zo"}]
    r1, r2, r3 = bronze_rows(spark, recs)
    assert (r1.title, r1.media_type, r1.genre_ids) == ("X", "unknown", "[]")
    assert (r2.title, r2.media_type, r2.genre_ids) == ("Y", None, "null")
    assert (r3.title, r3.original_title, r3.release_date) == ("Z", "Zo", "2001-02-03")
    assert r1.source == "tmdb_trending" and r1.ingested_at == T0


def test_nan_popularity_is_null_and_raw_json_keeps_the_record(spark):
    body = '{"page": 1, "total_pages": 1, "results": [{"id": 4, "title": "N", "popularity": NaN}]}'
    flat = feed.trending_pages_flatten(pages_df(spark, [("f", T0, body)]))
    row = bronze.bronze_trending(flat).collect()[0]
    assert row.popularity is None
    assert row.raw_json == '{"id":4,"title":"N","popularity":NaN}'


def test_blank_padded_and_unicode_titles_are_kept(spark):
    (row,) = bronze_rows(spark, [{"id": 9, "title": "  Été ", "media_type": "movie"}])
    assert row.title == "  Été "


def details_row(spark, body, media="tv"):
    df = spark.createDataFrame([("f", "/tv/1", 1, media, T0, body)],
                               "fetch_id string, path string, tmdb_id long, media_type string, "
                               "ingested_at timestamp_ntz, body string")
    return bronze.bronze_details(df).collect()[0]


def test_runtime_falls_back_to_first_episode_runtime(spark):
    assert details_row(spark, json.dumps({"id": 1, "runtime": 0, "episode_run_time": [45, 50]})).runtime == 45
    assert details_row(spark, json.dumps({"id": 1, "runtime": 0, "episode_run_time": []})).runtime is None
    assert details_row(spark, json.dumps({"id": 1, "runtime": 88})).runtime == 88


def test_imdb_id_comes_from_external_ids_only(spark):
    r = details_row(spark, json.dumps({"id": 1, "imdb_id": "tt1", "external_ids": {"imdb_id": ""}}))
    assert r.imdb_id == ""
    assert details_row(spark, json.dumps({"id": 1, "imdb_id": "tt1"})).imdb_id is None
    assert details_row(spark, json.dumps({"id": 1, "external_ids": None})).imdb_id is None


def test_tag_arrays_keep_their_json_text(spark):
    r = details_row(spark, json.dumps({"id": 1, "genres": [{"id": 1, "name": "A"}], "networks": None}))
    assert json.loads(r.genres) == [{"id": 1, "name": "A"}]
    assert r.networks == "null"
    r = details_row(spark, json.dumps({"id": 1, "genres": "Drama"}))
    assert (r.genres, r.networks) == ('"Drama"', "[]")
