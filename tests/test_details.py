"""Detail lookups: pairing with responses, retries and the gap listing."""

from pyspark.sql import functions as F

from helpers import T0, movie, page_body, pages_df, responses_df
from marquee.sources import details, feed


def worklist(spark, records):
    flat = feed.flatten_pages(pages_df(spark, [("f", T0, page_body(1, records, total_pages=1))]))
    return feed.detail_worklist(flat)


def test_retry_after_failure_attaches_the_successful_body(spark):
    wl = worklist(spark, [{"id": 1, "media_type": "movie"}, {"id": 2, "media_type": "tv"},
                          {"id": 3, "media_type": "movie"}])
    resp = responses_df(spark, [
        ("f", "/movie/1", 429, None),
        ("f", "/movie/1", 200, '{"id": 1, "b": 2}'),
        ("f", "/movie/1", 200, '{"id": 1, "a": 1}'),
        ("f", "/tv/2", 503, "<html>upstream</html>"),   # made-up error page for the test
        ("f", "/tv/2", 200, '{"id": 2, "cut'),          # made-up cut-off body for the test
        ("g", "/movie/9", 200, '{"id": 9}')])
    got = {(r.path, r.media_type, r.body) for r in details.detail_responses_attach(wl, resp).collect()}
    assert got == {("/movie/1", "movie", '{"id": 1, "a": 1}')}
    gaps = {(r.fetch_id, r.path, r.gap, r.attempts) for r in details.detail_fetch_gaps(wl, resp).collect()}
    assert gaps == {("f", "/tv/2", "failed", 2), ("f", "/movie/3", "missing", 0), ("g", "/movie/9", "orphan", 1)}


def test_repeated_records_give_one_pair_with_the_earliest_time(spark):
    later = T0.replace(hour=12)
    pages = pages_df(spark, [("f", T0, page_body(1, [{"id": 5}], total_pages=2)),
                             ("f", later, page_body(2, [{"id": 5}], total_pages=2))])
    wl = feed.detail_worklist(feed.flatten_pages(pages))
    assert wl.count() == 2
    resp = responses_df(spark, [("f", "/movie/5", 200, '{"id": 5}'), ("f", "/movie/5", 200, '{"id": 5}')])
    (row,) = details.detail_responses_attach(wl, resp).collect()
    assert (row.tmdb_id, row.media_type, row.ingested_at) == (5, "movie", T0)


def test_invalid_successful_responses_are_listed(spark):
    resp = responses_df(spark, [("f", "/movie/1", 200, "<html>ok</html>"), ("f", "/movie/2", 404, None),
                                ("f", "/movie/3", 200, '{"id": 3}'), ("f", "/movie/4", 204, None)])
    bad = sorted(r.path for r in details.invalid_responses(resp).collect())
    assert bad == ["/movie/1", "/movie/4"]


def test_repeated_keys_do_not_fail_a_response(spark):
    body = '{"id": 1, "genres": [{"id": 1, "id": 2, "name": "A"}]}'   # made-up repeated key
    assert details.invalid_responses(responses_df(spark, [("f", "/movie/1", 200, body)])).count() == 0


def test_listed_responses_keep_every_landing_of_a_wanted_lookup_only(spark):
    worklist = feed.detail_worklist(feed.flatten_pages(pages_df(spark, [("f", T0, page_body(1, [movie(1), movie(1)], 1))])))
    landed = [("f", "/movie/1", 503, None), ("f", "/movie/1", 200, "{}"), ("f", "/movie/2", 200, "{}"), ("g", "/movie/1", 200, "{}")]
    kept = details.listed_responses(worklist, responses_df(spark, landed)).select("fetch_id", "path", "status", "body").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[2]) == [landed[1], landed[0]]


def test_attaching_by_day_pairs_the_same_rows_and_moves_each_body_once(spark):
    later = T0.replace(day=T0.day + 1)
    pages = pages_df(spark, [("f", T0, page_body(1, [movie(1), movie(2)], 2)), ("f", later, page_body(2, [movie(1), movie(3)], 2)),
                             ("g", later, page_body(1, [movie(1), movie(4)], 1))])
    rows = feed.detail_worklist(feed.flatten_pages(pages)).collect()
    worklist = spark.createDataFrame(rows, "fetch_id string, page int, position int, ingested_at timestamp_ntz, tmdb_id long, media_type string, path string")
    responses = responses_df(spark, [("f", "/movie/1", 200, '{"id": 1}'), ("f", "/movie/1", 200, '{"id": 0}'), ("f", "/movie/2", 503, None),
                                     ("f", "/movie/3", 200, "{}"), ("f", "/movie/9", 200, "{}"), ("g", "/movie/1", 200, "{}"), ("h", "/movie/1", 200, "{}")])
    days = spark.createDataFrame([tuple(r) for r in feed.fetch_days(pages).collect()], "fetch_id string, fetch_day date")
    attached = details.attach_by_day(worklist, responses, F.broadcast(days))
    assert attached._jdf.queryExecution().executedPlan().toString().count("partitioning(") == 1
    assert sorted(attached.collect()) == sorted(details.detail_responses_attach(worklist, responses).collect()) and attached.count() == 3
