"""Feed pages: validity, the stop rule and the details worklist."""

import json

from helpers import T0, movie, page_body, pages_df, show
from marquee.sources import feed


def flat_rows(spark, rows):
    out = feed.trending_pages_flatten(pages_df(spark, rows)).collect()
    return sorted((r.fetch_id, r.page, r.position, json.loads(r.record)["id"]) for r in out)


def test_one_page_gives_its_records_in_order(spark):
    rows = [("f", T0, page_body(1, [movie(1), show(2)], total_pages=1))]
    assert flat_rows(spark, rows) == [("f", 1, 0, 1), ("f", 1, 1, 2)]


def test_pages_past_the_cap_are_not_used(spark):
    rows = [("f", T0, page_body(p, [movie(p)], total_pages=9)) for p in range(1, 8)]
    assert [r[1] for r in flat_rows(spark, rows)] == [1, 2, 3, 4, 5]


def test_empty_page_stops_and_absent_total_means_one(spark):
    empty_second = [("a", T0, page_body(1, [movie(1)], total_pages=5)),
                    ("a", T0, page_body(2, [], total_pages=5)),
                    ("a", T0, page_body(3, [movie(3)], total_pages=5))]
    assert [r[1] for r in flat_rows(spark, empty_second)] == [1]
    no_total = [("b", T0, page_body(1, [movie(1)])), ("b", T0, page_body(2, [movie(2)]))]
    assert [r[1] for r in flat_rows(spark, no_total)] == [1]


def test_missing_page_ends_the_fetch_before_it(spark):
    rows = [("f", T0, page_body(1, [movie(1)], total_pages=5)),
            ("f", T0, page_body(3, [movie(3)], total_pages=5))]
    assert [r[1] for r in flat_rows(spark, rows)] == [1]


def test_invalid_landings_are_skipped_and_earliest_valid_wins(spark):
    later = T0.replace(hour=9)
    rows = [("f", T0, '{"page": 1, "results": [{"id": 1'),   # cut off, made up for the test
            ("f", later, page_body(1, [movie(7)], total_pages=1)),
            ("f", later.replace(hour=10), page_body(1, [movie(8)], total_pages=1)),
            ("f", T0, '{"page": "1", "results": []}'),
            ("f", T0, '[1, 2]')]
    assert flat_rows(spark, rows) == [("f", 1, 0, 7)]


def test_repeats_within_a_page_are_kept(spark):
    rows = [("f", T0, page_body(1, [movie(1), movie(1)], total_pages=1)),
            ("f", T0, page_body(1, [movie(1), movie(1)], total_pages=1))]
    assert flat_rows(spark, rows) == [("f", 1, 0, 1), ("f", 1, 1, 1)]


def test_worklist_skip_rules(spark):
    person = {"id": 5, "media_type": "person", "name": "P"}
    untyped = {"id": 6, "title": "U"}
    null_type = {"id": 7, "media_type": None, "title": "N"}
    zero = movie(0)
    rows = [("f", T0, page_body(1, [zero, person, untyped, null_type, show(8)], total_pages=1))]
    flat = feed.trending_pages_flatten(pages_df(spark, rows))
    got = sorted((r.tmdb_id, r.media_type, r.path) for r in feed.detail_worklist(flat).collect())
    assert got == [(6, "movie", "/movie/6"), (8, "tv", "/tv/8")]


def test_invalid_pages_listed(spark):
    rows = [("f", T0, "not json"), ("f", T0, page_body(1, [movie(1)])), ("g", T0, '{"page": 0, "results": []}')]
    bad = feed.invalid_pages(pages_df(spark, rows)).collect()
    assert sorted(r.body for r in bad) == sorted(["not json", '{"page": 0, "results": []}'])


def test_elements_keep_their_json_form(spark):
    elements = '{"id": 1, "popularity": NaN}, "x\\"y", null, 5, [1]'
    body = f'{{"page": 1, "results": [{elements}]}}'   # made-up elements that aren't records
    rows = feed.trending_pages_flatten(pages_df(spark, [("f", T0, body)])).orderBy("position").collect()
    assert [r.record for r in rows] == ['{"id":1,"popularity":NaN}', '"x\\"y"', "null", "5", "[1]"]


def test_text_after_the_object_makes_a_landing_invalid(spark):
    body = page_body(1, [movie(1)])
    rows = [("f", T0, body + tail) for tail in (" tail", body, "," + body, "}")]   # made-up damage
    assert feed.invalid_pages(pages_df(spark, rows)).count() == 4
    assert flat_rows(spark, rows) == []


def test_a_fetch_is_read_with_one_shuffle_of_its_bodies(spark):
    plan = feed.flatten_pages(pages_df(spark, [("f", T0, page_body(1, [movie(1)], 1))]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_of_landings_at_the_same_time_the_smallest_body_counts(spark):
    rows = [("f", T0, page_body(1, [movie(i)], 2)) for i in (3, 2, 4)] + [("f", T0, page_body(2, [movie(9)], 2))] * 2
    assert flat_rows(spark, rows) == [("f", 1, 0, 2), ("f", 2, 0, 9)]
