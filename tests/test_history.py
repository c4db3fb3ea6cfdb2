"""Whole-date history rules and the stored-table sinks."""

import tempfile

from helpers import day, silver_df
from marquee import schemas, storage
from marquee.plans import history


def rows_by_date(df):
    return sorted((r.snapshot_date.day, r.tmdb_id) for r in df.collect())


def test_restore_adds_only_absent_non_target_dates(spark):
    archive = silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": d, "title": "a"} for d in (1, 2, 3)])
    working = silver_df(spark, [{"snapshot_date": day(2), "tmdb_id": 99, "title": "w"}])
    out = history.history_restore(working, archive, day(3))
    assert rows_by_date(out) == [(1, 1), (2, 99)]


def test_merge_export_new_dates_win(spark):
    archive = silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": d, "title": "a"} for d in (1, 2)])
    new = silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": 10 + d, "title": "n"} for d in (2, 3)])
    assert rows_by_date(history.history_merge(new, archive)) == [(1, 1), (2, 12), (3, 13)]


def test_replace_dates_empties_a_date_rebuilt_from_nothing_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="marquee-test-") + "/silver"
    stored = silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": d, "title": "a"} for d in (1, 2, 3)])
    storage.write_dated(stored, path, schemas.SILVER_TITLES)
    new = silver_df(spark, [{"snapshot_date": day(2), "tmdb_id": 22, "title": "n"}])
    for _ in range(2):
        storage.replace_dates(spark, new, path, schemas.SILVER_TITLES, [day(2), day(3)])
        got = rows_by_date(storage.read_dated(spark, path, schemas.SILVER_TITLES))
        assert got == [(1, 1), (2, 22)]
    expected = history.snapshot_replace(stored, new, [day(2), day(3)])
    assert rows_by_date(expected) == got


def test_overwrite_present_dates_keeps_other_dates(spark):
    path = tempfile.mkdtemp(prefix="marquee-test-") + "/history"
    stored = silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": d, "title": "a"} for d in (1, 2)])
    storage.write_dated(stored, path, schemas.SILVER_TITLES)
    new = silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": 10 + d, "title": "n"} for d in (2, 3)])
    storage.overwrite_present_dates(spark, new, path, schemas.SILVER_TITLES)
    assert rows_by_date(storage.read_dated(spark, path, schemas.SILVER_TITLES)) == [(1, 1), (2, 12), (3, 13)]


def test_check_keys_rejects_duplicates(spark):
    dup = silver_df(spark, [{"snapshot_date": day(1), "tmdb_id": 1, "title": "a"}] * 2)
    try:
        storage.check_keys(dup, "silver_titles", schemas.KEYS["silver_titles"])
    except storage.KeyViolation as exc:
        listed = spark.read.parquet(str(exc).rpartition(" ")[2]).collect()
        assert [(r.key_text, r.row_count) for r in listed] == [("2026-10-01|1", 2)]
    else:
        raise AssertionError("duplicate key not reported")


def test_stale_dates_include_next_day_comparisons(spark):
    s = silver_df(spark, [{"snapshot_date": day(d), "tmdb_id": 1, "title": "a"} for d in (5, 6, 12)])
    got = sorted((r.table_name, r.snapshot_date.day) for r in
                 history.stale_gold_dates(s, history.date_frame(spark, [day(5), day(12)])).collect())
    assert ("trending_tracker", 6) in got and ("content_velocity", 6) in got
    assert ("trending_tracker", 13) not in got and ("genre_performance", 6) not in got
    assert len(got) == 12
