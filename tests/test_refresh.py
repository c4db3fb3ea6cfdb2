"""The daily job: a range run equals day-by-day runs, and a rerun changes nothing."""

import datetime as dt
import pathlib
import tempfile

from compare import normalised_rows
from marquee import schemas, storage, tables
from marquee.plans import bronze
from marquee.plans.refresh import REFRESHED_TABLES, daily_refresh, read_bronze, resume_refresh
from marquee.sources import dated_feed


def stored(spark, warehouse, start, end):
    out = {}
    for name in REFRESHED_TABLES:
        schema = schemas.SILVER_TITLES if name == "silver_titles" else schemas.METRIC_SCHEMAS[name]
        df = storage.read_dated(spark, f"{warehouse}/{name}", schema).filter(
            f"snapshot_date between date'{start}' and date'{end}'")
        out[name] = normalised_rows(df.columns, [tuple(r) for r in df.collect()])
    return out


def test_range_run_equals_daily_runs_and_rerun_is_stable(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    start, end = dt.date(2026, 10, 23), dt.date(2026, 10, 25)
    ranged = tempfile.mkdtemp(prefix="marquee-warehouse-")
    counts = daily_refresh(spark, data_dir, ranged, start, end).collect()
    assert {r.table_name for r in counts} == set(REFRESHED_TABLES)
    first = stored(spark, ranged, start, end)
    daily_refresh(spark, data_dir, ranged, start, end).collect()
    assert stored(spark, ranged, start, end) == first

    daily = tempfile.mkdtemp(prefix="marquee-warehouse-")
    day = start
    while day <= end:
        daily_refresh(spark, data_dir, daily, day, day).collect()
        day += dt.timedelta(days=1)
    assert stored(spark, daily, start, end) == first
    assert any(first["trending_tracker"])


def copied(spark, data_root, **changed):
    """The smallest data folder with some of its tables changed."""
    folder = tempfile.mkdtemp(prefix="marquee-landed-")
    for name in ("trending_pages", "detail_responses", "title_basics", "title_ratings", "snapshot_archive"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        changed.get(name, lambda df: df)(df).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_late_rows_of_a_ratings_drop_are_taken_once(spark, data_root):
    day, warehouse = dt.date(2026, 10, 24), tempfile.mkdtemp(prefix="marquee-warehouse-")
    part = copied(spark, data_root, title_ratings=lambda df: df.filter("crc32(tconst) % 2 = 0"))
    for folder in (part, f"{data_root}/sf0.001", f"{data_root}/sf0.001"):
        daily_refresh(spark, folder, warehouse, day, day).collect()
    landed = bronze.ratings_rows(spark, f"{data_root}/sf0.001")
    stored_rows = read_bronze(spark, warehouse, "bronze_ratings")
    assert stored_rows.distinct().count() == landed.distinct().count() and stored_rows.count() == landed.count()
    quarantine = spark.read.parquet(f"{warehouse}/landed_payload_quarantine")
    assert quarantine.count() == quarantine.distinct().count() > 0


def test_a_resumed_run_completes_the_stored_snapshot(spark, data_root):
    warehouse = tempfile.mkdtemp(prefix="marquee-warehouse-")
    rebuilt = {r.snapshot_date for r in resume_refresh(spark, f"{data_root}/sf0.001", warehouse).collect() if r.table_name == "silver_titles"}
    snapshot = storage.read_dated(spark, f"{warehouse}/silver_titles", schemas.SILVER_TITLES)
    assert rebuilt and {r[0] for r in snapshot.select("snapshot_date").distinct().collect()} == rebuilt
    assert resume_refresh(spark, f"{data_root}/sf0.001", warehouse).count() == 0


def test_a_dated_feed_gives_the_same_day_from_fewer_files(spark, data_root):
    day, landed = dt.date(2026, 10, 25), f"{data_root}/sf0.001"
    folder = copied(spark, data_root)
    pages, responses = tables.trending_pages(spark, landed), tables.detail_responses(spark, landed)
    # The second batch brings late pages, and responses whose pages landed before; the first one has responses without pages.
    for part in (0, 1):
        dated_feed.land_feed(pages.filter(f"crc32(body) % 2 = {part}"), responses.filter(f"crc32(path) % 2 = {part}"), folder)
    assert all(a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty() for a, b in zip((pages, responses), dated_feed.read_feed(spark, folder)))
    for name in dated_feed.TABLES:
        earliest = min(pathlib.Path(folder, dated_feed.FOLDER, name).glob("feed_date=2026-*"))
        assert earliest.name < "feed_date=2026-10-23"
        (earliest / "unreadable.parquet").write_text("not a Parquet file")

    results = []
    for source in (landed, folder):
        warehouse = tempfile.mkdtemp(prefix="marquee-warehouse-")
        daily_refresh(spark, source, warehouse, day, day).collect()
        bronze_rows = {name: read_bronze(spark, warehouse, name).count() for name in ("bronze_trending", "bronze_details")}
        results.append((stored(spark, warehouse, day, day), bronze_rows))
    assert results[0] == results[1] and results[0][0]["silver_titles"]
