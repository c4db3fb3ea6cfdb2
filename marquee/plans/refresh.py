"""The daily job: landed feeds and bulk files to bronze, silver and the five metrics.

One run covers the snapshot dates START to END, inclusive:

1. Append to the four bronze tables, each partitioned by ingest date, what the
   dates START - 1 to END need, and set unusable landed payloads aside in the
   quarantine table. A fetch with a landing on those dates is read whole, since
   the page stop rule spans midnight; a feed kept by date is opened on the dates
   of those fetches only. Each ratings row is appended once, also one that lands
   after the rest of its drop.
2. Build silver for START - 1 to END from bronze (partition-pruned for the
   feeds; ratings are the newest ever).
3. Check keys, then replace the silver dates START to END.
4. Build the metrics from that silver and the archived days that it lacks, so
   START sees its previous day wherever that is held; check keys, replace dates.
5. Export the snapshot history: the new dates replace the archive's, all other
   archived dates are kept.

A rerun appends bronze again, but the newest-row choices are deterministic, so
silver and the metrics come out identical. A range run equals day-by-day runs.

``resume_refresh`` does the same for just the days that a stored history lacks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, storage, tables
from marquee.plans import audits, bronze, gold, history
from marquee.plans import silver as silver_plans
from marquee.sources import dated_feed, feed
from marquee.workspace import materialize, new_run_dir

BRONZE_TABLES = {
    "bronze_trending": schemas.BRONZE_TRENDING,
    "bronze_details": schemas.BRONZE_DETAILS,
    "bronze_basics": schemas.BRONZE_BASICS,
    "bronze_ratings": schemas.BRONZE_RATINGS,
}
REBUILT = "snapshot_date date, table_name string, row_count bigint, compared bigint"
# Column of the stored trending rows: the run that appended them.
RUN = "run_id"
REFRESHED_TABLES = ("silver_titles",) + schemas.METRICS


def landed_feed(spark: SparkSession, data_dir: str,
                needed: Callable[[Column], Column] | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Landed pages of the fetches with a page on the needed dates, responses of those fetches at least, and the fetches' days.

    The days are stored, so that Spark knows their size: while they are small enough
    to broadcast, payloads get their day without a shuffle.
    A feed that is kept by date is read on the dates of those fetches only.
    """
    if dated_feed.is_dated(spark, data_dir):
        pages, responses = dated_feed.read_feed(spark, data_dir, needed)
    else:
        pages, responses = tables.trending_pages(spark, data_dir), tables.detail_responses(spark, data_dir)
    fetch_days = materialize(feed.fetch_days(pages, needed))
    return pages.join(fetch_days, "fetch_id", "left" if needed is None else "inner"), responses, fetch_days


def feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which feed pages landed, as ``snapshot_date``; no page is parsed."""
    if dated_feed.is_dated(spark, data_dir):
        days = dated_feed.fetch_dates(spark, data_dir).filter("table_name = 'trending_pages'").select(dated_feed.FEED_DATE)
    else:
        days = tables.trending_pages(spark, data_dir).select(F.to_date("ingested_at"))
    return days.toDF("snapshot_date").distinct()


def missing_days(spark: SparkSession, data_dir: str, stored: DataFrame) -> tuple[list[dt.date], DataFrame | None]:
    """Snapshot days that the stored history lacks, and the parsed feed records of their fetches.

    Only the feed of days without a snapshot is parsed. The lists here hold calendar days only.
    """
    lacking = [r.snapshot_date for r in feed_days(spark, data_dir).join(history.dates_of(stored), "snapshot_date", "left_anti").collect()]
    if not lacking:
        return [], None

    def needed(day):
        return day.isin(lacking)
    pages, *_ = landed_feed(spark, data_dir, needed)
    records = materialize(bronze.feed_records(pages))
    titles = silver_plans.latest_trending(bronze.trending_of(records)).filter("title IS NOT NULL")
    return [r.snapshot_date for r in history.dates_of(titles.filter(needed(F.col("snapshot_date")))).collect()], records


def land_bronze(spark: SparkSession, data_dir: str, warehouse: str, run_at=bronze.DEFAULT_RUN_AT,
                needed: Callable[[Column], Column] | None = None, records: DataFrame | None = None) -> None:
    """Append this run's bronze rows to the four bronze tables.

    Trending rows are stored with the fetch that listed them and the run that appended them.
    ``needed`` tells from a date whether its feed rows are wanted; None takes all.
    ``records`` are the parsed feed records of those dates' fetches at least, if the caller has them.
    """
    pages, responses, fetch_days = landed_feed(spark, data_dir, needed)
    if records is None:
        records = bronze.feed_records(pages)
        records = records if needed is None else materialize(records)
    path, run = f"{warehouse}/bronze_trending", uuid.uuid4().hex
    trending = records if needed is None else records.filter(needed(F.to_date("ingested_at")))
    storage.append_partitioned(trending.withColumn(RUN, F.lit(run)), path, bronze.INGEST_DATE, "ingested_at", gathered=True)
    if needed is None:
        # The table now holds every record, so the worklist comes from there and not from a second copy.
        stored = tables.read_written(spark, path, records.schema, f"{RUN} string, {bronze.INGEST_DATE} date")
        detail = bronze.dated_details(stored.filter(F.col(RUN) == run), responses, fetch_days)
    else:
        detail = bronze.dated_details(records, responses, fetch_days).filter(needed(F.to_date("ingested_at")))
        responses = responses.join(fetch_days, "fetch_id", "left_semi")
    storage.append_partitioned(detail, f"{warehouse}/bronze_details", bronze.INGEST_DATE, "ingested_at", gathered=True)
    ratings = bronze.ratings_rows(spark, data_dir)
    if tables.path_exists(spark, f"{warehouse}/bronze_ratings"):
        ratings = storage.not_stored(ratings, read_bronze(spark, warehouse, "bronze_ratings"))
    rows = {
        "bronze_basics": bronze.basics_rows(spark, data_dir, run_at),
        "bronze_ratings": ratings,
    }
    for name, df in rows.items():
        storage.append_partitioned(df, f"{warehouse}/{name}", bronze.INGEST_DATE, "ingested_at")
    audits.append_quarantine(pages, responses, f"{warehouse}/landed_payload_quarantine")


def read_bronze(spark: SparkSession, warehouse: str, name: str,
                needed: Callable[[Column], Column] | None = None) -> DataFrame:
    df = tables.read_written(spark, f"{warehouse}/{name}", BRONZE_TABLES[name], f"{bronze.INGEST_DATE} date")
    if needed is not None:
        df = df.filter(needed(F.col(bronze.INGEST_DATE)))
    return schemas.select_schema(df, BRONZE_TABLES[name])


def stored_silver(spark: SparkSession, warehouse: str, needed: Callable[[Column], Column] | None) -> DataFrame:
    """The snapshot of the needed dates, built from the bronze tables."""
    trending = silver_plans.latest_trending(read_bronze(spark, warehouse, "bronze_trending", needed))
    detail = materialize(silver_plans.latest_details(read_bronze(spark, warehouse, "bronze_details", needed)))
    return materialize(silver_plans.silver_titles(trending, detail, read_bronze(spark, warehouse, "bronze_ratings")))


def _between(first: dt.date | None, last: dt.date | None) -> Callable[[Column], Column] | None:
    if first is None and last is None:
        return None
    return lambda day: day.between(F.lit(first or dt.date.min), F.lit(last or dt.date.max))


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def daily_refresh(spark: SparkSession, data_dir: str, warehouse: str, start=None, end=None,
                  run_at=bronze.DEFAULT_RUN_AT) -> DataFrame:
    """Run the whole job and return rows per (snapshot_date, table) for the refreshed dates."""
    needed = _between(None if start is None else start - dt.timedelta(days=1), end)
    land_bronze(spark, data_dir, warehouse, run_at, needed)
    silver = stored_silver(spark, warehouse, needed)
    if start is None or end is None:
        lo, hi = silver.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
        if lo is None:
            return gold.row_counts_per_date(history.date_frame(spark, []),
                                            {t: silver for t in REFRESHED_TABLES}, "table_name")
        start = start or lo
        end = end or hi
    days = _days(start, end)
    in_range = gold.in_dates(silver, start, end)

    silver_path = f"{warehouse}/silver_titles"
    storage.replace_dates(spark, in_range, silver_path, schemas.SILVER_TITLES, days,
                          table_name="silver_titles", keys=schemas.KEYS["silver_titles"])

    archive = gold.in_dates(tables.snapshot_archive(spark, data_dir), start - dt.timedelta(days=1), end)
    snapshots = materialize(history.history_merge(silver, archive))
    for name, df in gold.metrics(snapshots, start, end).items():
        storage.replace_dates(spark, df, f"{warehouse}/{name}", schemas.METRIC_SCHEMAS[name], days,
                              table_name=name, keys=schemas.KEYS[name])

    export = f"{warehouse}/silver_history"
    if not tables.path_exists(spark, export):
        storage.write_dated(tables.snapshot_archive(spark, data_dir), export, schemas.SILVER_TITLES)
    storage.overwrite_present_dates(spark, in_range, export, schemas.SILVER_TITLES)

    stored = {"silver_titles": storage.read_dated(spark, silver_path, schemas.SILVER_TITLES)}
    for name in schemas.METRICS:
        stored[name] = storage.read_dated(spark, f"{warehouse}/{name}", schemas.METRIC_SCHEMAS[name])
    stored = {k: gold.in_dates(v, start, end) for k, v in stored.items()}
    dates = gold.in_dates(stored["silver_titles"], start, end).select("snapshot_date").distinct()
    return gold.row_counts_per_date(dates, stored, "table_name")


def resume_refresh(spark: SparkSession, data_dir: str, warehouse: str,
                   run_at=bronze.DEFAULT_RUN_AT) -> DataFrame:
    """Rebuild the snapshot days that the stored history lacks and the metric days that this makes stale.

    The history is the warehouse's export, begun from the archive. Returns per
    rebuilt date and table its rows and, for the day-over-day metrics, how many
    of them have a popularity on the day before. Nothing missing: no rows, no writes.
    """
    path = f"{warehouse}/silver_history"
    if not tables.path_exists(spark, path):
        storage.write_dated(tables.snapshot_archive(spark, data_dir), path, schemas.SILVER_TITLES)
    missing, records = missing_days(spark, data_dir, storage.read_dated(spark, path, schemas.SILVER_TITLES))
    if not missing:
        return spark.createDataFrame([], REBUILT)

    def needed(day):
        return day.isin(missing)
    land_bronze(spark, data_dir, warehouse, run_at, needed, records)
    rebuilt = stored_silver(spark, warehouse, needed)
    storage.replace_dates(spark, rebuilt, f"{warehouse}/silver_titles", schemas.SILVER_TITLES, missing,
                          table_name="silver_titles", keys=schemas.KEYS["silver_titles"])

    snapshots = storage.read_dated(spark, path, schemas.SILVER_TITLES).unionByName(rebuilt)
    dates = {"silver_titles": missing}
    for r in history.stale_gold_dates(snapshots, history.date_frame(spark, missing)).collect():
        dates.setdefault(r.table_name, []).append(r.snapshot_date)
    around = {d - dt.timedelta(days=back) for days in dates.values() for d in days for back in (0, 1)}
    snapshots = snapshots.filter(F.col("snapshot_date").isin(sorted(around)))
    stored = {"silver_titles": snapshots}
    for name, df in gold.metrics(snapshots).items():
        target = f"{warehouse}/{name}"
        storage.replace_dates(spark, df, target, schemas.METRIC_SCHEMAS[name], dates[name],
                              table_name=name, keys=schemas.KEYS[name])
        stored[name] = storage.read_dated(spark, target, schemas.METRIC_SCHEMAS[name])

    # Last, so that a run stopped before this finds the same days missing and rebuilds their metrics.
    storage.replace_dates(spark, rebuilt, path, schemas.SILVER_TITLES, missing)

    counts = reduce(DataFrame.unionByName, [
        gold.row_counts_per_date(history.date_frame(spark, dates[name]),
                                 {name: df.filter(F.col("snapshot_date").isin(dates[name]))}, "table_name")
        for name, df in stored.items()])
    compared = gold.with_change(snapshots).groupBy("snapshot_date").agg(F.count("_prev").alias("_compared"))
    return counts.join(compared, "snapshot_date", "left").select(
        "snapshot_date", "table_name", "row_count",
        F.when(F.col("table_name").isin(*history.NEXT_DAY_METRICS),
               F.coalesce(F.col("_compared"), F.lit(0))).alias("compared"))


def build_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_refresh(spark, data_dir, new_run_dir(spark, "warehouse"))


def build_resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return resume_refresh(spark, data_dir, new_run_dir(spark, "warehouse"))
