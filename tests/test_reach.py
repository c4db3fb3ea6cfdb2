"""Distinct titles per range of days from stored daily summaries."""

import datetime as dt

from pyspark.sql import functions as F

from marquee import storage
from marquee.plans.reach import SUMMARIES, distinct_titles_by_range, store_daily_titles
from marquee.workspace import new_run_dir


def landed(spark, day, first, last):
    at = F.lit(dt.datetime(2026, 10, day, 23, 59)).cast("timestamp_ntz")
    return spark.range(first, last).select(at.alias("ingested_at"), F.col("id").alias("tmdb_id"))


def ranges(spark, path):
    rows = distinct_titles_by_range(storage.read_dated(spark, path, SUMMARIES, "ingest_date")).collect()
    return {(r.from_date.day, r.to_date.day): (r.days, r.distinct_titles) for r in rows}


def test_estimates_and_new_days(spark):
    path = f"{new_run_dir(spark, 'test')}/daily"
    first = landed(spark, 1, 0, 30_000)
    nobody = landed(spark, 5, 0, 1).withColumn("tmdb_id", F.lit(None).cast("long"))
    store_daily_titles(spark, first.union(first).union(landed(spark, 3, 20_000, 60_000)).union(nobody), path)
    before = ranges(spark, path)
    exact = {(1, 1): (1, 30_000), (1, 3): (2, 60_000), (1, 5): (3, 60_000), (3, 3): (1, 40_000), (3, 5): (2, 40_000), (5, 5): (1, 0)}
    assert set(before) == set(exact)
    assert all(before[key][0] == days and abs(before[key][1] - titles) <= 0.03 * titles for key, (days, titles) in exact.items())
    store_daily_titles(spark, landed(spark, 7, 0, 10), path)
    after = ranges(spark, path)
    assert {key: after[key] for key in before} == before and after[7, 7] == (1, 10) and len(after) == 10
