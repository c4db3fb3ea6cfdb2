"""Snapshot history: replacing dates, restoring and exporting archives, key checks.

All of it works on whole dates, never on single rows. The set of dates of a
table is bounded by the calendar, so it is broadcast into the anti joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, storage, tables
from marquee.plans import gold
from marquee.plans import silver as silver_plans
from marquee.workspace import materialize, new_run_dir

# Dates rebuilt by default when replacing stored snapshot dates.
DEFAULT_TARGET = tuple(dt.date(2026, 9, 30) + dt.timedelta(days=i) for i in range(6))
# Target date of a rebuild when restoring the archive.
DEFAULT_RESTORE_TARGET = dt.date(2026, 9, 20)
# Dates whose snapshot was rebuilt, for the stale-metric listing.
DEFAULT_REBUILT = (dt.date(2026, 10, 5), dt.date(2026, 10, 12))

# Metrics that compare a day with the day before.
NEXT_DAY_METRICS = ("trending_tracker", "content_velocity")
SAME_DAY_METRICS = ("genre_performance", "network_scorecard", "catalog_engagement")


def dates_of(df: DataFrame) -> DataFrame:
    return df.select("snapshot_date").distinct()


def date_frame(spark: SparkSession, dates: Iterable) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(dates))], "snapshot_date date")


def snapshot_replace(stored: DataFrame, new: DataFrame, target: Iterable) -> DataFrame:
    """Stored rows outside the target dates plus new rows inside them."""
    target = sorted(set(target))
    keep = stored.filter(~F.col("snapshot_date").isin(target))
    fresh = new.filter(F.col("snapshot_date").isin(target))
    return keep.unionByName(fresh)


def history_restore(working: DataFrame, archive: DataFrame, target) -> DataFrame:
    """Working rows plus archived dates that are neither the target nor already present."""
    present = dates_of(working)
    restored = (archive.filter(F.col("snapshot_date") != F.lit(target).cast("date"))
                       .join(F.broadcast(present), "snapshot_date", "left_anti"))
    return working.unionByName(restored)


def history_merge(new: DataFrame, archive: DataFrame) -> DataFrame:
    """New rows plus archived rows of dates the new data does not have."""
    kept = archive.join(F.broadcast(dates_of(new)), "snapshot_date", "left_anti")
    return new.unionByName(kept)


def key_violations(named: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in named.items():
        v = storage.key_violations(df, name, schemas.KEYS[name])
        out = v if out is None else out.unionByName(v)
    return out


def stale_gold_dates(silver: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Metric dates to recompute after the rebuilt snapshot dates change."""
    same = rebuilt.select(F.explode(F.array(*[F.lit(m) for m in SAME_DAY_METRICS + NEXT_DAY_METRICS]))
                          .alias("table_name"), "snapshot_date")
    next_days = (rebuilt.select(F.date_add("snapshot_date", 1).alias("snapshot_date"))
                        .join(dates_of(silver), "snapshot_date", "left_semi"))
    following = next_days.select(F.explode(F.array(*[F.lit(m) for m in NEXT_DAY_METRICS]))
                                 .alias("table_name"), "snapshot_date")
    return same.unionByName(following).distinct()


def missing_snapshot_dates(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Snapshot days that the stored history lacks, with the rows a rebuild should give."""
    expected = silver.groupBy("snapshot_date").agg(F.count(F.lit(1)).cast("bigint").alias("expected_rows"))
    return expected.join(F.broadcast(dates_of(stored)), "snapshot_date", "left_anti")


# From landed tables; the stored tables are written under a fresh folder.

def build_snapshot_replace(spark: SparkSession, data_dir: str, target=DEFAULT_TARGET) -> DataFrame:
    store = new_run_dir(spark, "snapshot")
    storage.write_dated(tables.snapshot_archive(spark, data_dir), store, schemas.SILVER_TITLES)
    new = silver_plans.silver_from_landed(spark, data_dir)
    storage.replace_dates(spark, new, store, schemas.SILVER_TITLES, target)
    return storage.read_dated(spark, store, schemas.SILVER_TITLES)


def build_history_restore(spark: SparkSession, data_dir: str, target=DEFAULT_RESTORE_TARGET) -> DataFrame:
    return history_restore(silver_plans.silver_from_landed(spark, data_dir),
                           tables.snapshot_archive(spark, data_dir), target)


def build_history_merge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_run_dir(spark, "history")
    storage.write_dated(tables.snapshot_archive(spark, data_dir), store, schemas.SILVER_TITLES)
    new = silver_plans.silver_from_landed(spark, data_dir)
    storage.overwrite_present_dates(spark, new, store, schemas.SILVER_TITLES)
    return storage.read_dated(spark, store, schemas.SILVER_TITLES)


def build_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = gold.silver_materialized(spark, data_dir)
    named = {"snapshot_archive": tables.snapshot_archive(spark, data_dir), "silver_titles": silver}
    named.update(gold.metrics(silver))
    return key_violations(named)


def build_stale_gold_dates(spark: SparkSession, data_dir: str, rebuilt=DEFAULT_REBUILT) -> DataFrame:
    return stale_gold_dates(gold.trending_silver(spark, data_dir), date_frame(spark, rebuilt))


def build_missing_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_snapshot_dates(gold.trending_silver(spark, data_dir),
                                  tables.snapshot_archive(spark, data_dir))
