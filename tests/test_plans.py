"""Physical plan checks: no Python UDFs, pruned scans, partial limits, no whole-day windows."""

import pytest

from marquee.jobs import JOBS

STREAMS = {"trending_stream_bronze", "trending_stream_tracker", "details_stream_bronze", "ingest_day_counts_stream"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landed_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(JOBS["latest_ratings"](spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<landed_at:timestamp_ntz,tconst:string,averageRating:string,numVotes:string>" in plan


def test_stored_day_read_prunes_partitions(spark, data_root):
    plan = plan_of(JOBS["snapshot_slice"](spark, f"{data_root}/sf0.001"))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
