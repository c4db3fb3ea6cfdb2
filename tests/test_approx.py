"""Approximate statistics stay within their stated error against exact brute force."""

import math

import pytest

from conftest import folder_or_skip
from marquee.plans import approx, bronze, gold


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_titles_within_three_percent(spark, data_root, folder):
    rows = bronze.trending_rows(spark, folder_or_skip(data_root, folder))
    exact = {}
    records = {}
    for r in rows.select("ingested_at", "tmdb_id").collect():
        d = r.ingested_at.date()
        records[d] = records.get(d, 0) + 1
        if r.tmdb_id is not None:
            exact.setdefault(d, set()).add(r.tmdb_id)
    got = {r.ingest_date: r for r in approx.approx_distinct_titles(rows).collect()}
    assert set(got) == set(records)
    for d, r in got.items():
        assert r.records == records[d]
        n = len(exact.get(d, ()))
        assert abs(r.distinct_titles - n) <= 0.03 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_popularity_quantiles_within_rank_error(spark, data_root, folder):
    silver = gold.trending_silver(spark, folder_or_skip(data_root, folder))
    values = {}
    for r in silver.select("snapshot_date", "popularity").collect():
        if r.popularity is not None:
            values.setdefault(r.snapshot_date, []).append(r.popularity)
    for row in approx.approx_popularity_quantiles(silver).collect():
        ordered = sorted(values[row.snapshot_date])
        n = len(ordered)
        assert row.n == n
        slack = max(1, 0.01 * n)
        for f, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(f * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
