"""Streaming jobs: landed in pieces, stopped and restarted, they equal the batch jobs."""

import tempfile

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from compare import normalised_rows
from helpers import T0
from marquee import schemas, tables
from marquee.jobs import JOBS
from marquee.streaming import fetch_log, jobs


def land_in_pieces(src: str, folder: str, pieces: int, order_by: str | None):
    """Split a landed table into files; yields after each file lands in folder."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by(order_by)
    step = max(1, -(-table.num_rows // pieces))
    for i, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), f"{folder}/part-{i:03d}.parquet")
        yield i


def same_rows(a, b):
    cols = a.columns
    return normalised_rows(cols, [tuple(r) for r in a.collect()]) == \
        normalised_rows(cols, [tuple(r) for r in b.select(*cols).collect()])


def test_trending_stream_with_restarts_equals_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing = tempfile.mkdtemp(prefix="marquee-landing-")
    work = tempfile.mkdtemp(prefix="marquee-stream-")
    # Newest pages first, so earlier landings and missing pages arrive late.
    src = tables.table_path(data_dir, "trending_pages")
    table = pq.read_table(src).sort_by([("ingested_at", "descending")])
    pq.write_table(table, f"{landing}-all.parquet")
    for _ in land_in_pieces(f"{landing}-all.parquet", landing, 4, None):
        job = jobs.TrendingStream(spark, work, with_tracker=True)   # a fresh start each time
        job.run(jobs.stream_source(spark, landing, schemas.TRENDING_PAGES, max_files=1))
    assert same_rows(job.bronze_rows(), JOBS["bronze_trending"](spark, data_dir))
    assert same_rows(job.tracker(), JOBS["trending_tracker"](spark, data_dir))


def test_replayed_batch_changes_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="marquee-stream-")
    pages = tables.trending_pages(spark, data_dir)
    job = jobs.TrendingStream(spark, work, with_tracker=True)
    job.handle(pages, 0)
    job.handle(pages, 0)
    assert same_rows(job.bronze_rows(), JOBS["bronze_trending"](spark, data_dir))
    assert same_rows(job.tracker(), JOBS["trending_tracker"](spark, data_dir))
    counts = jobs.DayCountsStream(spark, work)
    counts.handle(pages, 0)
    counts.handle(pages, 0)
    assert same_rows(counts.result(), jobs.ingest_day_counts(pages))


def test_details_stream_attaches_whichever_lands_first(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    page_folder = tempfile.mkdtemp(prefix="marquee-pages-")
    response_folder = tempfile.mkdtemp(prefix="marquee-responses-")
    work = tempfile.mkdtemp(prefix="marquee-stream-")
    pages = land_in_pieces(tables.table_path(data_dir, "trending_pages"), page_folder, 3, "ingested_at")
    responses = land_in_pieces(tables.table_path(data_dir, "detail_responses"), response_folder, 3, None)
    # Responses land first in the first round, pages first later on.
    next(responses)
    for landed in (pages, responses, pages, responses, pages):
        next(landed, None)
        job = jobs.DetailsStream(spark, work)
        source = jobs.DetailsStream.combined(
            jobs.stream_source(spark, page_folder, schemas.TRENDING_PAGES, max_files=1),
            jobs.stream_source(spark, response_folder, schemas.DETAIL_RESPONSES, max_files=1))
        job.run(source)
    assert same_rows(job.bronze_rows(), JOBS["bronze_details"](spark, data_dir))


def test_day_counts_stream_with_late_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    landing = tempfile.mkdtemp(prefix="marquee-landing-")
    work = tempfile.mkdtemp(prefix="marquee-stream-")
    for _ in land_in_pieces(tables.table_path(data_dir, "trending_pages"), landing, 5, "fetch_id"):
        job = jobs.DayCountsStream(spark, work)
        job.run(jobs.stream_source(spark, landing, schemas.TRENDING_PAGES))
    assert same_rows(job.result(), jobs.ingest_day_counts(tables.trending_pages(spark, data_dir)))


def test_a_version_derives_its_rows_once(spark, tmp_path):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(fetch_id):
        derived.add(1)
        return fetch_id
    ids = spark.createDataFrame([("f",)], "fetch_id string")
    rows = ids.select(counted("fetch_id").alias("fetch_id"), F.lit(T0).cast("timestamp_ntz").alias("ingested_at"))
    fetch_log.write_version(rows, f"{tmp_path}/log", f"{tmp_path}/versions", ids, 0, "ingested_at")
    assert derived.value == 1
    assert fetch_log.read_versions(spark, f"{tmp_path}/versions").first().dates == [T0.date()]
