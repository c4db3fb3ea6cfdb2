"""The streaming jobs: bronze tables, the day-over-day tracker and per-day counts.

Landing folders are read with declared schemas. Each job keeps its stored
landings, log and checkpoint under one work folder, so a restart with the same
folder resumes from saved progress.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, storage, tables
from marquee.plans import bronze, gold
from marquee.plans import silver as silver_plans
from marquee.sources import details, feed
from marquee.streaming import fetch_log as log
from marquee.workspace import materialize, new_run_dir

COUNT_COLUMNS = ["ingest_date", "landings", "valid_landings", "fetches"]


def stream_source(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a landing folder, or over one Parquet file as a folder of one."""
    if tables.path_exists(spark, path) and not _is_dir(spark, path):
        path = path[:-1] + f"[{path[-1]}]"   # a glob matching just this file
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


class TrendingStream:
    """Feed pages to the bronze trending table and, optionally, the tracker.

    ``work`` holds the stored landings (``pages``), the versioned bronze log
    (``bronze_log``, ``bronze_versions``), the tracker table and the checkpoint.
    """

    def __init__(self, spark: SparkSession, work: str, with_tracker: bool = False):
        self.spark = spark
        self.work = work.rstrip("/")
        self.with_tracker = with_tracker
        self.pages = f"{self.work}/pages"
        self.log = f"{self.work}/bronze_log"
        self.versions = f"{self.work}/bronze_versions"
        self.tracker_path = f"{self.work}/trending_tracker"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        ids, buckets = log.touched(batch)
        if not buckets:
            return
        log.store_landings(batch, self.pages, batch_id)
        before = log.prior_dates(spark, self.versions, ids) if self.with_tracker else []
        pages = log.read_landings(spark, self.pages, schemas.TRENDING_PAGES, ids, buckets)
        rows = bronze.bronze_trending(feed.flatten_pages(pages, parse_records=True), carry=("fetch_id",))
        log.write_version(rows, self.log, self.versions, ids, batch_id, "ingested_at")
        if self.with_tracker:
            now = [r[0] for r in rows.select(F.to_date("ingested_at")).distinct().collect()]
            self.refresh_tracker(set(before) | set(now))

    def refresh_tracker(self, changed: set) -> None:
        """Recompute the tracker of changed days and of the day after each."""
        if not changed:
            return
        days = sorted(changed | {d + dt.timedelta(days=1) for d in changed})
        needed = sorted(set(days) | {d - dt.timedelta(days=1) for d in days})
        current = log.current_rows(self.spark, self.log, self.versions, schemas.BRONZE_TRENDING, needed)
        trending = silver_plans.latest_trending(current).filter(F.col("title").isNotNull())
        tracked = gold.trending_tracker(trending).filter(F.col("snapshot_date").isin(days))
        storage.replace_dates(self.spark, tracked, self.tracker_path, schemas.TRENDING_TRACKER, days)

    def run(self, source: DataFrame, available_now: bool = True):
        return log.run_stream(source, self.handle, f"{self.work}/checkpoint", "trending_stream",
                              available_now)

    def bronze_rows(self) -> DataFrame:
        rows = log.current_rows(self.spark, self.log, self.versions, schemas.BRONZE_TRENDING)
        return rows if rows is not None else tables.empty(self.spark, schemas.BRONZE_TRENDING)

    def tracker(self) -> DataFrame:
        return storage.read_dated(self.spark, self.tracker_path, schemas.TRENDING_TRACKER)


class DetailsStream:
    """Feed pages and detail responses to the bronze details table.

    Both landing streams feed one query; a response is attached as soon as its
    fetch has the page listing its record, whichever lands first.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.pages = f"{self.work}/pages"
        self.responses = f"{self.work}/responses"
        self.log = f"{self.work}/details_log"
        self.versions = f"{self.work}/details_versions"

    @staticmethod
    def combined(pages: DataFrame, responses: DataFrame) -> DataFrame:
        p = pages.select(F.lit("page").alias("kind"), "fetch_id", "ingested_at",
                         F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("status"), "body")
        r = responses.select(F.lit("response").alias("kind"), "fetch_id",
                             F.lit(None).cast("timestamp_ntz").alias("ingested_at"), "path", "status", "body")
        return p.unionByName(r)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        ids, buckets = log.touched(batch)
        if not buckets:
            return
        page_rows = batch.filter(F.col("kind") == "page").select("fetch_id", "ingested_at", "body")
        response_rows = batch.filter(F.col("kind") == "response").select("fetch_id", "path", "status", "body")
        log.store_landings(page_rows, self.pages, batch_id)
        log.store_landings(response_rows, self.responses, batch_id)
        pages = log.read_landings(spark, self.pages, schemas.TRENDING_PAGES, ids, buckets)
        responses = log.read_landings(spark, self.responses, schemas.DETAIL_RESPONSES, None, buckets)
        worklist = materialize(feed.detail_worklist(feed.flatten_pages(pages, parse_records=True)))
        attached = details.detail_responses_attach(worklist, details.listed_responses(worklist, responses))
        rows = bronze.bronze_details(attached, carry=("fetch_id",))
        log.write_version(rows, self.log, self.versions, ids, batch_id, "ingested_at")

    def run(self, source: DataFrame, available_now: bool = True):
        return log.run_stream(source, self.handle, f"{self.work}/checkpoint", "details_stream",
                              available_now)

    def bronze_rows(self) -> DataFrame:
        rows = log.current_rows(self.spark, self.log, self.versions, schemas.BRONZE_DETAILS)
        return rows if rows is not None else tables.empty(self.spark, schemas.BRONZE_DETAILS)


class DayCountsStream:
    """Per-day landings, valid landings and distinct fetches of the feed pages.

    Each batch writes its own partial counts and its distinct (day, fetch)
    pairs under its batch id; the result sums the partials and counts the
    distinct pairs, so a late row counts on its own day.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.counts = f"{self.work}/day_counts"
        self.pairs = f"{self.work}/day_fetches"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        env = feed.with_envelope(batch).withColumn("ingest_date", F.to_date("ingested_at"))
        partial = env.groupBy("ingest_date").agg(
            F.count(F.lit(1)).alias("landings"),
            F.sum(F.col("_valid").cast("long")).alias("valid_landings"))
        pairs = env.select("ingest_date", "fetch_id").distinct()
        log._overwrite_batch(partial.withColumn(log.BATCH, F.lit(batch_id)), self.counts, [log.BATCH])
        log._overwrite_batch(pairs.withColumn(log.BATCH, F.lit(batch_id)), self.pairs, [log.BATCH])

    def run(self, source: DataFrame, available_now: bool = True):
        return log.run_stream(source, self.handle, f"{self.work}/checkpoint", "day_counts_stream",
                              available_now)

    def result(self) -> DataFrame:
        spark = self.spark
        if not tables.path_exists(spark, self.counts):
            return spark.createDataFrame([], "ingest_date date, landings bigint, valid_landings bigint, fetches bigint")
        sums = (spark.read.parquet(self.counts).groupBy("ingest_date")
                .agg(F.sum("landings").cast("bigint").alias("landings"),
                     F.sum("valid_landings").cast("bigint").alias("valid_landings")))
        fetches = (spark.read.parquet(self.pairs).select("ingest_date", "fetch_id").distinct()
                   .groupBy("ingest_date").agg(F.count(F.lit(1)).cast("bigint").alias("fetches")))
        return sums.join(fetches, "ingest_date", "left").select(*COUNT_COLUMNS)


def ingest_day_counts(pages: DataFrame) -> DataFrame:
    """The batch form of the per-day counts, over the whole pages table."""
    env = feed.with_envelope(pages).withColumn("ingest_date", F.to_date("ingested_at"))
    return env.groupBy("ingest_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("landings"),
        F.sum(F.col("_valid").cast("long")).cast("bigint").alias("valid_landings"),
        F.count_distinct("fetch_id").cast("bigint").alias("fetches"))


# Streams over the landed tables of a data folder, run until all rows are processed.

def build_trending_stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    job = TrendingStream(spark, new_run_dir(spark, "trending-stream"))
    job.run(stream_source(spark, tables.table_path(data_dir, "trending_pages"), schemas.TRENDING_PAGES))
    return job.bronze_rows()


def build_trending_stream_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    job = TrendingStream(spark, new_run_dir(spark, "tracker-stream"), with_tracker=True)
    job.run(stream_source(spark, tables.table_path(data_dir, "trending_pages"), schemas.TRENDING_PAGES))
    return job.tracker()


def build_details_stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    job = DetailsStream(spark, new_run_dir(spark, "details-stream"))
    source = DetailsStream.combined(
        stream_source(spark, tables.table_path(data_dir, "trending_pages"), schemas.TRENDING_PAGES),
        stream_source(spark, tables.table_path(data_dir, "detail_responses"), schemas.DETAIL_RESPONSES))
    job.run(source)
    return job.bronze_rows()


def build_ingest_day_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    job = DayCountsStream(spark, new_run_dir(spark, "day-counts-stream"))
    job.run(stream_source(spark, tables.table_path(data_dir, "trending_pages"), schemas.TRENDING_PAGES))
    return job.result()
