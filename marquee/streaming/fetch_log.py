"""A versioned, fetch-keyed log: the streaming form of a bronze table.

A late landing can change which pages of a fetch are used, so rows once
derived from a fetch may need to be replaced. Each micro-batch therefore
re-derives the fetches it touched from their stored landings and writes them
as a new version, tagged with the batch id; the table is the latest version of
every fetch. Landings are stored partitioned by a hash bucket of the fetch id,
so re-deriving a fetch reads only its buckets, and the log is partitioned by
batch and ingest date, so a reader of some days prunes to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.storage import overwrite_mode
from marquee.tables import path_exists, read_written
from marquee.workspace import PARQUET

BUCKETS = 64
BUCKET = "fetch_bucket"
BATCH = "batch_id"
VERSION = "version"
INGEST_DATE = "ingest_date"


def fetch_bucket(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col("fetch_id")), F.lit(buckets)).cast("int")


def _overwrite_batch(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write df under path, replacing only the partitions it holds (replay-safe)."""
    with overwrite_mode(df.sparkSession, "dynamic"):
        df.write.mode("overwrite").options(**PARQUET).partitionBy(*partition_cols).parquet(path)


def store_landings(batch: DataFrame, path: str, batch_id: int) -> None:
    """Keep a micro-batch's landed rows, bucketed by fetch, under its batch id."""
    rows = batch.withColumn(BUCKET, fetch_bucket()).withColumn(BATCH, F.lit(batch_id))
    _overwrite_batch(rows, path, [BUCKET, BATCH])


def read_landings(spark: SparkSession, path: str, schema, fetch_ids: DataFrame | None, buckets: list[int]) -> DataFrame:
    """Stored landings of the given fetches (None: of all fetches in the buckets); only their buckets are read."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = read_written(spark, path, schema, f"{BUCKET} int, {BATCH} long").filter(F.col(BUCKET).isin(buckets))
    wanted = stored if fetch_ids is None else stored.join(fetch_ids, "fetch_id", "left_semi")
    return wanted.select(*[f.name for f in schema.fields])


def touched(batch: DataFrame) -> tuple[DataFrame, list[int]]:
    """Distinct fetch ids of a batch and the buckets they fall in (at most BUCKETS values)."""
    ids = batch.select("fetch_id").distinct()
    buckets = sorted(r[0] for r in ids.select(fetch_bucket().alias("b")).distinct().collect())
    return ids, buckets


def write_version(rows: DataFrame, log_path: str, versions_path: str, fetch_ids: DataFrame,
                  batch_id: int, date_of: str) -> None:
    """Write the re-derived rows of the touched fetches as version ``batch_id``.

    ``versions`` records every (fetch_id, version) written, including fetches
    that now derive no rows, so their earlier rows stop counting, together with
    the ingest dates the version's rows fall on (a handful per fetch). Those are
    read from the log just written, so the rows are derived once.
    """
    tagged = (rows.withColumn(VERSION, F.lit(batch_id).cast("long"))
                  .withColumn(INGEST_DATE, F.to_date(F.col(date_of)))
                  .withColumn(BATCH, F.lit(batch_id)))
    _overwrite_batch(tagged, log_path, [BATCH, INGEST_DATE])
    written = read_written(rows.sparkSession, log_path, tagged.schema, "").filter(F.col(BATCH) == batch_id)
    spans = (written.select("fetch_id", INGEST_DATE).distinct()
                    .groupBy("fetch_id").agg(F.array_sort(F.collect_list(INGEST_DATE)).alias("dates")))
    marks = (fetch_ids.join(spans, "fetch_id", "left")
             .select("fetch_id", F.lit(batch_id).cast("long").alias(VERSION),
                     F.coalesce(F.col("dates"), F.array().cast("array<date>")).alias("dates"),
                     F.lit(batch_id).alias(BATCH)))
    _overwrite_batch(marks, versions_path, [BATCH])


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"fetch_id string, {VERSION} long, dates array<date>, {BATCH} long").parquet(path)


def current_rows(spark: SparkSession, log_path: str, versions_path: str, schema,
                 dates: list | None = None) -> DataFrame | None:
    """The latest version of every fetch, optionally only rows of some ingest dates."""
    if not path_exists(spark, versions_path):
        return None
    latest = read_versions(spark, versions_path).groupBy("fetch_id").agg(F.max(VERSION).alias(VERSION))
    if not path_exists(spark, log_path):
        return None
    log = read_written(spark, log_path, schema, f"fetch_id string, {VERSION} long, {BATCH} long, {INGEST_DATE} date")
    if dates is not None:
        log = log.filter(F.col(INGEST_DATE).isin(dates))
    return log.join(latest, ["fetch_id", VERSION], "left_semi").select(*[f.name for f in schema.fields])


def prior_dates(spark: SparkSession, versions_path: str, fetch_ids: DataFrame) -> list:
    """Ingest dates holding the current rows of the given fetches, before this batch writes.

    Read from the version marks alone; the log itself is not scanned.
    """
    if not path_exists(spark, versions_path):
        return []
    marks = read_versions(spark, versions_path).join(fetch_ids, "fetch_id", "left_semi")
    latest = marks.groupBy("fetch_id").agg(F.max_by("dates", VERSION).alias("dates"))
    days = latest.select(F.explode("dates").alias("d")).distinct()
    return [r[0] for r in days.collect()]


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               name: str, available_now: bool = True):
    """Start the stream into ``handler`` and, for an available-now run, wait until it is done."""
    writer = (stream.writeStream.foreachBatch(handler).queryName(name)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
