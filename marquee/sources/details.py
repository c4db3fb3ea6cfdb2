"""Detail responses: success, pairing with the worklist, and gaps.

A response succeeds when its status is 2xx and its body is a JSON object.
Responses are pre-aggregated per (fetch_id, path) before any join, so retries
and repeated landings of one lookup are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import json as J
from marquee.sources import feed


def is_success(status, body):
    return (status >= 200) & (status <= 299) & J.is_object(J.parse(body, schemas.DETAIL_PAYLOAD))


def with_success(responses: DataFrame) -> DataFrame:
    ok = is_success(F.col("status"), F.col("body"))
    return responses.withColumn("_ok", F.coalesce(ok, F.lit(False)))


def worklist_pairs(worklist: DataFrame) -> DataFrame:
    """One row per distinct (fetch_id, path) with its id, type and earliest ingest time."""
    return worklist.groupBy("fetch_id", "path").agg(
        F.min("tmdb_id").alias("tmdb_id"), F.min("media_type").alias("media_type"),
        F.min("ingested_at").alias("ingested_at"))


def listed_responses(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """The responses that the worklist asks for, picked before any body is parsed.

    For a worklist of a few fetches. The rows are dealt out by lookup, which is how
    ``detail_responses_attach`` joins them, so their bodies are shuffled once.
    """
    return responses.join(worklist_pairs(worklist).select("fetch_id", "path"), ["fetch_id", "path"], "left_semi")


def detail_responses_attach(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Worklist pairs with a successful response, carrying the smallest successful body.

    Success is a condition inside the aggregate rather than a filter, so the
    body is parsed once, in the projection before the partial aggregation.
    """
    bodies = (with_success(responses)
              .groupBy("fetch_id", "path").agg(F.min(F.when(F.col("_ok"), F.col("body"))).alias("body"))
              .filter(F.col("body").isNotNull()))
    return (worklist_pairs(worklist).join(bodies, ["fetch_id", "path"], "inner")
            .select("fetch_id", "path", "tmdb_id", "media_type", "ingested_at", "body"))


def attach_by_day(worklist: DataFrame, responses: DataFrame, fetch_days: DataFrame) -> DataFrame:
    """The rows of ``detail_responses_attach``, those of a day together for a write by date.

    ``fetch_days`` tells the day of each fetch; other fetches are left out.
    Lookups and responses are grouped as one table, which moves each body once.
    """
    lookups = worklist.select("fetch_id", "path", "tmdb_id", "media_type", "ingested_at")
    both = lookups.unionByName(responses.select("fetch_id", "path", "status", "body"), allowMissingColumns=True)
    pairs = (with_success(feed.deal_by_day(both.join(fetch_days, "fetch_id")))
             .groupBy(feed.FETCH_DAY, "fetch_id", "path").agg(
                 F.min("tmdb_id").alias("tmdb_id"), F.min("media_type").alias("media_type"),
                 F.min("ingested_at").alias("ingested_at"), F.min(F.when(F.col("_ok"), F.col("body"))).alias("body")))
    return (pairs.filter(F.col("tmdb_id").isNotNull() & F.col("body").isNotNull())
            .select("fetch_id", "path", "tmdb_id", "media_type", "ingested_at", "body"))


def invalid_responses(responses: DataFrame) -> DataFrame:
    """2xx responses whose body is not a JSON object; failed requests are not listed."""
    status_ok = (F.col("status") >= 200) & (F.col("status") <= 299)
    parsed = J.parse(F.col("body"), schemas.DETAIL_PAYLOAD)
    return responses.filter(status_ok & ~F.coalesce(J.is_object(parsed), F.lit(False)))


def detail_fetch_gaps(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Lookups that are missing, failed, or answered without a worklist record."""
    wanted = worklist.select("fetch_id", "path").distinct().withColumn("_wanted", F.lit(True))
    tried = (with_success(responses).groupBy("fetch_id", "path")
             .agg(F.count(F.lit(1)).alias("attempts"), F.max("_ok").alias("_any_ok")))
    both = wanted.join(tried, ["fetch_id", "path"], "full_outer")
    wanted_c = F.coalesce(F.col("_wanted"), F.lit(False))
    gap = (F.when(wanted_c & F.col("attempts").isNull(), F.lit("missing"))
            .when(wanted_c & ~F.col("_any_ok"), F.lit("failed"))
            .when(~wanted_c & F.col("_any_ok"), F.lit("orphan")))
    return (both.withColumn("gap", gap).filter(F.col("gap").isNotNull())
            .select("fetch_id", "path", "gap",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts")))
