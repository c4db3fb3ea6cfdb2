"""Approximate daily statistics, mergeable across partitions.

Both use sketch aggregates with partial aggregation, so each map task sends
one small sketch per day instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import bronze, gold

# HyperLogLog++ accuracy. 0.01 gives 2^14 registers, a standard error of about
# 0.86%, so a 3% bound is about 3.5 standard errors; small daily counts fall in
# the sketch's linear-counting range, which is nearly exact. Finer settings
# grow every per-day buffer fourfold per halving.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_titles(bronze_trending: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (bronze_trending.withColumn("ingest_date", F.to_date("ingested_at"))
            .groupBy("ingest_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                 F.approx_count_distinct("tmdb_id", rsd).cast("bigint").alias("distinct_titles")))


def approx_popularity_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rated = silver.filter(F.col("popularity").isNotNull())
    agg = rated.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("popularity", list(QUANTILES), accuracy).alias("_q"))
    return agg.select("snapshot_date", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def build_approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_titles(bronze.trending_rows(spark, data_dir))


def build_approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_popularity_quantiles(gold.trending_silver(spark, data_dir))
