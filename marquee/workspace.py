"""Shared folders for materialised intermediates and job-owned tables.

Intermediates that several plans reuse are written once as Parquet into a
fresh folder of the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
and read back, which cuts their lineage: a lost executor never forces a
recompute from the landed files. Unlike an RDD checkpoint of uncached rows,
the plan runs once and the copy is columnar. A session without that setting
uses a folder of its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Payload text takes about half the space that Spark's default codec leaves.
PARQUET = {"compression": "zstd"}


def shared_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/stages"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write df once as Parquet under the shared folder and read it back from there."""
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.options(**PARQUET).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
