"""Readers for the landed input tables of one data folder.

Each table is one Parquet dataset named ``<table>.parquet`` under the folder
given by the caller. Reads declare the schema, so a scan prunes columns and
pushes filters into the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return spread(spark.read.schema(schema).parquet(table_path(data_dir, name)))


def read_written(spark: SparkSession, path: str, schema, further: str) -> DataFrame:
    """Read a partitioned table that a job wrote; ``further`` declares its columns besides ``schema``.

    A table written without rows has no data files, so its columns can't be told from those.
    """
    names = {f.name for f in schema.fields}
    added = [f for f in StructType.fromDDL(further).fields if f.name not in names]
    return spark.read.schema(StructType(schema.fields + added)).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows out to ``spark.marquee.scanPartitions`` partitions, if the session sets that.

    Only for input files of one large row group, which a single task would read
    and parse. Without the setting a scan is left as it is.
    """
    partitions = df.sparkSession.conf.get("spark.marquee.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet dataset, or no rows when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty(spark, schema)


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trending_pages", schemas.TRENDING_PAGES)


def detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_responses", schemas.DETAIL_RESPONSES)


def title_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_basics", schemas.TITLE_BASICS_TEXT)


def title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_ratings", schemas.TITLE_RATINGS_TEXT)


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previously exported snapshot history; no rows if it was never exported."""
    return read_optional(spark, table_path(data_dir, "snapshot_archive"), schemas.SILVER_TITLES)
