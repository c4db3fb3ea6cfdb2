"""Sinks: append-only bronze tables, date-partitioned snapshot and metric tables.

Layouts are plain Parquet folders partitioned by a date column, so readers
prune to the dates they need.

- Bronze tables are appended, partitioned by ingest date; a rerun appends again.
- A snapshot or metric date is replaced whole. Dates that have new rows are
  written in one dynamic partition overwrite; a replaced date without new rows
  is emptied with a static ``INSERT OVERWRITE ... PARTITION``, which is how
  Spark clears one partition of a Parquet table.
- The history export overwrites only the dates present in the new data
  (dynamic partition overwrite), keeping every other archived date.

Keys are checked before a snapshot or metric write; a violation stops the write.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import key_text
from marquee.tables import path_exists
from marquee.workspace import PARQUET, materialize, new_run_dir


class KeyViolation(RuntimeError):
    """Raised when a table about to be written has duplicate or null keys."""


def gather_dates(df: DataFrame, source_col: str) -> DataFrame:
    """Bring rows of a day together, in partitions of even size, so that a write by date makes few files."""
    return df.withColumn("_day", F.to_date(F.col(source_col))).hint("rebalance", F.col("_day")).drop("_day")


def append_partitioned(df: DataFrame, path: str, date_col: str, source_col: str, gathered: bool = False) -> None:
    """Append df under ``path``, partitioned by ``date_col`` = to_date(source_col).

    ``gathered``: rows of a day are together already, and are not shuffled again.
    """
    rows = df if gathered else gather_dates(df, source_col)
    (rows.withColumn(date_col, F.to_date(F.col(source_col)))
         .write.mode("append").options(**PARQUET).partitionBy(date_col).parquet(path))


def not_stored(df: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of df that ``stored`` lacks; nulls are equal to each other."""
    rows, known = df.alias("_new"), stored.alias("_stored")
    same = [F.col(f"_new.{c}").eqNullSafe(F.col(f"_stored.{c}")) for c in df.columns]
    return rows.join(known, reduce(Column.__and__, same), "left_anti")


def key_violations(df: DataFrame, table_name: str, keys: Sequence[str],
                   nullable: Sequence[str] = ()) -> DataFrame:
    """Key values that occur more than once or have a null part, with their row counts.

    Parts listed in ``nullable`` may be null without that being a violation.
    """
    any_null = F.lit(False)
    for k in keys:
        if k in nullable:
            continue
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return (counted.filter((F.col("row_count") > 1) | any_null)
            .select(F.lit(table_name).alias("table_name"),
                    key_text(*[F.col(k) for k in keys]).alias("key_text"),
                    F.col("row_count").cast("bigint").alias("row_count")))


def check_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> None:
    """Fail before a write when the table would break its primary key."""
    from marquee.schemas import NULLABLE_KEY_PARTS
    nullable = NULLABLE_KEY_PARTS.get(table_name, ())
    path = new_run_dir(df.sparkSession, "key_violations")
    bad = key_violations(df, table_name, keys, nullable)
    bad.write.parquet(path)
    number = df.sparkSession.read.schema(bad.schema).parquet(path).count()
    if number:
        raise KeyViolation(f"{table_name}: {number} duplicate or null keys, all listed in {path}")


@contextlib.contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Run writes under ``spark.sql.sources.partitionOverwriteMode`` = mode, then restore it."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _as_table(spark: SparkSession, path: str, schema, date_col: str) -> str:
    """Register an external Parquet table over path in the session catalog."""
    name = f"marquee_t_{uuid.uuid4().hex}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                     if f.name != date_col)
    date_type = schema[date_col].dataType.simpleString()
    spark.sql(f"CREATE TABLE {name} ({cols}, `{date_col}` {date_type}) USING parquet "
              f"OPTIONS (compression '{PARQUET['compression']}') PARTITIONED BY (`{date_col}`) LOCATION '{path}'")
    return name


def _date_summary(new: DataFrame, date_col: str, keys: Sequence[str] | None,
                  nullable: Sequence[str]) -> list:
    """One pass over the new rows: per date, the largest key count and whether a key part is null.

    At most one row per date comes back, so the collect is bounded by the dates written.
    """
    if not keys:
        return [(r[0], 1, False) for r in new.select(date_col).distinct().collect()]
    null_part = F.lit(False)
    for k in keys:
        if k not in nullable:
            null_part = null_part | F.col(k).isNull()
    per_key = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(null_part).alias("_null"))
    per_date = per_key.groupBy(date_col).agg(F.max("_n").alias("_n"), F.max("_null").alias("_null"))
    return [(r[0], r[1], r[2]) for r in per_date.collect()]


def replace_dates(spark: SparkSession, df: DataFrame, path: str, schema, dates: Iterable | None,
                  date_col: str = "snapshot_date", table_name: str | None = None,
                  keys: Sequence[str] | None = None) -> None:
    """Make the stored dates ``dates`` (None: those that df holds) hold exactly df's rows for them.

    Rows of df outside ``dates`` are ignored; other stored dates are untouched.
    A listed date with no new rows ends up empty. Running it again with the same
    rows leaves the table as it is. With ``keys``, the write stops before any
    file is touched if the rows hold a duplicate or null key.
    """
    from marquee.schemas import NULLABLE_KEY_PARTS, select_schema
    new = select_schema(df, schema)
    if dates is not None:
        dates = sorted(set(dates))
        if not dates:
            return
        new = new.filter(F.col(date_col).isin(dates))
    new = materialize(new)
    summary = _date_summary(new, date_col, keys, NULLABLE_KEY_PARTS.get(table_name, ()))
    if any(n > 1 or has_null for _, n, has_null in summary):
        check_keys(new, table_name or path, keys)
    written = {d for d, _, _ in summary}
    if not path_exists(spark, path):
        # First write creates the layout; empty dates simply have no folder.
        new.hint("rebalance", F.col(date_col)).write.mode("append").options(**PARQUET).partitionBy(date_col).parquet(path)
        return
    table = _as_table(spark, path, schema, date_col)
    try:
        if written:
            ordered = new.select([c for c in new.columns if c != date_col] + [date_col]).hint("rebalance", F.col(date_col))
            with overwrite_mode(spark, "dynamic"):
                ordered.write.insertInto(table, overwrite=True)
        cols = ", ".join(f"`{f.name}`" for f in schema.fields if f.name != date_col)
        nothing = f"{table}_empty"
        spark.createDataFrame([], schema).createOrReplaceTempView(nothing)
        with overwrite_mode(spark, "static"):
            for d in dates or ():
                if d not in written and path_exists(spark, f"{path}/{date_col}={d}"):
                    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{date_col}` = DATE'{d}') "
                              f"SELECT {cols} FROM {nothing}")
        spark.catalog.dropTempView(nothing)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def overwrite_present_dates(spark: SparkSession, df: DataFrame, path: str, schema,
                            date_col: str = "snapshot_date") -> None:
    """Dynamic partition overwrite: dates present in df replace the stored ones, others stay."""
    from marquee.schemas import select_schema
    new = select_schema(df, schema)
    if not path_exists(spark, path):
        new.hint("rebalance", F.col(date_col)).write.mode("append").options(**PARQUET).partitionBy(date_col).parquet(path)
        return
    table = _as_table(spark, path, schema, date_col)
    try:
        ordered = new.select([c for c in new.columns if c != date_col] + [date_col]).hint("rebalance", F.col(date_col))
        with overwrite_mode(spark, "dynamic"):
            ordered.write.insertInto(table, overwrite=True)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def write_dated(df: DataFrame, path: str, schema, date_col: str = "snapshot_date") -> None:
    """Create a new date-partitioned table at path."""
    from marquee.schemas import select_schema
    select_schema(df, schema).hint("rebalance", F.col(date_col)).write.mode("errorifexists").options(**PARQUET).partitionBy(date_col).parquet(path)


def read_dated(spark: SparkSession, path: str, schema, date_col: str = "snapshot_date") -> DataFrame:
    """Read a date-partitioned table in schema order; no rows if it does not exist."""
    from marquee.schemas import select_schema
    from marquee.tables import empty
    if not path_exists(spark, path):
        return empty(spark, schema)
    return select_schema(spark.read.schema(schema).parquet(path), schema)
