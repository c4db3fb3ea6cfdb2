"""Row-set comparison of a Spark result with an independent DuckDB statement."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

LANDED = ("trending_pages", "detail_responses", "title_basics", "title_ratings", "snapshot_archive")
# Columns holding JSON text; they compare as parsed values.
JSON_COLUMNS = {"record", "raw_json", "genre_ids", "genres_json", "body"}
DIGITS = 6


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _json_value(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_constant=lambda c: ("number", c))
    except ValueError:
        return ("text", text)
    return _canon(v)


def _canon(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return str(v)
        return round(v + 1e-9, DIGITS)
    return v


def normalise(value, column: str):
    if column in JSON_COLUMNS and isinstance(value, str):
        return _json_value(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value + 1e-9, DIGITS)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalised_rows(cols, rows, json_columns=()):
    out = Counter()
    for r in rows:
        out[tuple(normalise(v, c if c not in json_columns else "record") for c, v in zip(cols, r))] += 1
    return out


def compare(spark_df, data_dir: str, sql: str, json_columns=(), ordered: bool = False):
    """Return a description of differences, or '' when the row multisets are equal."""
    spark_cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    cols, rows = duckdb_rows(data_dir, sql)
    if list(cols) != list(spark_cols):
        return f"columns differ: spark {spark_cols} vs sql {cols}"
    if ordered:
        a = [tuple(normalise(v, c) for c, v in zip(cols, r)) for r in spark_rows]
        b = [tuple(normalise(v, c) for c, v in zip(cols, r)) for r in rows]
        return "" if a == b else f"order or rows differ: first spark {a[:3]} sql {b[:3]}"
    a = normalised_rows(cols, spark_rows, json_columns)
    b = normalised_rows(cols, rows, json_columns)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return (f"{sum((a - b).values())} rows only in spark, {sum((b - a).values())} only in sql "
            f"(spark {len(spark_rows)}, sql {len(rows)}); e.g. spark {only_a} sql {only_b}")
