"""Builders of small landed inputs for unit tests."""

from __future__ import annotations

import datetime as dt
import json

from marquee import schemas

T0 = dt.datetime(2026, 10, 1, 8, 0, 0)


def page_body(page, results, total_pages=None, **extra):
    doc = {"page": page, "results": results}
    if total_pages is not None:
        doc["total_pages"] = total_pages
    doc.update(extra)
    return json.dumps(doc)


def pages_df(spark, rows):
    """rows: (fetch_id, ingested_at, body)."""
    return spark.createDataFrame(rows, schemas.TRENDING_PAGES)


def responses_df(spark, rows):
    """rows: (fetch_id, path, status, body)."""
    return spark.createDataFrame(rows, schemas.DETAIL_RESPONSES)


def movie(i, title="M", popularity=10.0, **extra):
    rec = {"id": i, "media_type": "movie", "title": title, "original_title": title,
           "popularity": popularity, "vote_average": 7.0, "vote_count": 100,
           "release_date": "2020-05-01", "genre_ids": [1]}
    rec.update(extra)
    return rec


def show(i, name="S", popularity=10.0, **extra):
    rec = {"id": i, "media_type": "tv", "name": name, "original_name": name,
           "popularity": popularity, "vote_average": 7.0, "vote_count": 100,
           "first_air_date": "2019-01-01", "genre_ids": [2]}
    rec.update(extra)
    return rec


def silver_df(spark, rows):
    """rows: dicts with any silver columns; the others are null ('' for tags)."""
    full = []
    for r in rows:
        base = {f.name: None for f in schemas.SILVER_TITLES.fields}
        base.update({"genres": "", "networks": ""})
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.SILVER_TITLES.fields))
    return spark.createDataFrame(full, schemas.SILVER_TITLES)


def day(n):
    return dt.date(2026, 10, n)
