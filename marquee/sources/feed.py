"""Trending feed pages: validity, the crawler's page stop rule and flattening.

A landing is valid when its body is a well-formed JSON object with an integer
``page`` of at least 1 and a ``results`` array. Per (fetch, page) the earliest
valid landing is used (ties: smallest body). Pages are taken from 1 upwards; a
missing page ends the fetch before it, and the fetch stops at the first page
with no results, or whose number reaches ``total_pages`` (1 when absent) or the
page cap. The stopping page is kept. Nothing is deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import json as J

# The crawler reads at most this many pages per fetch.
MAX_PAGES = 5
# The day on which a fetch began.
FETCH_DAY = "fetch_day"


def fetch_days(pages: DataFrame, needed: Callable[[Column], Column] | None = None) -> DataFrame:
    """The first day of each fetch that has a page on a date that ``needed`` holds for; None takes all."""
    day = F.to_date("ingested_at")
    days = pages.groupBy("fetch_id").agg(F.min(day).alias(FETCH_DAY), F.max(F.lit(True) if needed is None else needed(day)).alias("_needed"))
    return days.filter("_needed").drop("_needed")


def deal_by_day(rows: DataFrame) -> DataFrame:
    """Deal rows with a fetch and its day out so that a fetch stays whole and each partition holds few days.

    What is then grouped by day and fetch, and written by date, needs no further
    shuffle of the payloads, and a date gets few files.
    """
    return rows.repartitionByRange(FETCH_DAY, "fetch_id")


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add ``_env`` (page, total_pages, results) and ``_valid`` to landed pages, parsing each body once."""
    env = J.parse(F.col("body"), schemas.PAGE_ENVELOPE)
    parsed = pages.withColumn("_raw", env).withColumn("_env", F.struct(
        J.variant_int(F.col("_raw.page")).alias("page"),
        J.variant_int(F.col("_raw.total_pages")).alias("total_pages"),
        F.col("_raw.results").alias("results")))
    valid = (J.is_object(F.col("_raw"))
             & F.col("_env.page").isNotNull() & (F.col("_env.page") >= 1)
             & F.col("_env.results").isNotNull())
    return parsed.withColumn("_valid", F.coalesce(valid, F.lit(False))).drop("_raw")


def used_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The landings a fetch uses under the stop rule: fetch_id, ingested_at, page, body.

    One aggregation per fetch finds the landing of each page number. Repeated
    landings of a page are dropped before the shuffle, which carries each body
    once and no parsed copy of it. Pages that also have their fetch's day are
    dealt out by that, for a write by date.
    """
    fetch = ["fetch_id"]
    if FETCH_DAY in pages.columns:
        pages, fetch = deal_by_day(pages), [FETCH_DAY, "fetch_id"]
    env = with_envelope(pages)
    page = F.col("_env.page")
    landings = env.select(
        *fetch, F.when(F.col("_valid") & (page <= max_pages), page).alias("page"),
        # Compared from the left: the earliest landing, then the smallest body.
        F.struct("ingested_at", "body", ((F.size("_env.results") == 0)
                                         | (page >= F.coalesce(F.col("_env.total_pages"), F.lit(1)))
                                         | (page >= F.lit(max_pages))).alias("stops")).alias("landing"))
    numbers = range(1, max_pages + 1)
    chosen = landings.groupBy(*fetch).agg(
        *[F.min(F.when(F.col("page") == n, F.col("landing"))).alias(f"_page_{n}") for n in numbers])
    found = F.array(*[F.col(f"_page_{n}") for n in numbers])
    # Where the first missing page and the first stopping page stand, 0 if there is none.
    missing = F.array_position(F.array(*[F.col(f"_page_{n}").isNull() for n in numbers]), True)
    stop = F.array_position(F.array(*[F.coalesce(F.col(f"_page_{n}.stops"), F.lit(False)) for n in numbers]), True)
    length = F.least(F.when(missing > 0, missing - 1), F.when(stop > 0, stop)).cast("int")
    used = chosen.select("fetch_id", F.posexplode(F.slice(found, F.lit(1), length)).alias("_before", "_landing"))
    return used.select("fetch_id", F.col("_landing.ingested_at").alias("ingested_at"),
                       (F.col("_before") + 1).alias("page"), F.col("_landing.body").alias("body"))


def flatten_pages(pages: DataFrame, max_pages: int = MAX_PAGES, parse_records: bool = False) -> DataFrame:
    """One row per results element of each used page, with its 0-based position.

    With ``parse_records`` each row also carries ``_rec``, the record parsed as
    a trending record.
    """
    return page_records(used_pages(pages, max_pages), parse_records)


def page_records(used: DataFrame, parse_records: bool = False) -> DataFrame:
    """The flattened records of used pages.

    Records are parsed inside the explode, so later filters on their fields
    cannot push a second parse below it.
    """
    results = J.parse(F.col("body"), schemas.PAGE_ENVELOPE)["results"]
    if not parse_records:
        return used.select("fetch_id", "ingested_at", "page", F.posexplode(results).alias("position", "record"))
    elements = F.transform(results, lambda r: F.struct(
        r.alias("record"), J.parse(r, schemas.TRENDING_RECORD).alias("_rec")))
    exploded = used.select("fetch_id", "ingested_at", "page",
                           F.posexplode(elements).alias("position", "_element"))
    return exploded.select("fetch_id", "ingested_at", "page", "position",
                           F.col("_element.record").alias("record"), F.col("_element._rec").alias("_rec"))


def trending_pages_flatten(pages: DataFrame) -> DataFrame:
    flat = flatten_pages(pages).withColumn("record", J.element_text(F.col("record")))
    return schemas.select_schema(flat, schemas.FLATTENED_PAGES)


def invalid_pages(pages: DataFrame) -> DataFrame:
    """Landings whose body cannot be used."""
    return with_envelope(pages).filter(~F.col("_valid")).drop("_env", "_valid")


def lookup_type(rec) -> F.Column:
    """The media type a details lookup uses: 'movie' when the key is absent, null when it is null."""
    return F.when(rec["media_type"].isNull(), F.lit("movie")).otherwise(J.variant_text(rec["media_type"]))


def detail_worklist(flat: DataFrame) -> DataFrame:
    """Records that need a details lookup, with the lookup path; no deduplication.

    A record is skipped if its id is null or 0, or if its media_type is present
    but not 'movie' or 'tv' (an explicit null too); an absent type means 'movie'.
    ``flat`` is flattened pages, or parsed records that already carry
    ``tmdb_id`` and ``_lookup_type``.
    """
    if "_lookup_type" in flat.columns:
        tmdb_id, media = F.col("tmdb_id"), F.col("_lookup_type")
    else:
        rec = F.col("_rec") if "_rec" in flat.columns else J.parse(F.col("record"), schemas.TRENDING_RECORD)
        tmdb_id, media = J.as_long(rec["id"]), lookup_type(rec)
    picked = (flat.select("fetch_id", "page", "position", "ingested_at",
                          tmdb_id.alias("tmdb_id"), media.alias("media_type"))
                  .filter(F.col("tmdb_id").isNotNull() & (F.col("tmdb_id") != 0)
                          & F.col("media_type").isin("movie", "tv")))
    path = F.concat(F.lit("/"), F.col("media_type"), F.lit("/"), F.col("tmdb_id").cast("string"))
    return picked.withColumn("path", path)
