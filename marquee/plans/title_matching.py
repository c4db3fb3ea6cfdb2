"""Misspelt titles against the bulk catalogue.

A title within k edits of a catalogue title holds at least one of that title's
k + 1 pieces unchanged, and nearly where it stood. So the pieces of catalogue
titles are joined with the few parts of a title that could be one of them, per
kind and release year, and the edit distance decides on the pairs that meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import bronze, catalogue
from marquee.plans import silver as silver_plans
from marquee.sources import bulk
from marquee.tables import title_basics
from marquee.workspace import materialize

# One edit in so many characters of the longer title.
CHARS_PER_EDIT = 5


def pieces(name: Column) -> Column:
    """The pieces of a catalogue title: its length, the piece's number from 1, and its text.

    There is one more than the edits between it and the longest title that may match it.
    """
    length = F.length(name)
    number = F.floor(length / (CHARS_PER_EDIT - 1)) + 1
    return F.transform(F.sequence(F.lit(1), number.cast("int")), lambda i: F.struct(
        length.alias("length"), i.alias("piece"),
        F.substring(name, _cut(length, number, i - 1) + 1, _cut(length, number, i) - _cut(length, number, i - 1)).alias("part")))


def _cut(length: Column, number: Column, i: Column) -> Column:
    """Where piece i of a title ends."""
    return F.floor(length * i / number).cast("int")


def probes(title: Column) -> Column:
    """The parts of a title that may be a piece of a catalogue title: the same three fields.

    With e edits allowed, piece i can have moved by less than i places, seen from
    the start, and by no more than the e + 1 - i that are left, seen from the end.
    """
    own = F.length(title)
    lengths = F.sequence(F.ceil(own * (CHARS_PER_EDIT - 1) / CHARS_PER_EDIT).cast("int"),
                         F.floor(own * CHARS_PER_EDIT / (CHARS_PER_EDIT - 1)).cast("int"))

    def of_length(length: Column) -> Column:
        number = F.floor(length / (CHARS_PER_EDIT - 1)).cast("int") + 1

        def of_piece(i: Column) -> Column:
            start, size = _cut(length, number, i - 1), _cut(length, number, i) - _cut(length, number, i - 1)
            first = F.greatest(start - (i - 1), start + own - length - (number - i), F.lit(0))
            last = F.least(start + (i - 1), start + own - length + (number - i), own - size)
            return F.when(first <= last, F.transform(F.sequence(first, last), lambda at: F.struct(
                length.alias("length"), i.alias("piece"), F.substring(title, at + 1, size).alias("part"))))

        return F.flatten(F.filter(F.transform(F.sequence(F.lit(1), number), of_piece), lambda found: found.isNotNull()))

    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def fuzzy_title_links(titles: DataFrame, basics: DataFrame) -> DataFrame:
    """The nearest catalogue titles of each title without an IMDb id.

    ``titles`` are ``imdb_link_repair`` rows; a link found there stays the only
    one. The others may differ in one of ``CHARS_PER_EDIT`` characters and by one
    release year. The least distance wins, then the same year; ties all stay.
    """
    linked = titles.filter("imdb_id IS NOT NULL").select(
        "tmdb_id", "title", F.col("imdb_id").alias("tconst"), F.lit(0).alias("distance"), F.lit(0).alias("year_gap"))

    names = F.explode(F.array_distinct(F.array(*map(catalogue.comparable, (F.col("primary_title"), F.col("original_title"))))))
    known = (basics.select("tconst", catalogue.title_kind(F.col("title_type")).alias("media_type"), F.col("start_year").alias("year"), names.alias("name"))
             .filter("media_type IS NOT NULL AND name <> ''").select("*", F.explode(pieces(F.col("name"))).alias("p")))
    wanted = (titles.filter("imdb_id IS NULL").withColumn("own", catalogue.comparable(F.col("title"))).filter("own <> ''")
              .select("tmdb_id", "title", "media_type", "release_year", "own", F.explode(probes(F.col("own"))).alias("p"))
              .select("*", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("off"))
              .withColumn("year", (F.col("release_year") + F.col("off")).cast("string")))
    on = ["media_type", "year", "length", "piece", "part"]
    met = (wanted.select("tmdb_id", "title", "own", F.abs("off").alias("year_gap"), "media_type", "year", "p.*")
           .join(known.select("tconst", "name", "media_type", "year", "p.*"), on)
           .withColumn("distance", F.levenshtein("own", "name"))
           .filter(F.col("distance") * CHARS_PER_EDIT <= F.greatest(F.length("own"), F.length("name"))))
    per_match = met.groupBy("tmdb_id", "title", "tconst").agg(F.min(F.struct("distance", "year_gap")).alias("match"))
    best = per_match.groupBy("tmdb_id").agg(F.min("match").alias("best"))
    nearest = (per_match.join(best, "tmdb_id").filter(F.col("match") == F.col("best"))
               .select("tmdb_id", "title", "tconst", "match.distance", "match.year_gap"))
    return linked.union(nearest)


def build_fuzzy_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    basics = bulk.title_basics_scan(title_basics(spark, data_dir))
    silver = silver_plans.silver_from_landed(spark, data_dir)
    titles = catalogue.imdb_link_repair(silver, basics, bronze.ratings_rows(spark, data_dir))
    return fuzzy_title_links(materialize(titles), basics)
