"""The document operators with production settings, each over the whole tables of one data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.collocations import mine_collocations
from marquee.llm.decontamination import find_passages
from marquee.llm.jaccard_join import near_duplicates
from marquee.llm.language_id import add_language, train_filters
from marquee.llm.line_cleaning import clean_lines
from marquee.llm.mixing import mix_sources
from marquee.llm.ngram_model import score_texts
from marquee.llm.private_data import KINDS, find_private
from marquee.llm.quality_model import add_quality, train_quality
from marquee.llm.secret_scan import add_secrets
from marquee.llm.shards import assign_shards
from marquee.llm.words import fold
from marquee.tables import table_path

SHARDS = 24


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes in a training set of ``SHARDS`` shards, and with one more."""
    docs = assign_shards(documents(spark, data_dir).select("doc_id", "text"), SHARDS)
    return docs.drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-filter counts and the line cleaner's verdict on each document."""
    return clean_lines(documents(spark, data_dir)).drop("clean_text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality classifier's score of each document, learned from four of five folds of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train_quality(docs, labels.filter(fold(F.col("doc_id"), 5) != 0))
    return add_quality(docs, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of those, and all spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return add_secrets(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two of three folds of those that name theirs."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    filters = train_filters(docs.filter(fold(F.col("doc_id"), 3) != 1))
    return add_language(docs.drop("lang"), filters).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_passages(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(documents(spark, data_dir).select("doc_id", "text"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n-gram model's log probability of each document, learned from four of five folds."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scores = score_texts(docs, fold(F.col("doc_id"), 5) != 1)
    return scores.select("doc_id", (fold(F.col("doc_id"), 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by pattern, a digest of those spans, and all spans."""
    spans, term = F.col("private"), KINDS.index("term")

    def joined(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")

    return find_private(documents(spark, data_dir)).select(
        "doc_id", *(count(rank).alias(f"n_{kind}")
                    for rank, kind in enumerate(KINDS) if rank != term),
        F.sha2(joined(F.filter(spans, lambda s: s["rank"] != term)).cast("binary"), 256).alias("base_sha256"), joined(spans).alias("spans"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return mine_collocations(documents(spark, data_dir))
