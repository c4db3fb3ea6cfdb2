"""Turn the raw documents into a sharded training set.

``STAGES`` names the steps in order. Each takes (spark, docs, data folder) and
gives the documents that it keeps; its result is written and read back as the
next step's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import drop_contaminated
from marquee.llm.jaccard_join import near_duplicates
from marquee.llm.language_id import UNKNOWN, add_language, keep_lettered, train_filters
from marquee.llm.mixing import mix_sources
from marquee.llm.queries import SHARDS, documents
from marquee.llm.shards import assign_shards
from marquee.llm.words import pack, unpacked
from marquee.tables import table_path
from marquee.workspace import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a letter, each with a language: its own, or the one that the filters tell.

    Only texts without any letter are rejected, null texts among them. If no
    document names a language, or only ``und``, documents stay without one.
    """
    filters = train_filters(docs.filter(F.col("lang") != UNKNOWN))
    if not filters.languages:
        return keep_lettered(docs)
    told = add_language(pack(docs, "text", "lang"), filters).filter(F.col("lang_pred") != UNKNOWN)
    named = F.coalesce(F.nullif("lang", F.lit(UNKNOWN)), "lang_pred")
    return told.withColumn("lang", named).select(unpacked(docs.columns, "text", "lang"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Documents are told apart by id and text, so ids may be null (they count as
    the largest) or repeat; of rows that are equal in both, one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    kept = pack(docs, "doc_id", "text").withColumn("_key", key).join(first, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.select(unpacked(docs.columns, "doc_id", "text"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: a row per copy."""
    needed = ("doc_id", "text", "source")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mix_sources(pack(docs, *needed)).withColumn("_copy", copies).select(unpacked(docs.columns, *needed))


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training set: every row with its shard and its place there."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_targets),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents, each result materialised for the next."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
