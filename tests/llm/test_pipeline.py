"""The corpus pipeline's stages on rows with nulls, repeated rows and ids, and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string, _rest string"
PROSE = "the quick brown fox jumps over the lazy dog while seven other animals watch from the hill and say nothing"
OTHER = "a slow train left the old station at noon with nobody aboard but two sleeping guards and their small cat"


@pytest.fixture(scope="module")
def docs(spark):
    own = ("en", "web", "my score", "my size", "mine")
    return spark.createDataFrame([
        (4, PROSE, *own), (2, PROSE, *own), (2, PROSE, *own), (2, OTHER, *own), (None, OTHER, *own),
        (None, PROSE[::-1], *own), (7, None, None, None, None, None, None), (8, "", *own), (9, "12 34 !", *own)], SCHEMA)


def kept(df):
    return sorted((r.doc_id or 0, r.text or "") for r in df.collect())


def test_texts_without_letters_go_and_columns_stay(spark, docs):
    out = pipeline.keep_known_languages(spark, docs, "")
    assert kept(out) == kept(docs.filter("length(text) > 10"))
    assert out.columns == docs.columns
    assert {(r.score, r.size, r._rest) for r in out.collect()} == {("my score", "my size", "mine")}


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_with_letters_stay_if_no_language_is_named(spark, docs, label):
    unnamed = docs.withColumn("lang", F.lit(label).cast("string"))
    out = pipeline.keep_known_languages(spark, unnamed, "")
    assert kept(out) == kept(docs.filter("length(text) > 10"))
    assert out.columns == docs.columns


def test_one_row_of_each_group_stays(spark, docs):
    out = pipeline.keep_one_of_each_group(spark, docs, "")
    assert out.columns == docs.columns
    assert kept(out) == sorted([(2, PROSE), (2, OTHER), (0, PROSE[::-1]), (7, ""), (8, ""), (9, "12 34 !")])


def test_mix_keeps_columns_and_takes_all_of_a_lone_source(spark, docs):
    named = docs.filter("source is not null")
    out = pipeline.mix_to_targets(spark, named, "")
    assert out.columns == docs.columns
    assert set(kept(out)) == set(kept(named))
    assert {(r.score, r.size, r._rest) for r in out.collect()} == {("my score", "my size", "mine")}


def test_whole_run_on_odd_rows_and_on_none(spark, docs, tmp_path):
    spark.createDataFrame([(1, OTHER)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = pipeline.run(spark, str(tmp_path))
    assert {r.text for r in out.collect()} == {PROSE, PROSE[::-1]}
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_named_like_internal_ones_come_back_unchanged(spark, tmp_path):
    names = ("epochs", "cutoff", "_source", "_group", "_place", "_start", "_key", "_rest", "_text", "key")
    docs = spark.createDataFrame([(i, f"the {i} words of text number {i} end here", "en", f"s{i % 2}") for i in range(8)], "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *(F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names))
    spark.createDataFrame([(1, "nothing like it anywhere in these texts")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage, run in pipeline.STAGES:
        rows = run(spark, docs, str(tmp_path)).collect()
        assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names), stage
