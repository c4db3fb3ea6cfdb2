"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a token target. Whole epochs of the source come first; the
rest of the target is filled in the order of exponential keys scaled by each
document's quality weight, so better documents are likelier to be repeated.
The order is fixed by hashes: reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import unpacked, word_count
from marquee.workspace import materialize

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2
KEY_GROUPS = 1024


def text_weight(text: Column) -> Column:
    """A quality weight in (0, 1]: how little of the text is symbols, measured per word."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) / F.greatest(word_count(text), F.lit(1))
    return F.greatest(F.lit(0.05), 1 - F.coalesce(symbols, F.lit(0.0)))


def sampling_key(weight: Column, *identity: Column) -> Column:
    """An exponential variate divided by the weight, drawn from the hash of the row's identity."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*identity), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share ``TOTAL_SHARE`` of all tokens among the sources; one row per source in, one out.

    ``sizes`` has source and source_size. By code point, null last, sources
    weigh 3, 1, 2, repeating. No target exceeds ``MOST_EPOCHS`` times its
    source's size; what that frees goes to the others by weight. With the
    sources in the order in which they fill up, the common level of the others
    is the largest that any split into full and open sources gives.
    """
    # These windows hold one row per source, never documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)
    weighted = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place + 1))
                .withColumn("_cap", MOST_EPOCHS * F.col("source_size"))
                .withColumn("_fills_at", F.col("_cap") / F.col("_weight"))
                .withColumn("_total", TOTAL_SHARE * F.sum("source_size").over(Window.partitionBy())))
    full = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (weighted.withColumn("_level", (F.col("_total") - full) / open_weight)
            .withColumn("_level", F.max("_level").over(Window.partitionBy()))
            .select("source", "source_size",
                    F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("_weight")).alias("target")))


def sampling_plan(sized: DataFrame) -> DataFrame:
    """How to fill each source's target: whole epochs, and the largest sampling key of the partial one.

    ``sized`` has source, size and key, one row per document. Documents are
    summed in groups of neighbouring keys first; only the group in which the
    target ends is summed row by row. The document at the end is taken if more
    than half of it fits. A source without tokens has no epochs to repeat and
    is taken once.
    """
    grouped = sized.withColumn("_group", F.floor(F.col("key") / (1 + F.col("key")) * KEY_GROUPS))
    groups = grouped.groupBy("source", "_group").agg(F.sum("size").alias("_size"))
    targets = source_targets(groups.groupBy("source").agg(F.sum("_size").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    plan = (targets.withColumn("epochs", epochs.cast("long"))
            .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    last = (groups.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
            .join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .filter((F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("_size")))
            .select(F.col("source").alias("_source"), F.col("_group").alias("_last"), "_before", "_rest"))
    earlier = Window.partitionBy("source", "_group").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cutoffs = (grouped.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_last")))
               .withColumn("_sum", F.col("_before") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
               .groupBy("_source", "_last")
               .agg(F.max(F.when(F.col("_sum") + F.col("size") / 2 <= F.col("_rest"), F.col("key"))).alias("_key")))
    # Without a fitting document in the last group, all earlier groups are taken whole.
    start = F.col("_last") / F.lit(float(KEY_GROUPS))
    cutoffs = cutoffs.select("_source", F.coalesce("_key", start / (1 - start) * (1 - 1e-12)).alias("cutoff"))
    return (plan.join(cutoffs, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "epochs", F.coalesce("cutoff", F.lit(-1.0)).alias("cutoff")))


def mix_sources(docs: DataFrame, weight: Column | None = None) -> DataFrame:
    """Every document with the number of copies that the mix takes of it.

    ``docs`` has doc_id, text and source; a document's size is its number of
    words. Adds ``size``, ``source_size``, ``target`` (its source's), ``copies``
    and ``taken`` (words times copies); columns of these names in the input are
    replaced. ``weight`` is a quality weight in (0, 1], by default
    ``text_weight``. Null texts have size 0, null sources form a source of their
    own, rows equal in id and text are taken together.
    """
    needed = ("doc_id", "text", "source")
    quality = text_weight(F.col("text")) if weight is None else weight
    kept = [c for c in docs.columns if c not in {"size", "source_size", "target", "copies", "taken"}]
    rest = F.struct(F.lit(0).alias("_"), *(c for c in kept if c not in needed)).alias("_rest")
    keyed = docs.select(*needed, rest, word_count(F.col("text")).alias("size"),
                        sampling_key(quality, F.col("doc_id"), F.crc32(F.col("text").cast("binary"))).alias("key"))
    plan = materialize(sampling_plan(materialize(keyed.select("source", "size", "key")))).withColumnRenamed("source", "_source")
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select(*unpacked(kept, *needed), "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")))
