"""Assign documents to shards by jump consistent hashing.

A key starts in shard 0 and jumps to ever later shards; where its last jump
within the shard count ends is its shard. The jumps depend on the key alone,
so a further shard takes rows from the others and moves none between them,
and no table of shard ranges is kept. Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import unpacked

# Nearly every key is done after this many jumps; the rest go on in a second, longer loop.
FIRST_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, as an int from 0. Null keys share one shard."""

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1
        further = F.floor((at + 1) * F.lit(float(1 << 31)) / draw).cast("long")
        return F.when(at < shards, F.struct(at.alias("shard"), further.alias("next"))).otherwise(state)

    def jumps(state: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), state, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    if shards <= FIRST_JUMPS:
        return jumps(start, shards)["shard"].cast("int")
    early = jumps(start, FIRST_JUMPS)
    return F.when(early["next"] >= shards, early["shard"]).otherwise(jumps(early, shards)["shard"]).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  groups_per_shard: int = 256) -> DataFrame:
    """Add each document's shard and its place there.

    Adds ``size`` (UTF-8 bytes of the text plus 8; a null text has none),
    ``text_crc32`` (0 for a null or empty text), ``law`` (``key``: key and
    shard count alone decide), ``shard``, ``slot`` (gapless from 0 in each
    shard) and ``grown_shard`` (the shard if there were one more). Columns of
    these names in the input are replaced. Rows with equal keys, null
    included, share a shard; equal rows get neighbouring slots.

    A shard's slots are numbered in ``groups_per_shard`` groups at a time, each
    starting after the rows of the earlier groups, so no task holds a shard.
    """
    added = {
        "size": F.coalesce(F.octet_length("_text"), F.lit(0)).cast("long") + 8,
        "text_crc32": F.crc32(F.coalesce(F.col("_text"), F.lit("")).cast("binary")),
        "law": F.lit("key"),
        "shard": jump_shard(F.col("_key"), shards),
        "grown_shard": jump_shard(F.col("_key"), shards + 1),
    }
    kept = [c for c in docs.columns if c not in {*added, "slot"}]
    # The key and the text may be columns that are replaced.
    packed = docs.select(*(F.col(c).alias(alias) for alias, c in (("_key", key), ("_text", text))), F.struct(F.lit(0).alias("_"), *kept).alias("_rest"))
    placed = packed.select("_key", "_rest", *(c.alias(name) for name, c in added.items())).withColumn(
        "_group", F.pmod(F.xxhash64("_key", "text_crc32", "size"), F.lit(groups_per_shard)))
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_group").agg(F.count("*").alias("_rows"))
              .select("shard", "_group", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_group").orderBy("_key", "text_crc32", "size")
    return (placed.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "_group"])
            .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
            .select(*unpacked(kept), "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
