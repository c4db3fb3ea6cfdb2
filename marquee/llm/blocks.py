"""Corpus-wide statistics for documents in blocks.

Millions of n-grams are too many to be rows of their own. Documents are dealt
into blocks; each block packs its distinct n-grams into one sorted array for
every shard of the n-gram space, a shard answers all blocks at once, and each
block gets the answers together with its documents. The number of blocks and
shards is the session's number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def block_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block")


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of 64-bit keys, by their upper half; sorted keys have sorted shards."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard starts among sorted keys, and their number at the end."""
    return np.searchsorted(shard_of(keys, shards), np.arange(shards + 1, dtype=np.uint64))


def ask_corpus(docs: DataFrame, ask: Callable[[pa.Table], pa.Table], question: str,
               answer: Callable[[pa.Table], pa.Table], reply: str,
               finish: Callable[[pa.Table, pa.Table], pa.Table], result: str) -> DataFrame:
    """Let each block of ``docs`` (which has the column block) ask all shards, and finish with the replies.

    ``ask`` makes one row per shard from a block's documents, ``answer`` one row
    per block from all questions to a shard, and ``finish`` gets a block's
    documents and replies; ``question``, ``reply`` and ``result`` are the schemas.
    """
    replies = docs.groupBy("block").applyInArrow(ask, question).groupBy("shard").applyInArrow(answer, reply)
    return docs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(finish, result)
