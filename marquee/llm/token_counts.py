"""Count the tokens of each document in flat token files that have no index.

A file is nothing but token ids of fixed width; a separator id ends each
document. Byte ranges of the files are read and searched for separators apart
from each other, so that one large file keeps many executors busy. Documents
that cross ranges are stitched by a running scan over the ranges' last
separators and document counts.
"""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.workspace import materialize

BLOCK_BYTES = 1 << 20
TOKEN_TYPES = {2: "<u2", 4: "<u4"}


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The ``path`` and ``length`` of a folder's files; none is opened."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def document_tokens(files: DataFrame, separator: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: file ``path``, ``document`` (its place there, from 0), ``start`` (token) and ``n_tokens``.

    ``files`` has each file's path and length. Executors read ranges of
    ``block_bytes``, a multiple of ``token_bytes``, through Arrow, which opens
    local, HDFS, S3 and GCS paths. Files may have any size.

    Separators aren't counted. Two in a row enclose an empty document of 0
    tokens. Tokens after the last separator are a document with ``ended`` false.
    Empty files hold none; bytes short of a whole token at a file's end are an error.
    """
    spark = files.sparkSession
    ranges = (files.filter("length > 0")
              .select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes))).alias("block"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "block"))

    def scan(batches):
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                system, name = FileSystem.from_uri(quote(path, safe=":/@"))
                with system.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(block_bytes, block * block_bytes), TOKEN_TYPES[token_bytes])
                start = block * (block_bytes // token_bytes)
                ends = np.flatnonzero(tokens == separator) + start
                yield pa.RecordBatch.from_pydict({
                    "path": [path], "block": [block], "ends": pa.array([ends], pa.list_(pa.int64())), "n_ends": [len(ends)],
                    "final": pa.array(ends[-1:] if len(ends) else [None], pa.int64()), "stop": [start + len(tokens)]})

    found = materialize(ranges.mapInArrow(scan, "path string, block long, ends array<long>, n_ends long, final long, stop long"))
    # The running scan sees a few numbers per range; the separators themselves stay where they are.
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    last = F.lead("block").over(order).isNull()
    stitched = (found.select("path", "block", "n_ends", "final", "stop")
                .withColumn("open", F.coalesce(F.last("final", ignorenulls=True).over(before), F.lit(-1)) + 1)
                .withColumn("earlier", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
                .withColumn("rest", last & (F.coalesce(F.col("final") + 1, F.col("open")) < F.col("stop")))
                .select("path", "block", "open", "earlier", "rest", "stop"))
    bounds = (found.select("path", "block", "ends").join(stitched, ["path", "block"])
              .withColumn("ends", F.when(F.col("rest"), F.array_append("ends", F.col("stop"))).otherwise(F.col("ends"))))
    documents = bounds.select("path", "open", "earlier", "rest", "ends", F.posexplode("ends").alias("at", "end"))
    start = F.when(F.col("at") == 0, F.col("open")).otherwise(F.get("ends", F.col("at") - 1) + 1)
    open_end = F.col("rest") & (F.col("at") == F.size("ends") - 1)
    return documents.select("path", (F.col("earlier") + F.col("at")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"),
                            (~open_end).alias("ended"))
