"""What a word is, shared by all operators on document text.

A word is a run of characters other than the ASCII blanks (space, tab, line
feed, vertical tab, form feed, carriage return). The SQL pattern and
``bytes.split`` agree on that, and ``bytes.lower`` changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold from the checksum of its id as text; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def byte_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as UTF-8 bytes, nulls as empty ones."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_keys(words: list[bytes]) -> np.ndarray:
    """A 64-bit key for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of one text column, so that working memory stays small.

    A single longer text makes a batch of its own and stays whole.
    """
    for batch in batches:
        sizes = np.array([len(t) for t in byte_texts(batch.column(column))], np.int64)
        block = np.cumsum(sizes) // max_bytes
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, stop in zip(starts, np.append(starts[1:], len(block))):
            yield batch.slice(start, stop - start)


def pack(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs, and all others in one struct, safe from columns that it adds."""
    return docs.select(*needed, F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in needed)).alias("_rest"))


def unpacked(columns: list[str], *needed: str) -> list[Column]:
    """Columns of the table that was packed."""
    return [F.col(c) if c in needed else F.col("_rest")[c].alias(c) for c in columns]


def add_columns(docs: DataFrame, fields: str, describe: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Every row of ``docs`` with further columns that ``describe`` derives from batches having ``text``.

    ``fields`` is their DDL schema. Input columns of the same names are replaced.
    """
    added = StructType.fromDDL(fields)
    kept = docs.select(*(c for c in docs.columns if c not in added.names))
    types = to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            new = [pa.array(values, kind) for values, kind in zip(describe(batch), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *added.names])

    return kept.mapInArrow(run, StructType(kept.schema.fields + added.fields))
