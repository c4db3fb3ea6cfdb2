"""Identify languages with Bloom filters of character n-grams, one bit per language.

Each language has a Bloom filter of its most common n-grams. The filters are
bit-sliced: tables of 64-bit masks, as many as the languages need, in which each
bit belongs to one language, so one lookup tells 64 languages whether they have
an n-gram. The language whose share of
hits is largest, after taking off the hits that its filter gives by chance, is
the prediction.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import add_columns, slices

GRAM_BYTES = 4
SLOTS = 1 << 17
MASK_BITS = 64
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
UNKNOWN = "und"
# Letters, and numerals such as ½ or ①, which the pattern can't tell from them.
LETTERLIKE = re.compile(r"[^\W\d_]")
# Bytes of letters stay (ASCII letters and all bytes of other characters); the rest become blanks.
LETTER_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageFilters:
    """Predictable languages, the masks of their filters (a row of slots for each 64), and each filter's chance hits."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in LETTERLIKE.finditer(text or ""))


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, as numbers, and the row of each; those across a blank are left out."""
    rows = [f" {t or ''} ".lower().encode() for t in texts]
    data = LETTER_BYTES[np.frombuffer(b"".join(rows), np.uint8)]
    code = np.zeros(max(0, len(data) - GRAM_BYTES + 1), np.uint32)
    for i in range(GRAM_BYTES):
        code |= data[i:i + len(code)].astype(np.uint32) << np.uint32(8 * i)
    inner = np.ones(len(code), bool)
    for i in range(1, GRAM_BYTES - 1):
        inner &= data[i:i + len(code)] != 32
    ends = np.cumsum([len(r) for r in rows])
    at = np.flatnonzero(inner)
    return code[at], np.searchsorted(ends, at, side="right")


def slots(codes: np.ndarray) -> np.ndarray:
    """The filter slots of each n-gram, one row per hash function."""
    return (codes.astype(np.uint64) * MULTIPLIERS[:, None]) >> np.uint64(64 - SLOTS.bit_length() + 1)


def train_filters(labelled: DataFrame, docs_per_language: int = 2000, grams_per_language: int = 3000) -> LanguageFilters:
    """Learn the filters from rows with text and lang.

    Fits on a bounded sample: about ``docs_per_language`` different texts of
    each language, those whose hashes are in the lowest part of all hashes. It
    is cut where the texts are read; only the sample is shuffled. Rows without
    text or language are left out. The driver gets ``grams_per_language`` rows
    per language.
    """
    named = labelled.select("lang", "text").filter("lang is not null and text is not null")
    texts = named.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02)).collect()
    part = F.create_map(*(F.lit(x) for lang, count in texts for x in (lang, docs_per_language / max(count, 1))))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    sample = (named.filter(draw < part[F.col("lang")]) if texts else named).dropDuplicates()

    def count(batches):
        for batch in slices(batches, "text"):
            names = batch.column("lang").dictionary_encode()
            code, row = grams(batch.column("text").to_pylist())
            keys = np.unique(row.astype(np.uint64) << np.uint64(32) | code)  # once per document
            language = names.indices.to_numpy()[(keys >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
            found, docs = np.unique(language << np.uint64(32) | keys & np.uint64(0xFFFFFFFF), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64))),
                 pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(docs)], names=["lang", "gram", "docs"])

    counts = sample.mapInArrow(count, "lang string, gram long, docs long").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    most = Window.partitionBy("lang").orderBy(F.desc("docs"), "gram")
    top = (counts.withColumn("_place", F.row_number().over(most)).filter(F.col("_place") <= grams_per_language)
           .select("lang", "gram").toPandas())
    learned = [(language, np.unique(slots(own.to_numpy()))) for language, own in top.groupby("lang")["gram"]]
    masks = np.zeros((-(-len(learned) // MASK_BITS), SLOTS), np.uint64)
    for at, (_, own) in enumerate(learned):
        masks[at // MASK_BITS, own] |= np.uint64(1 << at % MASK_BITS)
    fill = np.array([len(own) / SLOTS for _, own in learned])
    return LanguageFilters([language for language, _ in learned], masks, fill ** len(MULTIPLIERS))


def identify(texts: list[str | None], filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """The language of each text and a score from 0 to 1, the corrected share of its n-grams found."""
    code, row = grams(texts)
    places = slots(code)
    total = np.bincount(row, minlength=len(texts))
    shares = np.zeros((len(texts), max(1, len(filters.languages))))
    for at, chance in enumerate(filters.chance):
        if at % MASK_BITS == 0:
            found = filters.masks[at // MASK_BITS][places]
            found = found[0] & found[1] & found[2]
        hits = np.bincount(row[(found >> np.uint64(at % MASK_BITS) & np.uint64(1)).astype(bool)], minlength=len(texts))
        shares[:, at] = (hits / np.maximum(total, 1) - chance) / (1 - chance)
    best, score = shares.argmax(1), shares.max(1).clip(0, 1)
    known = np.array([bool(filters.languages) and has_letter(t) for t in texts], bool)
    return [filters.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def add_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Every row with ``lang_pred`` and ``score``; columns of these names in the input are replaced.

    The language is ``und`` with score 0 if the text is null or has no letter,
    or if nothing was learned. A tie goes to the first language by name.
    """
    return add_columns(docs, "lang_pred string, score double",
                       lambda batch: list(identify(batch.column("text").to_pylist(), filters)))


def keep_lettered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, the same that ``add_language`` gives a language if any was learned."""
    def run(batches):
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array([has_letter(t) for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
