"""Mine the phrases whose words occur together more often than apart.

Nearly all word sequences of a corpus are rare, so they are never counted by
name. In the first pass, sequences are known by hashes; each partition of the
hashes keeps a Misra-Gries summary with more counters than its occurrences
divided by the least count, which can't lose a frequent one. What survives is
marked in a bitmap of fixed size. The second pass counts exactly what the bitmap
lets through: if it fills up, more rare phrases are counted in vain, but none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.line_cleaning import split_words
from marquee.llm.words import byte_texts, slices, word_keys
from marquee.workspace import materialize

LEAST_COUNT = 10
MOST_WORDS = 3
MOST_INSIDE_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000
UNKNOWN = "und"
MARKS = ".,;:!?\n\v\f\r"

# Occurrences in one partition of the hashes, how many of them a task gathers before it counts them and sends
# them on, and how many of those make up one row.
PARTITION_MASS = 8_000_000
GATHERED = 8_000_000
ROW_MASS = 500_000
# Bytes of text that the first pass takes apart at once; each takes some 15 bytes of memory.
TEXT_AT_ONCE = 2 << 20
BITMAP_BITS = 28

# Upper case to lower, tabs to blanks, and what ends a piece to a byte that no UTF-8 text has.
END = b"\xff"
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + MARKS.encode(), bytes(range(97, 123)) + b" " + END * len(MARKS))


def phrases(batch: pa.RecordBatch, most_words: int) -> Iterator[tuple[str, list[bytes], int, np.ndarray, np.ndarray]]:
    """Per language and length: the words, the places where phrases start, and a 64-bit key for each."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), byte_texts(batch.column("text"))):
        texts.setdefault(lang, []).append(text)
    for lang, own in texts.items():
        words = END.join(own).translate(PLAIN).replace(END, b" " + END + b" ").split()
        word, end = word_keys(words), np.uint64(xxhash.xxh3_64_intdigest(END))
        whole = word != end
        key, starts = np.full(len(words), xxhash.xxh3_64_intdigest(lang), np.uint64), whole
        for length in range(1, most_words + 1):
            if length > len(words):
                break
            key = key[:len(words) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + word[length - 1:]
            key ^= key >> np.uint64(29)
            starts = starts[:len(key)] & whole[length - 1:]
            places = np.flatnonzero(starts)
            yield lang, words, length, places, key[places] * np.uint64(0xBF58476D1CE4E5B9)


class Summary:
    """A Misra-Gries summary of hashed phrases.

    Beyond ``capacity`` counters, all counts are lowered until so many are left.
    ``error`` is by how much in all; it stays below ``least``, if need be by
    keeping more counters, so that no key that occurred ``least`` times is lost.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.error = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, places = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(places, np.concatenate([self.counts, counts])).astype(np.int64)
        if len(self.keys) > self.capacity:
            lowered = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            if self.error + lowered < self.least:
                left = self.counts > lowered
                self.keys, self.counts = self.keys[left], self.counts[left] - lowered
                self.error += int(lowered)

    def frequent(self) -> np.ndarray:
        return self.keys[self.counts + self.error >= self.least]


def counted_hashes(hashes: np.ndarray, split_bits: int) -> Iterator[pa.RecordBatch]:
    """The first ``32 + split_bits`` bits of the hashes with their counts, by ``part`` (the first ``split_bits``).

    Sorts ``hashes`` in place. A hash at the border of two rows may be in both.
    """
    hashes >>= np.uint64(32 - split_bits)
    hashes.sort()
    for start in range(0, len(hashes), ROW_MASS):
        keys, counts = np.unique(hashes[start:start + ROW_MASS], return_counts=True)
        parts = (keys >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        stops = [*starts[1:], len(keys)]
        yield pa.RecordBatch.from_arrays([
            pa.array(parts[starts], pa.int64()),
            pa.array([keys[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, stops)], pa.binary()),
            pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, stops)], pa.binary())], names=["part", "keys", "counts"])


def count_hashes(batches: Iterator[pa.RecordBatch], most_words: int, split_bits: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all phrases with their counts; memory doesn't grow with the texts."""
    gathered, size = np.empty(GATHERED, np.uint64), 0
    for part in slices(batches, "text", TEXT_AT_ONCE):
        for *_, keys in phrases(part, most_words):
            while len(keys):
                taken, keys = np.split(keys, [GATHERED - size])
                gathered[size:size + len(taken)] = taken
                size += len(taken)
                if size == GATHERED:
                    yield from counted_hashes(gathered, split_bits)
                    size = 0
    yield from counted_hashes(gathered[:size], split_bits)


def frequent_bitmap(docs: DataFrame, occurrences: int, least_count: int, most_words: int) -> np.ndarray:
    """A bitmap by the first ``BITMAP_BITS`` bits of the keys, with all phrases that occur ``least_count`` times."""
    split_bits = min(BITMAP_BITS - 3, max(0, math.ceil(math.log2(max(1, occurrences) / PARTITION_MASS))))
    kept_bits = BITMAP_BITS - split_bits
    # Twice the mean, since hashes don't deal out the occurrences evenly.
    capacity = 2 * occurrences // (least_count << split_bits) + 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, part, waiting, size = Summary(capacity, least_count), 0, [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                part, *arrays = (column[row].as_py() for column in batch.columns)
                waiting.append([np.frombuffer(values, np.uint32) for values in arrays])
                size += len(waiting[-1][0])
                if size > capacity:
                    summary.merge(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if waiting:
            summary.merge(*map(np.concatenate, zip(*waiting)))
        bits = np.zeros(1 << kept_bits - 3, np.uint8)
        places = summary.frequent() >> np.uint32(32 - kept_bits)
        np.bitwise_or.at(bits, places >> 3, np.uint8(1) << (places & 7).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([bits.tobytes()], pa.binary())], names=["part", "bits"])

    summaries = docs.mapInArrow(lambda batches: count_hashes(batches, most_words, split_bits), "part long, keys binary, counts binary")
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for part, bits in summaries.groupBy("part").applyInArrow(merge, "part long, bits binary").collect():
        start = part << kept_bits - 3
        bitmap[start:start + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def count_phrases(docs: DataFrame, occurrences: int, least_count: int, most_words: int) -> DataFrame:
    """Every phrase that occurs at least ``least_count`` times: lang, phrase (its words with blanks between), words, count."""
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_bitmap(docs, occurrences, least_count, most_words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for lang, words, length, places, keys in phrases(batch, most_words):
                bits = keys >> np.uint64(64 - BITMAP_BITS)
                marked = (bitmap.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                _, first, counts = np.unique(keys[marked], return_index=True, return_counts=True)
                found = [b" ".join(words[at:at + length]).decode() for at in places[marked][first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.string()),
                     pa.array([length] * len(found), pa.int32()), pa.array(counts, pa.int64())], names=["lang", "phrase", "words", "count"])

    counted = docs.mapInArrow(count, "lang string, phrase string, words int, count long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).filter(F.col("count") >= least_count)


def part_of(phrase: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def mine_collocations(docs: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS,
                      phrases_per_language: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of two to ``most_words`` words per language.

    ``docs`` has lang and text; other columns are ignored. Words are compared in
    lower case (A-Z) and phrases don't cross punctuation or line ends. A phrase
    is as strong as its weakest cut into two parts: ``a`` occurrences, squared,
    over the occurrences ``l`` and ``r`` of the parts, in millionths (``score``).
    Phrases that occur inside one longer frequent phrase at least half of the
    time are left out. Returns lang, ``rank``, phrase, a, l, r, ``n`` (words of
    the language) and score. Ties rank by count, then by phrase. A null language
    is ``und``; null and empty texts have no words.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    text = F.coalesce("text", F.lit(""))
    for mark in MARKS:
        text = F.replace(text, F.lit(mark), F.lit(" "))
    sizes = materialize(docs.groupBy("lang").agg(F.sum(F.size(split_words(text)).cast("long")).alias("n")))
    words = sizes.agg(F.sum("n")).first()[0] or 0

    counts = materialize(count_phrases(docs, words * most_words, least_count, most_words))
    candidates = counts.filter("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = (candidates.select("*", cut)
            .withColumn("left", part_of("phrase", F.lit(1), F.col("cut")))
            .withColumn("right", part_of("phrase", F.col("cut") + 1, F.col("words") - F.col("cut")))
            .join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    # Whole numbers of up to 38 digits.
    score = F.expr("(1000000 * (CAST(a AS DECIMAL(19)) * CAST(a AS DECIMAL(19)))) div (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    sizes_inside = F.explode(F.expr("filter(sequence(1, words - 1), size -> size > 1)")).alias("size")
    inside = (candidates.filter("words > 2").select("*", sizes_inside)
              .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
              .groupBy("lang", part_of("phrase", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(inside, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("longer") < MOST_INSIDE_PERCENT * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
            .withColumn("rank", F.row_number().over(strongest).cast("long")).filter(F.col("rank") <= phrases_per_language)
            .join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
