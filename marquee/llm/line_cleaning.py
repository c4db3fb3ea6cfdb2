"""Clean documents line by line, then reject those that lose too much text.

Lines of navigation, boilerplate or broken punctuation go; a document is kept
if enough of its characters are in the lines that stay. The counts that page
filters commonly use (words, symbols, repeated lines and passages) come along.
Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WORD

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_LOST_SHARE = 0.5

# Phrases of page furniture, matched in either case.
BOILERPLATE = (r"(?i)\b(all rights reserved|cookie policy|privacy policy|terms of (use|service)|licensed under|"
               r"enable javascript|click here|sign (in|up)|log ?in|subscribe to|share (this|on)|read more)\b")
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[#*$%&|<>»·!]"
ENDINGS = (".", "!", "?", ":", ";", "…", '"', "”", "’", "'", ")", "»", "。", "！", "？")

# A line longer than this is text, whatever furniture it mentions; a shorter one than the second must end like text.
FURNITURE_CHARS = 160
FRAGMENT_CHARS = 12


def keep_line(line: Column) -> Column:
    """True if a line reads like running text; an empty line does.

    Navigation and broken punctuation show as separators, symbols and
    exclamation marks, more than one in twelve characters.
    """
    marks = F.regexp_count(line, F.lit(MARKS)) * 12 > F.length(line)
    furniture = (F.length(line) <= FURNITURE_CHARS) & line.rlike(BOILERPLATE)
    fragment = F.length(line).between(1, FRAGMENT_CHARS) & ~F.substring(F.rtrim(line), -1, 1).isin(*ENDINGS)
    return ~(marks | furniture | fragment)


def split_words(text: Column) -> Column:
    """The words of a text; plain replacements and a one-character split are much faster than a pattern."""
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words within the windows that occur at least twice in the text.

    ``rows`` has the words of each text as the array ``_words``. A window is the
    64-bit hash of its words. In texts with equal windows, each window's place
    replaces the low bits of its hash, as many as the text's length needs: sorted
    as plain numbers, equal windows stand side by side. Their places, back in
    text order, cover stretches of words whose lengths are summed. The few that
    stand side by side are sorted once more by their whole hash, since in a text
    of millions of words the high bits of different windows can agree.
    """
    hashes, windows, ordered, low, alike = (F.col(c) for c in ("_hashes", "_windows", "_ordered", "_low", "_alike"))

    def window(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *(F.get(hashes, at + i) for i in range(1, WINDOW)))

    def beside(entry: Column, rank: Column) -> Column:
        following = entry.bitwiseXOR(F.get(ordered, rank + 1)).between(0, low)
        return F.coalesce(following, F.lit(False)) | F.coalesce(
            (rank > 0) & entry.bitwiseXOR(F.get(ordered, rank - 1)).between(0, low), F.lit(False))

    def equal(entry: Column, rank: Column) -> Column:
        return ((entry["hash"] == F.get(alike, rank + 1)["hash"]).eqNullSafe(True)
                | ((rank > 0) & (entry["hash"] == F.get(alike, rank - 1)["hash"])).eqNullSafe(True))

    def cover(state: Column, place: Column) -> Column:
        end = place + WINDOW
        return F.struct(end.alias("end"), (state["words"] + end - F.greatest(place, state["end"])).alias("words"))

    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    whole = F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))
    return (rows.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
            .withColumn("_windows", F.slice(F.transform(hashes, window), F.lit(1), whole))
            .withColumn("_low", F.pow(F.lit(2), F.ceil(F.log2(F.size("_words") + 1))).cast("long") - 1)
            .withColumn("_ordered", F.when(
                F.size(F.array_distinct(windows)) < F.size(windows),
                F.sort_array(F.transform(windows, lambda h, at: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(at)))))
            .withColumn("_places", F.transform(F.filter(ordered, beside), lambda e: e.bitwiseAND(low)))
            .withColumn("_alike", F.sort_array(F.transform("_places", lambda at: F.struct(
                F.get(windows, at.cast("int")).alias("hash"), at.alias("place")))))
            .withColumn("_places", F.sort_array(F.transform(F.filter(alike, equal), lambda e: e["place"])))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate("_places", none, cover)["words"], F.lit(0)))
            .drop("_hashes", "_windows", "_low", "_ordered", "_places", "_alike"))


def clean_lines(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, its verdict and the text that is left.

    ``docs`` has doc_id and text; other columns are dropped. Adds ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in five-word windows
    found twice or more), ``base_failed`` (under ``LEAST_WORDS`` words, or more
    than ``MOST_REPEATED_PERCENT`` of them repeated), ``lost_share`` (of
    characters), ``kept`` and ``clean_text``. A null text counts as empty and fails.
    """
    text, lines = F.col("_text"), F.col("_lines")
    counted = with_repeated_words(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_words", split_words(text))
        .withColumn("n_words", F.size("_words").cast("long")))
    return (counted.withColumn("_lines", F.split(text, "\n", -1))
            .withColumn("_filled", F.filter(lines, lambda line: line.rlike(WORD)))
            .withColumn("clean_text", F.array_join(F.filter(lines, keep_line), "\n"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
            .withColumn("n_dup_lines", (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("lost_share", 1 - F.length("clean_text") / F.greatest(F.length(text), F.lit(1)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= MOST_LOST_SHARE))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "lost_share", "clean_text"))
