"""Find and remove personal data, and the words that give it away.

Patterns with checks find e-mail addresses, IP addresses, card and phone
numbers. Words can disclose them all the same: a name that the corpus hardly
ever uses without a certain address tells whose address was removed. How much
a word tells is its pointwise mutual information with the entity, as a share of
what naming the entity itself would tell. Words above a threshold go too.
Column expressions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.line_cleaning import split_words
from marquee.workspace import materialize

# A lookbehind keeps a match from being tried at every character of a long run; \G allows a start right after the last match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Only texts that hold this character can match; a plain search for it is much faster than the pattern.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = r"0*+(?:[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])?"
IP_ADDRESS = rf"^{BYTE}(?:\.{BYTE}){{3}}$"
CARD_DIGITS, PHONE_DIGITS = (12, 19), (9, 15)

# What ends a word besides blanks; a term is a word that has letters enough to tell something.
MARKS = '.,;:!?"()'
PATTERNS["term"] = rf"[^\x20\x09-\x0D{MARKS}]++"
TELLING = r"\p{L}{3}"
KINDS = tuple(PATTERNS)
# Words within so many characters of an entity count as used with it.
CONTEXT_CHARS = 60
# A word needs this many different contexts with the entity, and this share of the entity's own information.
LEAST_CONTEXTS = 5
MOST_DISCLOSURE = 0.9
BLOCK = 256
SPANS = "array<struct<start:bigint,rank:int,end:bigint,value:string>>"
LONGEST = (1 << 31) - 16


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """For each number of an array the sum up to it; summed in blocks, so that long arrays don't take quadratic time."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)

    def sums(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        parts = F.transform(starts, lambda at: F.slice(numbers, at, F.lit(BLOCK)))
        before = F.aggregate(parts, F.array(F.lit(0).cast("long")),
                             lambda done, part: F.concat(done, F.array(F.element_at(done, -1) + total(part))))
        blocks = F.filter(F.arrays_zip(parts, before), lambda b: b["0"].isNotNull())
        return F.flatten(F.transform(blocks, lambda b: bind(b["0"], lambda part: F.transform(
            part, lambda _, i: b["1"] + total(F.slice(part, F.lit(1), i + 1))))))

    return bind(numbers, sums)


def may_match(text: Column, kind: str) -> Column:
    """True if the text has a match of the kind's pattern."""
    return text.contains(NEEDS.get(kind, "")) & text.rlike(PATTERNS[kind])


def located(text: Column, kind: str) -> Column:
    """Accepted matches of a kind: start, rank of the kind, end (in code points) and value."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(F.arrays_zip(found, F.split(text, pattern, -1)), lambda m: F.length(m["1"]) + F.coalesce(F.length(m["0"]), F.lit(0)))
    spans = F.transform(F.arrays_zip(found, running_totals(lengths)), lambda m: F.struct(
        (m["1"] - F.length(m["0"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["1"].alias("end"), m["0"].alias("value")))
    possible = F.filter(spans, lambda s: s["value"].isNotNull() & accepted(kind, s["value"]))
    return F.when(may_match(text, kind), possible).otherwise(F.array().cast(SPANS))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """True if the digits, every second one from the right doubled and its own digits added, sum to a multiple of ten."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.translate(d, "0123456789", "0246813579").cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def accepted(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    if kind == "ip":
        return value.rlike(IP_ADDRESS)
    if kind == "card":
        return F.when(F.length(digits(value)).between(*CARD_DIGITS), passes_luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(*PHONE_DIGITS)
    return F.lit(True)



def found_entities(text: Column) -> Column:
    """Each entity of a text with the words around it: an array of (entity, context), both in lower case."""

    def near(kind: str) -> Column:
        pattern = PATTERNS[kind]
        found, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
        around = F.transform(F.arrays_zip(found, pieces, F.slice(pieces, 2, LONGEST)), lambda m: F.struct(
            F.lower(m["0"]).alias("entity"),
            F.concat_ws(" ", F.right(m["1"], F.lit(CONTEXT_CHARS)), F.left(m["2"], F.lit(CONTEXT_CHARS))).alias("context")))
        return F.when(may_match(text, kind), F.filter(around, lambda m: m["entity"].isNotNull() & accepted(kind, m["entity"])))

    none = F.array().cast("array<struct<entity:string,context:string>>")
    return F.concat(*(F.coalesce(near(kind), none) for kind in KINDS if kind != "term"))


def terms(text: Column) -> Column:
    """The words of a text in lower case, without punctuation."""
    for mark in MARKS:
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return split_words(F.lower(text))


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """The words (column ``term``) that tell of some entity at least ``MOST_DISCLOSURE`` of what its own name would tell.

    ``docs`` has text. Contexts that are equal, as in copies of a document,
    count once.
    """
    contexts = materialize(docs.select(F.explode(found_entities(F.col("text"))).alias("found")).select("found.*").distinct())
    together = (contexts.select("entity", F.explode(F.array_distinct(terms(F.col("context")))).alias("term"))
                .filter(F.col("term").rlike(TELLING)).groupBy("entity", "term").agg(F.count("*").alias("both")).filter(F.col("both") >= LEAST_CONTEXTS))
    entities = contexts.groupBy("entity").agg(F.count("*").alias("named"))
    pairs = materialize(together.join(entities, "entity"))
    used = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("used"))
    total = F.lit(float(max(docs.count(), 2)))
    # The mutual information is log(both * total / (used * named)), the entity's own information log(total / named).
    share = F.log(F.col("both") * total / (F.greatest("used", "both") * F.col("named"))) / F.log(total / F.least("named", total / 2))
    return pairs.join(used, "term").filter(share >= MOST_DISCLOSURE).select("term").distinct()


def find_private(docs: DataFrame) -> DataFrame:
    """One row per document with its personal data and what is left without it.

    ``docs`` has doc_id and text; other columns are dropped. Adds ``private``
    (start, rank of the kind in ``KINDS``, end and value of each span, by start,
    then kind; code points, end exclusive) and ``clean_text``, in which each
    span is generalised to its kind. Null and empty texts hold nothing. Rows may repeat.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    telling = materialize(disclosing_terms(docs))
    keyed = docs.withColumn("digest", F.xxhash64("text"))
    hits = materialize(keyed.select("doc_id", "digest", F.explode(terms(F.col("text"))).alias("term"))
                       .join(telling, "term", "left_semi")
                       .groupBy(F.col("doc_id").alias("hit_id"), F.col("digest").alias("hit")).agg(F.collect_set("term").alias("terms")))
    text, telling_here = F.col("text"), F.coalesce("terms", F.array().cast("array<string>"))

    def is_telling(value: Column) -> Column:
        return F.array_contains(telling_here, F.lower(value))

    base = [located(text, kind) for kind in KINDS if kind != "term"]
    told = F.when(F.size(telling_here) > 0, F.filter(located(text, "term"), lambda s: is_telling(s["value"])))
    spans = F.sort_array(F.concat(*base, F.coalesce(told, F.array().cast(SPANS))))
    clean = F.when(F.size(telling_here) > 0, replaced(text, "term", is_telling)).otherwise(text)
    for kind in KINDS:
        if kind != "term":
            clean = replaced(clean, kind, lambda value, kind=kind: accepted(kind, value))
    return (keyed.join(hits, (F.col("digest") == F.col("hit")) & F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id", spans.alias("private"), clean.alias("clean_text")))


def replaced(text: Column, kind: str, accept: Callable[[Column], Column]) -> Column:
    """The text with the accepted matches of a kind generalised to its name in brackets."""
    pattern, label = PATTERNS[kind], F.lit(f"[{kind}]")

    def generalise(text: Column) -> Column:
        parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
        return F.when(may_match(text, kind), F.array_join(F.transform(parts, lambda m: F.concat(
            m["0"], F.when(m["1"].isNull(), "").when(accept(m["1"]), label).otherwise(m["1"]))), "")).otherwise(text)

    return bind(text, generalise)
