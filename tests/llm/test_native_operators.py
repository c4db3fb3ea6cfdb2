"""Sharding, mixing and line cleaning against plain Python on small, odd tables."""

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm.line_cleaning import clean_lines
from marquee.llm.mixing import mix_sources, source_targets
from marquee.llm.shards import assign_shards, jump_shard

SCHEMA = "doc_id long, text string, source string"
PROSE = "the quick brown fox jumps over the lazy dog while seven other animals watch from the hill."
TEXTS = [
    None, "", " \t\n ", "one", "a b c d e a b c d e", "a a a a a a a a", PROSE, PROSE,
    f"{PROSE}\nHome | About | Contact\nHome | About | Contact\n{PROSE.upper()}",
    "Home | News | Sport | Weather | Login | Help\nAll rights reserved, 2020\nbuy!! now!! cheap!! pills!!",
    "x\x0by\x0cz é𝒳 #*$%&|<> \r\n\r\nlast line here", f"{PROSE} " * 300, "\n".join(["same line again ok."] * 5),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, [None, "a", "b", "ü", "hot"][min(i % 7, 4)]) for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame([*rows, rows[6], rows[6]], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated(text):
    w = words(text)
    at = defaultdict(list)
    for i in range(len(w) - 4):
        at[tuple(w[i:i + 5])].append(i)
    return len({i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)})


def test_line_counts_equal_plain_python(docs):
    seen = Counter()
    for r in clean_lines(docs.drop("source").withColumn("kept", F.lit("clash"))).collect():
        seen[r.doc_id] += 1
        text = (TEXTS * 3)[3 if r.doc_id is None else r.doc_id] or ""
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars) == (len(words(text)), sum(map(len, words(text))))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeated(text)
        assert r.base_failed == (len(words(text)) < 10 or 100 * repeated(text) > 20 * len(words(text)))
        assert not (r.base_failed and r.kept)
    assert seen[6] == 3 and sum(seen.values()) == len(TEXTS) * 3 + 2


def test_repeated_words_of_a_very_long_text_are_exact(spark):
    """Among so many different windows, some agree in the bits of their hashes that are sorted first."""
    numbers = F.transform(F.sequence(F.lit(1), F.lit(4_200_000)), lambda i: F.hex(i))
    once_again = F.array(*(F.hex(F.lit(i)) for i in range(70, 75)))
    text = F.array_join(F.concat(numbers, once_again), " ")
    rows = clean_lines(spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))).select("n_words", "n_repeat_words").collect()
    assert rows == [(4_200_005, 10)]


def test_cleaning_drops_furniture_and_keeps_prose(spark):
    mixed = f"Home | About | Contact\n{PROSE}\nLicensed under some licence."
    furniture = "Home | News | Sport | Weather | Login | Help\nAll rights reserved, every one of them, since 2020"
    rows = {r.doc_id: r for r in clean_lines(spark.createDataFrame([(1, mixed), (2, furniture)], "doc_id long, text string")).collect()}
    assert rows[1].kept and rows[1].clean_text == PROSE
    assert not rows[2].base_failed and not rows[2].kept and rows[2].clean_text == ""


def test_slots_are_gapless_and_sizes_are_bytes(docs):
    out = assign_shards(docs.withColumn("slot", F.lit("clash")), 3, groups_per_shard=4).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
        data = (r.text or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 3)
    assert len(out) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("shards", [1, 7, 60])
def test_a_further_shard_takes_rows_only_into_itself(spark, shards):
    keys = spark.range(6000).select(jump_shard(F.col("id"), shards).alias("old"), jump_shard(F.col("id"), shards + 1).alias("new"))
    rows = keys.collect()
    moved = [r for r in rows if r.old != r.new]
    assert all(r.new == shards for r in moved)
    assert 0.5 < len(moved) * (shards + 1) / len(rows) < 1.6
    assert set(Counter(r.old for r in rows)) == set(range(shards))


def plain_targets(sizes):
    """Reshare the excess of full sources again and again until no target is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = total - sum(full.values())
        free = [s for s in names if s not in full]
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: 2 * sizes[s] for s in free if target[s] > 2 * sizes[s]}
        if not above:
            return full | target
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 10}, {"a": 100, "b": 5, "ä": 1000, None: 30, "z": 0}, {"a": 0},
                                   {f"s{i}": 7 * i * i % 90 + 1 for i in range(20)}])
def test_targets_equal_repeated_resharing(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = plain_targets(sizes)
    assert {r.source: pytest.approx(r.target) for r in got} == want


def test_mix_meets_targets_and_repeats_itself(spark):
    # Made-up texts of 1 to 40 words; one source holds most of the rows.
    rows = [(i, "w " * (i * 7 % 40 + 1), "hot" if i % 3 else f"s{i % 4}") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (sorted(mix_sources(d).select("doc_id", "source", "size", "target", "taken", "source_size").collect())
                    for d in (docs, docs.repartition(5)))
    assert first == again and len(first) == 3000
    taken, target = Counter(), {}
    for r in first:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)


def test_better_documents_are_taken_first(spark):
    docs = spark.createDataFrame([(i, "w w w w", "a" if i < 1000 else "b") for i in range(4000)], SCHEMA)
    mixed = mix_sources(docs, weight=F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.1)).filter("source = 'b'")
    copies = {r.odd: r.n for r in mixed.groupBy((F.col("doc_id") % 2).alias("odd")).agg(F.avg("copies").alias("n")).collect()}
    assert copies[0] > copies[1] + 0.3


def test_mix_of_odd_rows_and_of_none(docs, spark):
    mixed = mix_sources(docs.withColumn("size", F.lit("clash"))).collect()
    assert len(mixed) == docs.count() and all(r["size"] == len(words(r.text)) for r in mixed)
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty).count() == clean_lines(empty).count() == assign_shards(empty, 4).count() == 0
