"""Phrases against counting every word sequence in plain Python."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from marquee.llm import collocations
from marquee.llm.collocations import Summary, mine_collocations

DRAW = random.Random(11)
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least, most_words, limit):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 2 * a >= own[p[i:i + k]]}
        ranked = []
        for phrase in frequent.keys() - inside:
            a = own[phrase]
            score, cut = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        result += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:limit], 1)]
    return sorted(result)


def test_phrases_equal_plain_counts(spark):
    words = ["new", "York", "york", "City", "é", "ÉT", "of", "a.b", "the,", "\x0b", "\xa0x", "x\ty", "end.\n"]
    rows = [(DRAW.choice(["en", "de", None, "und"]), " ".join(DRAW.choices(words, range(13, 0, -1), k=DRAW.randrange(60)))) for _ in range(300)]
    rows += [("fr", None), ("fr", ""), ("it", "uno"), ("en", "a " * 5000)]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, rank int, phrase int")
    for most_words, limit in ((3, 2000), (4, 25)):
        got = sorted(map(tuple, mine_collocations(docs, 10, most_words, limit).collect()))
        assert got == plain(rows, 10, most_words, limit)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_a_summary_with_more_counters_than_mass_by_least_count_keeps_every_frequent_key():
    keys = np.array(DRAW.choices(range(5000), [1 / (i + 1) for i in range(5000)], k=40_000), np.uint32)
    summary = Summary(len(keys) // 10 + 1, 10)
    for start in range(0, len(keys), 1000):
        summary.merge(*np.unique(keys[start:start + 1000], return_counts=True))
    small = Summary(30, 10)
    for start in range(0, len(keys), 1000):
        small.merge(*np.unique(keys[start:start + 1000], return_counts=True))
    frequent = {key for key, count in Counter(keys.tolist()).items() if count >= 10}
    assert frequent <= set(summary.frequent().tolist()) and frequent <= set(small.frequent().tolist())
    assert 0 < small.error < 10


def test_hashes_are_counted_with_little_memory_besides_their_own():
    hashes = np.random.default_rng(5).integers(0, 1 << 64, 4_000_000, np.uint64)
    tracemalloc.start()
    sent = sum(len(keys.as_py()) // 4 for batch in collocations.counted_hashes(hashes, 3) for keys in batch["keys"])
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sent > 3_990_000 and peak < hashes.nbytes


def test_counts_do_not_depend_on_how_many_hashes_are_gathered(monkeypatch):
    texts = [" ".join(DRAW.choices("abcdefgh", k=DRAW.randrange(90))) for _ in range(60)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 60, "text": texts})

    def counts():
        found = Counter()
        for rows in collocations.count_hashes(iter([batch]), 3, 2):
            for part, *arrays in zip(*(column.to_pylist() for column in rows.columns)):
                keys, numbers = (np.frombuffer(values, np.uint32).tolist() for values in arrays)
                found.update({(part, key): number for key, number in zip(keys, numbers)})
        return found

    whole = counts()
    monkeypatch.setattr(collocations, "GATHERED", 100)
    monkeypatch.setattr(collocations, "ROW_MASS", 7)
    assert counts() == whole and sum(whole.values()) == sum(max(0, len(t.split()) - k) for t in texts for k in range(3))
