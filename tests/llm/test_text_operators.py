"""Operators on whole texts against plain Python, on small tables with odd rows."""

import math
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.llm.decontamination import Passages, drop_contaminated, find_passages
from marquee.llm.jaccard_join import near_duplicates
from marquee.llm.language_id import add_language, has_letter, train_filters
from marquee.llm.ngram_model import score_texts
from marquee.llm.quality_model import add_quality, train_quality
from marquee.llm.secret_scan import add_secrets, find_secrets
from marquee.llm.token_counts import document_tokens, list_token_files

SCHEMA = "doc_id long, text string"
DRAW = random.Random(5)


def prose(words, letters="abcdefgh"):
    return " ".join("".join(DRAW.choices(letters, k=3)) for _ in range(words))


BASE = prose(120)


def changed(text, places):
    words = text.split()
    for i in places:
        words[i] = f"new{i}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    copies = [BASE, BASE.upper(), changed(BASE, [3]), changed(BASE, [3, 60]), changed(BASE, range(0, 120, 9)), BASE.replace(" ", "\n")]
    return [None, "", " \n", "one", "ONE", "a b c d", *copies, prose(90), prose(3000), *[changed(BASE, [i, i + 40]) for i in range(0, 70, 2)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA)


def test_near_copies_equal_all_pairs(docs, texts):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs.withColumn("size", F.lit(1))).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_word_statistics_of_the_model_are_exact(docs, texts):
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    rows = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0


def test_model_probabilities_sum_to_one_at_most(spark):
    # Every continuation of "a" in a language of three words, and one unseen word.
    learned = [(i, t, True) for i, t in enumerate(["a b", "a b", "a c", "b a"])]
    asked = [(10 + i, t, False) for i, t in enumerate(["a", "a a", "a b", "a c", "a z"])]
    rows = spark.createDataFrame([*learned, *asked], f"{SCHEMA}, learn boolean")
    score = {r.doc_id: r.score for r in score_texts(rows, F.col("learn")).collect()}
    assert score[12] > score[13] > score[14]
    assert sum(10 ** score[i] for i in range(10, 15)) <= 1


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(30, "abcde" if i % 2 else "vwxyz"), "xa" if i % 2 else "xv") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 + 3!", None), (902, "", "xv")], f"{SCHEMA}, lang string")
    found = add_language(docs, train_filters(docs.filter("doc_id < 100"))).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if r.doc_id < 900)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id >= 900] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in add_language(docs, train_filters(docs.limit(0))).collect()} == {"und"}


def test_more_languages_than_a_mask_has_bits(spark):
    draw = random.Random(6)
    words = {f"l{n:03}": ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(20)] for n in range(150)}
    rows = [(n, " ".join(draw.choices(own, k=40)), lang) for n, (lang, own) in enumerate([*words.items()] * 4)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    found = add_language(docs, train_filters(docs.filter("doc_id < 450"))).filter("doc_id >= 450").collect()
    assert len(found) == 150 and all(r.lang_pred == r.lang for r in found)


def test_quality_of_held_out_texts(spark):
    good = [(i, f"{prose(40)}.") for i in range(0, 300, 2)]
    bad = [(i, "!! ".join(prose(40).upper().split())) for i in range(1, 300, 2)]
    docs = spark.createDataFrame([*good, *bad, (999, None)], SCHEMA)
    labels = docs.filter("doc_id < 200").select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    scored = add_quality(docs.withColumn("score", F.lit("clash")), train_quality(docs, labels)).collect()
    assert all(r.predicted == 1 - r.doc_id % 2 for r in scored if r.doc_id < 300)
    assert all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in add_quality(docs, train_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_secrets_follow_constants_to_sensitive_names(spark):
    # All credentials here are made up for the test.
    source = 'SEED = "q9X2mL7vR4tK"\nlabel = "harmless-text-12"\nauth_token = SEED + "zP5w"\nmotd: "password"\n'
    plain = "é Token: 'abcdefgh' AKIAABCDEFGHIJKL " + "0f" * 16 + " secret=short"
    rows = spark.createDataFrame([(1, source), (2, plain), (3, None), (4, "")], SCHEMA)
    found = {r.doc_id: [(s.kind, s.secret) for s in r.secrets] for r in add_secrets(rows).collect()}
    assert ("literal", "q9X2mL7vR4tK") in found[1] and "harmless-text-12" not in str(found[1])
    assert found[2] == [("assign", "Token: 'abcdefgh"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0f" * 16)]
    assert found[3] == found[4] == []


@pytest.mark.parametrize("line, secret", [
    # All credentials here are made up for the test.
    ("AWS_SECRET_ACCESS_KEY=q9X2mL7vR4tK/K7MDENG/zP5w+a==", "q9X2mL7vR4tK/K7MDENG/zP5w+a=="),
    ("private_key: 9f8Gk2LmQp7Xz1Rt", "9f8Gk2LmQp7Xz1Rt"),
    ("[db]\r\n  signing.key = q9X2!mL7v;R4tK  ; old\r\nport = 1", "q9X2!mL7v;R4tK"),
    ("export APP_PASSPHRASE=correcthorsebattery # new", "correcthorsebattery"),
    ("private_key: it-9f8Gk2LmQp7Xz1Rt\nother: 1", "it-9f8Gk2LmQp7Xz1Rt"),
    ('api_token: str = "q9X2mL7vR4tK"', "q9X2mL7vR4tK"),
    ('const apiKey: string = "q9X2mL7vR4tK"', "q9X2mL7vR4tK"),
    ('private_key: Optional[str] | None = "q9X2mL7vR4tK"', "q9X2mL7vR4tK"),
    ("self.private_key = private_key", None),
    ("private_key = load_key(path9)", None),
    ("credentials = settings.google.account", None),
    ("export PRIVATE_KEY=$OTHER_NAME", None),
    ("Author: Nightingale", None),
    ("private_key: see the manual for this", None),
    ("private_key:\nnext_line_9f8Gk2", None),
])
def test_unquoted_and_typed_values(line, secret):
    assert [s["secret"] for s in find_secrets(line) if s["kind"] == "literal"] == [secret] * bool(secret)


def test_edited_benchmark_items_are_found(spark):
    item, other = prose(40), prose(40)
    edited = item[:50] + "#" + item[53:100] + item[102:]
    rows = [(1, f"x {item.upper()} y"), (2, f"{prose(50)} {edited} tail"), (3, item[:80]), (4, None), (5, prose(500)), (6, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in find_passages(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 0 and 0 < found[2, 7] <= 5
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    assert drop_contaminated(docs, items.limit(0)).count() == 6


def test_items_without_their_head_or_with_repeated_openings_are_found():
    draw = random.Random(8)
    item = "".join(draw.choices("abcdefgh ", k=78)).join("xy")
    passages = Passages([(1, item)])
    assert passages.search(item[1:]) == [(1, 1, 79)] and passages.search(item[4:] + " tail") == [(1, 4, 76)]
    repeated = item[:16] + item[:30] + "#" + item[31:]
    assert passages.search(repeated) == [(1, 1, 96)]
    for _ in range(300):
        text = list(item[draw.randrange(6):] + item[:draw.randrange(40)] + item)
        for at in draw.sample(range(len(text)), draw.randrange(12)):
            text[at] = draw.choice(["", "#", text[at] * 2])
        score, end = passages.distance(0, "".join(text))
        assert passages.search("".join(text)) == ([(1, score, end)] if score <= 4 else [])


@pytest.mark.parametrize("block_bytes", [8, 64, 1 << 20])
def test_documents_of_token_files_across_byte_ranges(spark, tmp_path, block_bytes):
    lengths = {"a 1%": [3, 0, 11, 1], "b": [], "c": [9], "long": [0, 1, 4999, 2, 0]}
    for name, sizes in lengths.items():
        (tmp_path / name).write_bytes(b"".join(b"\x01\x00" * n + b"\x09\x00" for n in sizes))
    (tmp_path / "open").write_bytes(b"\x01\x00\x09\x00" + b"\x02\x00" * 6)
    files = list_token_files(spark, str(tmp_path))
    rows = document_tokens(files, 9, block_bytes=block_bytes).orderBy("path", "document").collect()
    expected = [(name, i, sum(sizes[:i]) + i, n, True) for name, sizes in lengths.items() for i, n in enumerate(sizes)]
    assert [(r.path.rsplit("/", 1)[1], r.document, r.start, r.n_tokens, r.ended) for r in rows] == [
        *expected, ("open", 0, 0, 1, True), ("open", 1, 2, 6, False)]


def test_bytes_short_of_a_token_are_an_error(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\x01\x00\x09")
    with pytest.raises(Exception, match="buffer size must be a multiple"):
        document_tokens(list_token_files(spark, str(tmp_path)), 9).collect()


def test_no_rows_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == score_texts(none, F.lit(True)).count() == add_secrets(none).count() == 0


def test_values_built_from_values_take_no_longer():
    """Made-up source text whose constants double, or grow, with each line."""
    start = time.monotonic()
    assert find_secrets('s = "ab"\n' + "s = s + s\n" * 10_000) == []
    assert len(find_secrets('q = "x8Kz-Lm3"\n' + 'q = q + "x8Kz-L"\n' * 10_000 + "api_token = q\n")) == 10_001
    assert time.monotonic() - start < 10


def test_short_benchmark_items_match_whole_words_and_reject_nothing(spark):
    items = spark.createDataFrame([(1, "cat"), (2, "a"), (3, BASE[:200])], "item_id long, text string")
    docs = spark.createDataFrame([(1, "concatenate"), (2, "The Cat, a pet"), (3, f"x {BASE}"), (4, "a")], SCHEMA)
    assert sorted((r.doc_id, r.item_id) for r in find_passages(docs, items).collect()) == [(2, 1), (2, 2), (3, 3), (4, 2)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [1, 2, 4]


def test_numerals_are_no_letters():
    assert not any(map(has_letter, (None, "", "½ ² ① 12_3"))) and has_letter("① é")
