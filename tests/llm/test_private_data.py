"""Personal data against plain Python; all addresses, numbers and names are made up for the tests."""

import random
import re

import pytest

from marquee.llm.private_data import KINDS, find_private

DRAW = random.Random(3)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def accepted(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) < 256 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    spans = [(m.start(), i, m.end(), m[0]) for i, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if accepted(kind, m[0])]
    return sorted(spans)


ODD = [None, "", " ", "a@b", "a@b.c@d.e@f", "x..y@z-.q.", "4111 1111-1111 1111", "0004111111111111111", "+1 (743) 555-3824)", "+12345678 9",
       "1.2.3.4.5.6.7.8", "255.0.0.256", "000255.1.1.1", "😀é ana@ex.org 😀 10.0.0.1", "1.2.3." + "4" * 4000, "a" * 20000 + "@", "ab.c@d.e " * 3000,
       "٣٣٣٣٣٣٣٣٣٣٣٣ 12٣.1.1.1"]


def test_spans_equal_plain_python(spark):
    texts = ODD + ["".join(DRAW.choices("0123456789.. --@@+()ab\n4111", k=DRAW.randrange(200))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, text, "kept out") for i, text in enumerate(texts)], "doc_id long, text string, terms string")
    got = {row.doc_id: [tuple(span) for span in row.private] for row in find_private(docs).collect()}
    assert got == {i: plain(text) for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def office(spark):
    """One address that a rare name nearly always goes with, told in different words each time, and copies of one text."""
    prose = [" ".join("".join(DRAW.choices("bcdfgaeiou", k=4)) for _ in range(30)) for _ in range(60)]
    told = [f"{p} ask Quillonby, at kay@firm.example {p[::-1]}" for p in prose[:12]]
    copies = ["Wendolin writes from wen@firm.example today"] * 20
    texts = [*told, *copies, *prose, "The list names Quillonby and ask again", "ask ask the of", None]
    return spark.createDataFrame([(i % 90, text) for i, text in enumerate(texts)], "doc_id long, text string")


def test_names_that_give_an_entity_away_are_removed(office):
    rows = find_private(office).collect()
    assert len(rows) == office.count()
    terms = {span.value for row in rows for span in row.private if KINDS[span.rank] == "term"}
    assert "Quillonby" in terms and "Wendolin" not in terms
    assert not any("Quillonby" in row.clean_text or "kay@" in row.clean_text for row in rows)
    assert any(row.clean_text.startswith("The list names [term] and") for row in rows)


def test_an_empty_table_gives_no_rows(spark):
    assert find_private(spark.createDataFrame([], "doc_id long, text string")).collect() == []
