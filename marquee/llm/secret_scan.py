"""Find secrets in source and configuration text by what their values are assigned to.

Three plain patterns find assigned, access-key and hexadecimal secrets. Beyond
those, assignments are read as pairs of a name and literals: constants carry
their literals on to the names that use them, and a literal counts as a secret
if a sensitive name receives it and it looks random enough. Literals are quoted,
or, as in env, INI, YAML and properties files, all that follows up to the end of
the line or a comment.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marquee.llm.words import add_columns

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE = 8
KINDS = ("assign", "access", "hex", "literal")

STRING = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'"""
TERM = rf"(?:{STRING}|[A-Za-z_$][\w$.]*+)"
# A type between name and value (up to 1,000 characters in its brackets), as in ``key: str = "..."``, ``key: Optional[str] = "..."`` or ``key: &'static str = "..."``.
TYPE = r"""(?::[ \t]*+(?:&(?:'\w++[ \t]++)?)?[\w.$]++(?:[\[<][\w.$,|?\[\]<> \t]{0,1000}[\]>])?[?!]?(?:[ \t]*+\|[ \t]*+[\w.$]++)*+[ \t]*+(?==[^=>]))?"""
PAIR = re.compile(rf"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["']?\]?[ \t]*+{TYPE}(?::=|=>|[=:])[ \t]*+({TERM}(?:[ \t]*+\+[ \t]*+{TERM})*+)?""")
BARE = re.compile(r"""(?![=:~>]|//)[^\s"'{}<>]++(?=[ \t\r]*+$|[ \t]++[#;])""", re.M)
# Unquoted code: a call, a variable, or a dotted path of names.
CODE = re.compile(r"[A-Za-z_$][\w$.]*\(.*|\$[A-Za-z_]\w*|[A-Za-z_$]+(?:\.[A-Za-z_$]+)+[;,)]*")
PART = re.compile(TERM)
# How surely a name, in lower case without separators, holds a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "apikey": 1.0,
             "privatekey": 1.0, "accesskey": 1.0, "credential": 0.9, "auth": 0.7, "signingkey": 0.9}
LEAST_SCORE = 1.8
# Characters beyond this number are counted in proportion only.
MANY = 1e9


@dataclass(frozen=True, slots=True)
class Value:
    """What a name holds: own literals, the values it was built from, and how often each character occurs in all of it."""

    spans: list[tuple[int, int]]
    parts: list[Value]
    characters: dict[str, float]


def combined(text: str, spans: list[tuple[int, int]], parts: list[Value]) -> Value:
    """A value without its text, which may double with each line."""
    characters: dict[str, float] = Counter(c for start, end in spans for c in text[start:end])
    for part in parts:
        for c, n in part.characters.items():
            characters[c] = characters.get(c, 0) + n
    if (length := sum(characters.values())) > MANY:
        characters = {c: n / length * MANY for c, n in characters.items()}
    return Value(spans, parts, characters)


def literal_score(name: str, characters: dict[str, float]) -> float:
    """The name's weight times the bits per character of the value; 0 for short values, phrases and templates."""
    plain = re.sub(r"[^a-z]|author(?!i[sz])", "", name.lower())
    weight = max((w for word, w in SENSITIVE.items() if word in plain), default=0.0)
    length = sum(characters.values())
    if not weight or length < LEAST_VALUE or any(c.isspace() or c in "{}<>" for c in characters):
        return 0.0
    return weight * -sum(n / length * math.log2(n / length) for n in characters.values())


def bare_literal(text: str, pair: re.Match) -> list[tuple[int, int]]:
    """The span of an unquoted value that ends its line, unless it is code or repeats its own name."""
    if pair.start() and not text[pair.start() - 1].isspace():
        return []
    value = BARE.match(text, pair.end() if pair[2] is None else pair.start(2))
    if not value or CODE.fullmatch(value[0]) or value[0].rstrip(";,)") == pair[1].rpartition(".")[2]:
        return []
    return [value.span()]


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants assigned before.

    Values keep links to those they are built from; each is followed once, so a
    text that builds values from values takes no longer than another.
    """
    constants: dict[str, Value | None] = {}
    secrets = []
    for pair in PAIR.finditer(text):
        spans, parts = [], []
        for part in PART.finditer(text, *pair.span(2)) if pair[2] else ():
            if part[0][0] in "\"'":
                spans.append((part.start() + 1, part.end() - 1))
            elif (known := constants.get(part[0].rpartition(".")[2])) and all(end <= pair.start() for _, end in known.spans):
                parts.append(known)
        if not spans and not parts:
            spans = bare_literal(text, pair)
        value = combined(text, spans, parts) if spans or parts else None
        constants[pair[1].rpartition(".")[2]] = value
        if value and literal_score(pair[1], value.characters) >= LEAST_SCORE:
            secrets.append(value)
    found, seen, open_values = set(), set(), list(secrets)
    while open_values:
        value = open_values.pop()
        if id(value) not in seen:
            seen.add(id(value))
            found.update(span for span in value.spans if span[0] < span[1])
            open_values += value.parts
    return sorted(found)


def find_secrets(text: str | None) -> list[dict]:
    """All secrets of a text by start, then kind; a literal inside an assigned secret isn't told twice."""
    if not text:
        return []
    lower, spans = text.lower(), []
    if any(word in lower for word in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    assigned = list(spans)
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        at = 0
        for start, end in assigned_literals(text):
            while at < len(assigned) and assigned[at][2] < end:
                at += 1
            if at == len(assigned) or assigned[at][1] > start:
                spans.append(("literal", start, end))
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [{"kind": kind, "start": start, "end": end, "secret": text[start:end]} for kind, start, end in spans]


def add_secrets(docs: DataFrame) -> DataFrame:
    """Every row with ``secrets``: kind, start, end (code points, end exclusive) and text of each secret found.

    None are found in null and empty texts. An input column of that name is replaced.
    """
    return add_columns(docs, "secrets array<struct<kind string, start long, end long, secret string>>",
                       lambda batch: [[find_secrets(t) for t in batch.column("text").to_pylist()]])
