"""Repair the structure of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in alternation. Each turn is a symbol of its role and fault;
runs of equal symbols are collapsed. What a symbol costs from one role to the
next is a small matrix, a run's cost a power of it under (min, +), built from
cached squares. Costs are carried from the last run back to the first, then
the edits are chosen from the first turn on.

Turns reach a task in order and are read as a stream: only the symbols and the
edits of one conversation are in memory, never its texts.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
VISIBLE = r"[^\x20\x09-\x0D]"
ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"

# The state is the role of the turn before; a conversation may end in START or ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
END = (0, math.inf, math.inf, 0)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The state after a turn whose role may be chosen.
FREE = FOLLOWS["u"] | FOLLOWS["a"]

Symbol = tuple[str, int]
Costs = tuple[float, ...]


def after_inserts(costs: Costs) -> Costs:
    """The least cost from each state if turns may be inserted first; three inserts reach every state that any do."""
    for _ in range(3):
        costs = tuple(min(costs[q], INSERT_COST + costs[FREE[q]]) for q in STATES)
    return costs


def edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn after ``state``, in the order of the letters: edit, cost, next state."""
    role, fault = symbol
    yield "D", DELETE_COST, state
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if state in FOLLOWS.get(role, ()):
        yield "K", extra, FOLLOWS[role][state]
    yield "R", REROLE_COST + extra, FREE[state]


def apply(matrix: tuple[Costs, ...], costs: Costs) -> Costs:
    return tuple(min(map(sum, zip(row, costs))) for row in matrix)


@lru_cache(maxsize=4096)
def squared(symbol: Symbol, power: int) -> tuple[Costs, ...]:
    """The costs between states over 2 ** power turns of one symbol, inserts before each included."""
    if power:
        half = squared(symbol, power - 1)
        columns = [apply(half, column) for column in zip(*half)]
    else:
        columns = []
        for target in STATES:
            ends = tuple(0 if q == target else math.inf for q in STATES)
            columns.append(after_inserts(tuple(min(c + ends[to] for _, c, to in edits(symbol, q)) for q in STATES)))
    return tuple(zip(*columns))


def before_run(symbol: Symbol, count: int, costs: Costs) -> Costs:
    """Costs before ``count`` turns of one symbol, from those after them."""
    for power in range(count.bit_length()):
        if count >> power & 1:
            costs = apply(squared(symbol, power), costs)
    return costs


def unroll(symbol: Symbol, count: int, state: int, after: Costs, chosen: list[str]) -> int:
    """Append the least letters among the cheapest edits of a run, and give the state after it."""
    if count > 1:
        late = count // 2
        state = unroll(symbol, count - late, state, before_run(symbol, late, after), chosen)
        return unroll(symbol, late, state, after, chosen)
    before = before_run(symbol, 1, after)
    while True:
        choices = [(edit, to) for edit, cost, to in edits(symbol, state) if cost + after[to] == before[state]]
        inserted = INSERT_COST + before[FREE[state]] == before[state]
        if inserted and (not choices or choices[0][0] > "I"):
            chosen.append("I")
            state = FREE[state]
        else:
            chosen.append(choices[0][0])
            return choices[0][1]


def cheapest_edits(symbols: Iterable[Symbol]) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits: D(elete), I(nsert), K(eep), R(erole); ties go to the least text."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    costs = [after_inserts(END)]
    for symbol, count in reversed(runs):
        costs.append(before_run(symbol, count, costs[-1]))
    cost, state, chosen = costs.pop()[START], START, []
    for symbol, count in runs:
        state = unroll(symbol, count, state, costs.pop(), chosen)
    while END[state]:
        chosen.append("I")
        state = FREE[state]
    return cost, "".join(chosen)


def prepared(turns: DataFrame) -> DataFrame:
    """The columns of a turn, null roles and texts as empty ones, with a digest of the text to order and compare by."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        text.alias("text"), F.md5(text.cast("binary")).alias("digest"))


def read_in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows one after another in one partition."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def stream_rows(rows: DataFrame, convert, fields: str) -> DataFrame:
    """Rows of conv_id and ``fields`` that ``convert`` derives from an iterator over all rows of a partition."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for row in convert(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            found.append(row)
            size += 64 + len(row[-1])
            if size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), arrow.types)], schema=arrow)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), arrow.types)], schema=arrow)

    return rows.mapInArrow(run, schema)


def assess(turns: Iterable[tuple]) -> tuple:
    """Gaps, faults, illegal neighbours, cost and edits of one conversation, from (turn, role, fault) in order."""
    counts, gaps = Counter(), 0

    def symbols() -> Iterator[Symbol]:
        nonlocal gaps
        last_turn, last_role = None, None
        for turn, role, fault in turns:
            if last_turn is not None:
                gaps += max(0, turn - last_turn - 1)
            if last_role is not None:
                counts["illegal"] += last_role + role not in ("su", "ua", "au")
            last_turn, last_role = turn, role
            counts[fault] += 1
            yield role, fault

    cost, audit = cheapest_edits(symbols())
    return gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], counts["illegal"], cost, audit


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that mend it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    count in order of ``turn``, nulls first, then by role and by a digest of the
    text. Returns ``gaps`` (missing numbers between the least and the greatest
    turn), the numbers of ``blank``, ``duplicate`` (role and text seen earlier)
    and ``truncated`` turns by first fault, ``illegal`` (neighbouring roles that
    may not follow each other), ``cost`` and ``audit`` (a letter per edit). Rows
    with a null conv_id are one conversation; a null role is an unknown one, a
    null text is blank.
    """
    text = F.col("text")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    slim = prepared(turns).select(
        "conv_id", "turn", "role", "digest",
        F.when(~text.rlike(VISIBLE), BLANK).when(~text.rlike(ENDS_WELL), TRUNCATED).otherwise(SOUND).alias("fault"))
    marked = slim.withColumn("fault", F.when((F.col("fault") != BLANK) & (seen > 1), DUPLICATE).otherwise(F.col("fault")))

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            yield conversation, *assess(row[1:] for row in own)

    ordered = read_in_order(marked, "turn", "role", "digest").select("conv_id", "turn", F.left("role", F.lit(1)), "fault")
    return stream_rows(ordered, plan, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each mended conversation in order: conv_id, edit, role, text.

    ``plans`` comes from ``plan_repairs`` of the same turns. Inserted turns have
    an empty text. A conversation's rows stand next to each other in one
    partition; one that is deleted whole has none.
    """
    audits = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit("").alias("digest"), F.col("audit").alias("text"))
    own = prepared(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "digest", "text")

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            last = ""
            for edit in next(own)[2]:
                _, role, text = ("", "", "") if edit == "I" else next(own)
                if edit == "D":
                    continue
                if edit != "K":
                    role = "assistant" if last == "u" else "user"
                last = role[0]
                yield conversation, edit, role, text

    ordered = read_in_order(audits.union(own), "part", "turn", "role", "digest").select("conv_id", "role", "text")
    return stream_rows(ordered, repair, "edit string, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, from the result of ``repair_conversations`` as it is."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            sha, between = hashlib.sha256(), ""
            for _, role, text in own:
                sha.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conversation, sha.hexdigest()

    return stream_rows(repaired.select("conv_id", "role", "text"), digest, "repaired_sha256 string")
