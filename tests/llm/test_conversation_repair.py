"""Conversation repairs against a search over all edits; all turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from marquee.llm.conversation_repair import (
    BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, conversation_digests, plan_repairs, repair_conversations)

DRAW = random.Random(7)


def searched(symbols):
    """The cheapest edits by trying all, cheapest and least letters first."""
    open_ends, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(open_ends)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:]))
        for new in "ua":
            heapq.heappush(open_ends, (cost + 3, audit + "I", at, roles + new))
        if at < len(symbols):
            role, fault = symbols[at]
            heapq.heappush(open_ends, (cost + 4, audit + "D", at + 1, roles))
            if fault in (SOUND, TRUNCATED):
                extra = 3 * (fault == TRUNCATED)
                heapq.heappush(open_ends, (cost + extra, audit + "K", at + 1, roles + (role or "?")))
                for new in "ua":
                    heapq.heappush(open_ends, (cost + 3 + extra, audit + "R", at + 1, roles + new))


def test_edits_are_the_cheapest_and_least():
    for _ in range(1500):
        symbols = []
        for _ in range(DRAW.randrange(7)):
            symbols += [(DRAW.choice("ssuuuaaax") if DRAW.random() < .95 else "", DRAW.choice([SOUND] * 4 + [BLANK, DUPLICATE, TRUNCATED]))] * DRAW.choice([1, 1, 1, 2, 5])
        assert cheapest_edits(symbols) == searched(symbols)


def test_long_runs_are_repaired_fast():
    cost, audit = cheapest_edits([("u", SOUND)] * 100_001)
    assert cost == 3 * 50_001 and len(audit) in (100_001, 100_002)


def test_plans_and_repaired_turns(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"), (1, 5, "user", " \n"),
        (2, None, None, "Who?"), (2, 7, "assistant", "Me. \n"),
        (3, 0, "user", None), (None, 4, "user", "Lost."), (None, 4, "assistant", "Found."),
    ], "conv_id long, turn int, role string, text string").selectExpr("*", "0 as cost", "'' as audit", "1 as digest")
    plans = plan_repairs(turns)
    assert {row.conv_id: tuple(row)[1:] for row in plans.collect()} == {
        1: (2, 1, 1, 1, 1, 11, "KKKDD"), 2: (0, 0, 0, 0, 1, 3, "RK"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 6, "IKKI")}
    repaired = repair_conversations(turns, plans)
    texts = {}
    for row in repaired.collect():
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert texts[1] == ["system:Be kind.", "user:Hi!", "assistant:Hello"] and texts[2] == ["user:Who?", "assistant:Me. \n"]
    # Turns of one number are read by role.
    assert texts[None] == ["user:", "assistant:Found.", "user:Lost.", "assistant:"]
    digests = {row.conv_id: row.repaired_sha256 for row in conversation_digests(repaired).collect()}
    assert digests == {key: hashlib.sha256("\n".join(lines).encode()).hexdigest() for key, lines in texts.items()}


def test_an_empty_table_has_no_plans(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert plan_repairs(turns).collect() == [] and repair_conversations(turns, plan_repairs(turns)).collect() == []
