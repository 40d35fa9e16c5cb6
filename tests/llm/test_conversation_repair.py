"""Conversation repair against a search through all edits; all turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

import pytest

from marketstar.llm.conversation_repair import repair_conversations, summarise_repairs

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, audit, transcript) by a search over edit sequences in order of cost, then audit."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, initials, lines = heappop(queue)
        ready = re.fullmatch("(s?(ua)+)?", initials)
        if at == len(rows) and ready:
            return cost, audit, "\n".join(lines)
        state = (at, initials[-1:], initials == "s")
        if state in seen:
            continue
        seen.add(state)
        following = "a" if initials.endswith("u") else "u"
        name = {"u": "user", "a": "assistant"}
        heappush(queue, (cost + 5, audit + "I", at, initials + following, (*lines, f"{name[following]}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heappush(queue, (cost + 2, audit + "D", at + 1, initials, lines))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                heappush(queue, (cost + 1 + more, audit + "R", at + 1, initials + following, (*lines, f"{name[following]}:{text}")))
                initial = (role or " ")[:1]
                if initial == following or (initial == "s" and not initials):
                    heappush(queue, (cost + more, audit + "K", at + 1, initials + initial, (*lines, f"{role}:{text}")))


def expected(conversation):
    """The summary of one conversation's (turn, role, text) rows."""
    rows = sorted(conversation, key=lambda r: ((r[0] is not None, r[0] or 0), (r[1] is not None, r[1] or ""), (r[2] is not None, r[2] or "")))
    seen, judged = set(), []
    for _, role, text in rows:
        stripped = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = {turn for turn, _, _ in rows if turn is not None}
    count = lambda name: sum(fault == name for _, _, fault in judged)
    pairs = [(a[0] or "")[:1] + (b[0] or "")[:1] for a, b in zip(judged, judged[1:])]
    cost, audit, transcript = cheapest(judged)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(pair not in ("su", "ua", "au") for pair in pairs)
    return gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, sha256(transcript.encode()).hexdigest()


def random_conversation(draw, length):
    roles = draw.choice([["user", "assistant"], ["user"], ["system", "user", "assistant", None, "tool", ""]])
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Done. ", *[f"Line {k}." for k in range(length)]]
    return [(draw.choice([None, k, k, k, k + 1]), draw.choice(roles), draw.choice(texts)) for k in range(length)]


@pytest.mark.parametrize("chunk_rows", [1, 7, 4096])
def test_repairs_equal_a_search_through_all_edits(spark, chunk_rows):
    draw = random.Random(chunk_rows)
    conversations = {k: random_conversation(draw, draw.randint(1, 9)) for k in range(150)}
    conversations |= {1000 + k: random_conversation(draw, 60) for k in range(6)}
    # Long runs that never tell user from assistant, so that chunks stay open.
    conversations |= {2000: [(k, "user", f"Line {k}.") for k in range(101)], 2001: [(k, "user", f"line {k}") for k in range(50)], None: [(1, "user", "Hi.")]}
    rows = [(number, *row) for number, turns in conversations.items() for row in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = {r[0]: tuple(r)[1:] for r in summarise_repairs(repair_conversations(turns, chunk_rows=chunk_rows)).collect()}
    wanted = {number: expected(turns) for number, turns in conversations.items()}
    assert {k: (got.get(k), wanted[k]) for k in wanted if got.get(k) != wanted[k]} == {}


def test_repaired_rows_and_an_empty_table(spark):
    turns = spark.createDataFrame([(7, 0, "system", "Be brief."), (7, 1, "user", "Hello."), (7, 2, "user", "Hello."), (7, 4, "user", "Bye.")], COLUMNS)
    repaired = repair_conversations(turns.selectExpr("*", "1 place", "'x' code"))
    assert [tuple(r)[1:] for r in repaired.collect()] == [
        ("K", 0, "system", None, "system", "Be brief."),
        ("K", 1, "user", None, "user", "Hello."),
        ("D", 2, "user", "duplicate", None, "Hello."),
        ("R", 4, "user", None, "assistant", "Bye."),
    ]
    assert repair_conversations(turns.limit(0)).collect() == summarise_repairs(repair_conversations(turns.limit(0))).collect() == []
