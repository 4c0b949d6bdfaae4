"""Cheapest repairs against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from floodecon.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")


def faults(rows):
    """The first fault of each (role, text), if any."""
    out, seen = [], set()
    for role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """(cost, audit, turns) by trying edits in order of cost, then audit, without knowledge of the grammar's states."""
    found, queue = faults(rows), [(0, "", 0, ())]
    done = set()
    while queue:
        cost, audit, i, turns = heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if i == len(rows) and LEGAL.fullmatch(initials):
            return cost, audit, turns
        if not any(LEGAL.fullmatch(initials + rest) for rest in ("", "a", "ua")) or (i, initials[-1:], len(turns) == 0) in done:
            continue
        done.add((i, initials[-1:], len(turns) == 0))
        for role in ("user", "assistant"):
            heappush(queue, (cost + 5, audit + "I", i, (*turns, (role, ""))))
        if i < len(rows):
            (role, text), extra = rows[i], 5 * (found[i] == "truncated")
            heappush(queue, (cost + 2, audit + "D", i + 1, turns))
            if found[i] not in ("blank", "duplicate"):
                heappush(queue, (cost + extra, audit + "K", i + 1, (*turns, (role, text))))
                for other in ("user", "assistant"):
                    heappush(queue, (cost + 1 + extra, audit + "R", i + 1, (*turns, (other, text))))
    raise AssertionError


def plain_report(rows):
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    said = [row[1:] for row in rows]
    found = faults(said)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:], strict=False))
    cost, audit, repaired = plain_repair(said)
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def draw_conversations(n):
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", "Fine. ", "Über?", None]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    return {
        i: [(draw.choice([None, *range(12)]), draw.choice(roles), f"{draw.random()}." if draw.random() < 0.5 else draw.choice(texts)) for _ in range(draw.choice([1, 2, 4, 7, 11, 40]))]
        for i in [None, *range(n)]
    }


@pytest.mark.parametrize("segment", [conversations.SEGMENT, 3])
def test_repairs_match_a_plain_search(segment, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT", segment)  # 3: repairs carry over many segments
    for rows in draw_conversations(400).values():
        ordered = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        state, seen = conversations.Conversation(1), set()
        for turn, role, text in ordered:
            state.add(turn, role, text, (role, text) in seen)
            seen.add((role, text))
        found = state.report()
        assert tuple(found[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")) == plain_report(rows)


def test_reports_every_conversation(spark):
    made = draw_conversations(60)
    rows = [(i, *row, "x") for i, turns in made.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repeated string")
    ids = spark.createDataFrame([(i,) for i in [*made, 999, 999]], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in conversations.repair(turns, ids).collect()}
    assert found == {i: plain_report(rows) for i, rows in made.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert conversations.repair(turns.where("false")).count() == 0


def test_a_long_conversation_takes_little_time():
    state = conversations.Conversation(1)
    draw = random.Random(1)
    for i in range(20_000):
        state.add(i, draw.choice(["user", "assistant", "system"]), draw.choice(["Yes.", "no"]), draw.random() < 0.1)
    assert len(state.report()["audit"].replace("I", "")) == 20_000
