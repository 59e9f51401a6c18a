"""Conversation repair: equal to trying all edits, exact faults, and repaired texts that follow the plan.

All conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from crmworks.llm import conversations as co

SCHEMA = "conv_id long, turn long, role string, text string, edits int"
LEGAL = re.compile(r"(s?(ua)+)?\Z")


def all_edits(codes, most_inserts=3):
    """The cheapest edits of a short conversation, ASCII-least, by trying every combination."""
    best = None

    def go(i, roles, edits, cost, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(codes) and LEGAL.match(roles):
            best = min(best or (cost, edits), (cost, edits))
        if inserts < most_inserts:
            for role in "ua":
                go(i, roles + role, edits + "I", cost + 5, inserts + 1)
        if i < len(codes):
            role, fault = divmod(int(codes[i], 16), 4)
            go(i + 1, roles, edits + "D", cost + 2, inserts)
            if fault not in (1, 2):
                extra = 5 * (fault == 3)
                go(i + 1, roles + "xsua"[role], edits + "K", cost + extra, inserts)
                for new in "ua":
                    go(i + 1, roles + new, edits + "R", cost + extra + 1, inserts)

    go(0, "", "", 0, 0)
    return best


def test_all_short_conversations():
    for size in range(4):
        for codes in map("".join, product("04589bcd1f", repeat=size)):
            assert co.cheapest_edits(codes) == all_edits(codes), codes


def test_longer_conversations_across_checkpoints():
    draw = random.Random(2)
    for _ in range(60):
        codes = "".join(draw.choice("048c8c8cbf3d") for _ in range(draw.randrange(4, 8)))
        assert co.cheapest_edits(codes) == all_edits(codes, most_inserts=2), codes


def plain_codes(rows):
    """Packed faults of one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r or "", hashlib.sha256((x or "").encode()).digest(), x or "") for t, r, x in rows))
    seen, codes = set(), []
    for *_, role, _, text in rows:
        ends = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        fault = 1 if not ends else 2 if (role, text) in seen else 3 if ends not in ".!?" else 0
        seen.add((role, text))
        codes.append(f"{'xsua'.find(role[:1] or 'x') % 4 * 4 + fault if role[:1] in 'sua' and role else fault:x}")
    return "".join(codes), [(r, x) for *_, r, _, x in rows]


def apply_plain(rows, edits):
    out, rest = [], list(rows)
    for edit in edits:
        last = out[-1][0][:1] if out else ""
        fits = "assistant" if last == "u" else "user"
        if edit == "I":
            out.append((fits, ""))
            continue
        role, text = rest.pop(0)
        if edit != "D":
            out.append((role if edit == "K" else fits, text))
    assert not rest
    return out


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(4)
    texts = ["Hello.", "Yes!", "no end", " \t\n", None, "", "Why?\n", "x " * 5000 + ".", "É\x00.", "A.\x85", "Hello."]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None, "", "User"]
    rows = [(conv, draw.choice([None, 3, *range(8)]), draw.choice(roles), draw.choice(texts))
            for conv in [None, *range(60)] for _ in range(draw.randrange(1, 9))]
    rows += [(7, i // 2, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(9000)]
    return rows + rows[:10]


def test_plans_and_repaired_texts(spark, made_up):
    turns = spark.createDataFrame([(*r, 1) for r in made_up], SCHEMA)
    plans = co.repair_plans(turns)
    found = {r.conv_id: r for r in plans.collect()}
    repaired = co.repaired_turns(turns, plans)
    digests = {r.conv_id: r.sha256 for r in co.conversation_digests(repaired).collect()}
    assert set(found) == {r[0] for r in made_up}
    for conv, plan in found.items():
        own = [r[1:] for r in made_up if r[0] == conv]
        codes, rows = plain_codes(own)
        assert (plan.cost, plan.edits) == co.cheapest_edits(codes), conv
        numbers = {t for t, *_ in own if t is not None}
        assert plan.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [plan.blank, plan.duplicate, plan.truncated] == [sum(int(c, 16) % 4 == i for c in codes) for i in (1, 2, 3)]
        initials = [(a[0][:1] or "x") + (b[0][:1] or "x") for a, b in zip(rows, rows[1:])]
        assert plan.illegal == sum(pair not in ("su", "ua", "au") for pair in initials)
        result = apply_plain(rows, plan.edits)
        text = "\n".join(f"{role}:{text}" for role, text in result)
        assert digests.get(conv) == (hashlib.sha256(text.encode()).hexdigest() if result else None)


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = co.repair_plans(turns)
    assert plans.collect() == [] and co.repaired_turns(turns, plans).collect() == []
