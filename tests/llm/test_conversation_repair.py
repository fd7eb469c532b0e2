"""Conversation repair against dynamic programming over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from shelfwise.llm import conversation_repair as repair

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}


def plain_edits(rows):
    """Cost and letters of the cheapest edits, from the last row to the first, for every last role."""

    def inserted(best):
        for _ in range(4):
            for last, role in NEXT.items():
                if role in best:
                    cost, edits = best[role]
                    best[last] = min(best.get(last, (1e9, "")), (cost + 5, f"I{edits}"))
        return best

    best = inserted({"": (0, ""), "a": (0, "")})
    for role, fault in reversed(rows):
        now = {}
        for last, then in NEXT.items():
            options = [(best[last][0] + 2, f"D{best[last][1]}")]
            if fault != repair.LOST:
                extra = 5 if fault == repair.TRUNCATED else 0
                options.append((best[then][0] + extra + 1, f"R{best[then][1]}"))
                if role == then or (role == "s" and not last):
                    options.append((best[role][0] + extra, f"K{best[role][1]}"))
            now[last] = min(options)
        best = inserted(now)
    return best[""]


@pytest.mark.parametrize("length", [*range(9), 47, 48, 49, 97, 400])
def test_cheapest_edits_equal_dynamic_programming(length):
    rng = random.Random(length)
    for _ in range(200 if length < 9 else 3):
        rows = tuple((rng.choice(["u", "u", "a", "a", "s", "t", ""]), rng.choice([0, 0, 0, 1, 2])) for _ in range(length))
        assert repair.cheapest_edits(rows) == plain_edits(rows)


def test_long_faulty_conversation():
    rows = tuple(("uaas"[i % 4], i % 3) for i in range(4000))
    assert repair.cheapest_edits(rows) == plain_edits(rows)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Are you there?"),
        (1, 5, "assistant", "Yes."),
        (1, 5, "assistant", "Yes."),
        (2, 3, "assistant", " \t"),
        (2, None, "user", "And then"),
        (3, None, None, None),
        (None, 0, "user", "Who?"),
        (None, 1, "assistant", "You."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    found = {r.conv_id: tuple(r)[1:] for r in repair.find_faults(turns).collect()}
    assert found == {
        1: (2, 0, 1, 0, 2, 2 + 2, "KDKKD"),
        2: (0, 1, 0, 1, 0, 2 + 2, "DD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    mended = sorted((r.turn, r.role, r.text) for r in repair.repaired(turns).collect() if r.conv_id == 1)
    assert mended == [(0, "system", "Be kind."), (1, "user", "Are you there?"), (2, "assistant", "Yes.")]

    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 7, 7, None)], "conv_id bigint")
    digests = {r.conv_id: r for r in repair.repair_digests(turns, every).collect()}
    whole = "\n".join(f"{role}:{text}" for _, role, text in mended)
    assert set(digests) == {1, 2, 3, 7, None} and digests[1].repaired_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert digests[7].audit == "" and digests[7].repaired_sha256 == digests[2].repaired_sha256 == hashlib.sha256().hexdigest()
    assert repair.repair_digests(turns.limit(0)).count() == 0


def test_long_conversations_and_texts(spark):
    text = "concat(repeat('word ', if(id = 7, 300000, 1)), id, '.')"
    turns = spark.range(3001).selectExpr("4L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", f"{text} as text")
    row = repair.repair_digests(turns).first()
    assert (row.cost, row.audit) == (2, "K" * 3000 + "D")
    assert repair.repaired(turns).count() == 3000
