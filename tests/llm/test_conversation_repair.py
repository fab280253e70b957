"""Conversation repair against a plain search over all edits. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from bizlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, conv string, audit string"
EMPTY = hashlib.sha256(b"").hexdigest()
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def conversations(spark, turns: list[tuple]):
    """Turns with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(*t, "clash", "clash") for t in turns], SCHEMA)


def expected(turns: list[tuple]) -> dict:
    """Report of one conversation given as (turn, role, text) in order, by trying every edit."""
    turns = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        last = text.rstrip(repair.BLANKS)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else
                      "truncated" if last not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i: int, before: str, inserts: int) -> tuple:
        found = [] if i < len(turns) or before not in ("", "a") else [(0, "", ())]
        new = "assistant" if before == "u" else "user"
        if inserts < 3:
            cost, audit, rest = best(i, new[0], inserts + 1)
            found.append((cost + 2, "I" + audit, (f"{new}:",) + rest))
        if i < len(turns):
            _, role, text = turns[i]
            cost, audit, rest = best(i + 1, before, 0)
            found.append((cost + 3, "D" + audit, rest))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                if (before, role[:1]) in FOLLOWS:
                    cost, audit, rest = best(i + 1, role[:1], 0)
                    found.append((cost + extra, "K" + audit, (f"{role}:{text}",) + rest))
                cost, audit, rest = best(i + 1, new[0], 0)
                found.append((cost + 2 + extra, "R" + audit, (f"{new}:{text}",) + rest))
        return min(found) if found else (10 ** 9, "", ())

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut of", "", None, " \n", "Fine. \n", "Zoë — ok?", "x" * 3000 + "."]
    cases = {c: sorted({draw.randrange(12): (draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 9))}
                       .items()) for c in range(150)}
    turns = [(c, t, r, x) for c, rows in cases.items() for t, (r, x) in rows]
    got = {r["conv_id"]: r.asDict() for r in repair.repair_report(conversations(spark, turns)).collect()}
    assert len(got) == len(cases)
    for c, rows in cases.items():
        want = expected([(t, r, x) for t, (r, x) in rows])
        assert {k: got[c][k] for k in want} == want, rows


@pytest.mark.parametrize("roles, audit, cost", [
    ("ua", "KK", 0), ("sua", "KKK", 0), ("s", "D", 3), ("a", "IK", 2), ("u", "KI", 2), ("au", "IKKI", 4), ("uaa", "KKIK", 2)])
def test_hand_worked_repairs(spark, roles, audit, cost):
    names = {"s": "system", "u": "user", "a": "assistant"}
    turns = [(1, i, names[r], f"Line {i}.") for i, r in enumerate(roles)]
    row = repair.repair_report(conversations(spark, turns)).first()
    assert (row["cost"], row["audit"]) == (cost, audit)


def test_repeated_rows_null_numbers_and_null_ids(spark):
    turns = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (None, None, "user", "Hm."),
             (None, None, "assistant", "Oh.")]
    got = {r["conv_id"]: r for r in repair.repair_report(conversations(spark, turns)).collect()}
    assert (got[1]["duplicate"], got[1]["audit"], got[1]["gaps"]) == (1, "KDK", 0)
    assert got[None]["gaps"] == 0 and got[None]["cost"] > 0
    only_blank = repair.repair_report(conversations(spark, [(7, 3, "user", None)])).first()
    assert (only_blank["audit"], only_blank["repaired_sha256"]) == ("D", EMPTY)
    assert repair.repair_report(conversations(spark, turns).limit(0)).count() == 0


def test_long_conversation_is_repaired_in_order(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(30_000)]
    row = repair.repair_report(conversations(spark, turns)).first()
    lines = "\n".join(f"{r}:{x}" for _, _, r, x in turns)
    assert row["cost"] == 0 and row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
