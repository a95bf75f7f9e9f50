"""Repairs of made-up conversations equal those of a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tarmac.llm import conversations
from tarmac.llm.conversations import cheapest_edits, repair_conversations, repair_reports

DDL = "conv_id long, turn long, role string, text string"


def plain_report(rows: list[tuple]) -> dict:
    """The faults and the cheapest repair of one conversation, found by keeping every state's best text of edits."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, seen, best = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), {"": (0, "", [])}

    def inserted(states: dict) -> dict:
        for _ in range(3):
            for state, (cost, audit, lines) in list(states.items()):
                role = "assistant" if state == "u" else "user"
                new = (cost + 2, audit + "I", lines + [f"{role}:"])
                states[role[0]] = min(states.get(role[0], new), new)
        return states

    for turn, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        # Inserted turns come right before a turn's own edit, so every text of edits is tried once.
        options = []
        for start, (cost, audit, lines) in best.items():
            for state, (more, inserts, added) in inserted({start: (0, "", [])}).items():
                cost2, audit2, lines2 = cost + more, audit + inserts, lines + added
                options.append((state, (cost2 + 3, audit2 + "D", lines2)))
                if fault not in ("blank", "duplicate"):
                    late, due = fault == "truncated", "assistant" if state == "u" else "user"
                    options.append((due[0], (cost2 + 2 + late, audit2 + "R", lines2 + [f"{due}:{text}"])))
                    if role[:1] == due[0] or role[:1] == "s" and state == "":
                        options.append((role[:1], (cost2 + late, audit2 + "K", lines2 + [f"{role}:{text}"])))
        best = {}
        for state, option in options:
            best[state] = min(best.get(state, option), option)
    ends = [(cost + more, audit + inserts, lines + added) for start, (cost, audit, lines) in best.items()
            for state, (more, inserts, added) in inserted({start: (0, "", [])}).items() if state in ("", "a")]
    cost, audit, lines = min(ends)
    turns = {r[0] for r in rows if r[0] is not None}
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **counts,
            "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def made_up_turns(n: int, seed: int) -> list[tuple]:
    """Turns invented for the test, with all kinds of faults."""
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "É. \t", "x ", None] + [f"Word {k}." for k in range(12)]
    return [(rng.choice([k, k, k, k + 1, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts))
            for k in range(n)]


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_equal_those_of_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    groups = {k: made_up_turns(1 + k % 9, k) for k in range(120)} | {None: made_up_turns(5, 500), 1000: made_up_turns(60, 501)}
    rows = [(name, *turn) for name, turns in groups.items() for turn in turns]
    # Other columns may have any name, those of the result included.
    turns = spark.createDataFrame([(*r, "x") for r in rows], DDL + ", place string")
    got = {r.conv_id: r.asDict() for r in repair_reports(repair_conversations(turns)).collect()}
    assert got == {name: {"conv_id": name, **plain_report(turns)} for name, turns in groups.items()}


def test_steps_tell_what_happens_to_each_turn(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 3, "user", "Bye.")]
    got = repair_conversations(spark.createDataFrame(rows, DDL)).orderBy("place", "step").select("turn", "fault", "edit", "new_role", "new_text").collect()
    assert [tuple(r) for r in got] == [
        (0, None, "K", "system", "Be kind."), (None, None, "I", "user", ""), (1, None, "K", "assistant", "Hello."),
        (2, "duplicate", "D", None, None), (3, None, "K", "user", "Bye."), (None, None, "I", "assistant", "")]


def test_no_turns(spark):
    assert repair_reports(repair_conversations(spark.createDataFrame([], DDL))).collect() == []


def test_long_conversations_need_little_depth():
    assert "".join(cheapest_edits("ua" * 50_000)) == "K" * 100_000
