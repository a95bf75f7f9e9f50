"""Repairing the structure of conversations at the least cost.

A conversation is well formed when an optional system turn comes first and user and assistant turns
alternate after it, ending with the assistant. Damaged ones are repaired by edits per turn: keep it (K,
free), give it the role that is due (R, 2), delete it (D, 3) or insert an empty turn before it or at
the end (I, 2). Blank turns and repetitions must go, and a turn that breaks off costs 1 if it stays. Of
the cheapest repairs the one whose edits spell the least text is taken.

What has been written so far matters only by its last role, so there are four states: nothing, a
system turn, a user turn, an assistant turn. The repair is found by divide and conquer: costs from the
beginning to the middle and from the end back to it meet there, the cheapest state to cross in (of equal
ones, that with the least edits before it) splits the conversation, and both halves are solved alike.
That takes memory in proportion to the turns, one byte each.

A long conversation lies in blocks of 4096 turns in different tasks. Each block is summed up by its costs
from every state to every other; a pass over these summaries finds the states at the blocks' borders,
and then the blocks are solved on their own.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common_lines import WHITE_SPACE
from tarmac.operators.keys import dense_keys
from tarmac.session import materialise

BLOCK = 4096
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
ALLOWED = {"su", "ua", "au"}

# A turn as one letter: its role's initial, in upper case if it breaks off; x for another role; - if it must go.
_LETTERS = "suaxSUAX-"
_DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NEVER = (math.inf, "")


def _steps(letter: str) -> list[list[tuple[float, str]]]:
    """The cheapest edits, least text first, that take one turn from every state to every other."""
    best = [[_NEVER] * 4 for _ in range(4)]
    stays = int(letter.isupper())
    for start in range(4):
        state = start
        for inserts in range(3):
            options = [("D", state, 3)]
            if letter != "-":
                options.append(("R", _DUE[state], 2 + stays))
                kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(letter.lower())
                if kept == _DUE[state] or kept == SYSTEM and state == NOTHING:
                    options.append(("K", kept, stays))
            for edit, end, cost in options:
                best[start][end] = min(best[start][end], (2 * inserts + cost, "I" * inserts + edit))
            state = _DUE[state]
    return best


_STEPS = {letter: _steps(letter) for letter in _LETTERS}
# What it takes to end a conversation in each state.
_ENDINGS = [(0, ""), (4, "II"), (2, "I"), (0, "")]


def _forward(letters: str, start: int) -> tuple[list[float], list[int]]:
    """Costs from a state over some turns to every state, and how the cheapest edits rank as text."""
    costs, ranks = [math.inf] * 4, [0] * 4
    costs[start] = 0
    for letter in letters:
        steps = _STEPS[letter]
        best = [min((costs[s] + steps[s][t][0], ranks[s], steps[s][t][1]) for s in range(4)) for t in range(4)]
        order = sorted(range(4), key=lambda t: best[t][1:])
        costs, ranks = [b[0] for b in best], [order.index(t) for t in range(4)]
    return costs, ranks


def _backward(letters: str, endings: Sequence[tuple[float, str]]) -> list[float]:
    """Costs from every state over some turns to the end."""
    costs = [e[0] for e in endings]
    for letter in reversed(letters):
        costs = [min(step[0] + cost for step, cost in zip(row, costs)) for row in _STEPS[letter]]
    return costs


def cheapest_edits(letters: str, start: int = NOTHING, end: int | None = None) -> list[str]:
    """The edits of every turn, those of inserted turns included, from a state to another or to a proper ending."""
    endings = _ENDINGS if end is None else [(0, "") if t == end else _NEVER for t in range(4)]
    if len(letters) == 1:
        return [min((step[0] + ending[0], step[1] + ending[1]) for step, ending in zip(_STEPS[letters][start], endings))[1]]
    middle = len(letters) // 2
    costs, ranks = _forward(letters[:middle], start)
    rest = _backward(letters[middle:], endings)
    crossing = min(range(4), key=lambda s: (costs[s] + rest[s], ranks[s]))
    return cheapest_edits(letters[:middle], start, crossing) + cheapest_edits(letters[middle:], crossing, end)


@functools.lru_cache(maxsize=100_000)
def _edits_with_roles(letters: str, start: int, end: int | None) -> list[dict[str, str]]:
    """Per turn its edits, and the role that each gives: u or a, or a dot where the turn keeps its own."""
    rows, state = [], start
    for letter, edits in zip(letters, cheapest_edits(letters, start, end)):
        roles = ""
        for edit in edits:
            if edit == "K" and letter in "sS":
                state = SYSTEM
            elif edit != "D":
                state = _DUE[state]
            roles += "." if edit in "KD" else ROLES[state][0]
        rows.append({"edits": edits, "roles": roles})
    return rows


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [[_forward(letters, s) for s in range(4)] for letters in batch["letters"].to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"], batch["first"], pa.array([[c for costs, _ in four for c in costs] for four in sums], pa.list_(pa.float64())),
            pa.array([[r for _, ranks in four for r in ranks] for four in sums], pa.list_(pa.int32()))], ["conv_id", "first", "costs", "ranks"])


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states that the cheapest repair is in before and after each block; blocks come in order, conversation by conversation."""
    for _, rows in _runs(batches, "conv_id"):
        costs, ranks, blocks, origins = [0, *[math.inf] * 3], [0] * 4, [], []
        for row in rows:
            best = [min((costs[s] + row["costs"][4 * s + t], ranks[s], s) for s in range(4)) for t in range(4)]
            order = sorted(range(4), key=lambda t: (best[t][1], row["ranks"][4 * best[t][2] + t]))
            costs, ranks = [b[0] for b in best], [order.index(t) for t in range(4)]
            blocks.append(row["first"])
            origins.append(bytes(b[2] for b in best))
        end = min(range(4), key=lambda t: (costs[t] + _ENDINGS[t][0], ranks[t]))
        states = [end]
        for origin in reversed(origins):
            states.append(origin[states[-1]])
        states.reverse()
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(states[:-1], pa.int32()),
                                          pa.array([*states[1:-1], None], pa.int32())], ["first", "start", "end"])


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[dict]]]:
    """Rows of sorted batches by key, read one after the other; a run is to be read before the next one."""
    rows = (row for batch in batches for row in batch.to_pylist())
    ahead = next(rows, None)

    def run(value: object) -> Iterator[dict]:
        nonlocal ahead
        while ahead is not None and ahead[key] == value:
            yield ahead
            ahead = next(rows, None)

    while ahead is not None:
        value = ahead[key]
        yield value, run(value)


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("edits", pa.string()), ("roles", pa.string())]))
    for batch in batches:
        edits = [_edits_with_roles(*key) for key in zip(*(batch[c].to_pylist() for c in ("letters", "start", "end")))]
        yield pa.RecordBatch.from_arrays([batch["places"], pa.array(edits, kind)], ["places", "edits"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all conversations with their edits (columns conv_id, turn, role and text; others are ignored).

    One row per edit: conv_id, place and step (their order), turn, role and text as they came, fault (blank,
    duplicate, truncated or null), edit (K, R, D or I), and new_role and new_text, null for a deleted turn.
    An inserted turn has a null role and text.

    Turns are taken by number, null first, and equal numbers by role and text. A null role or text counts as
    empty. A role counts by its first letter. Rows without a conv_id are one conversation. An empty
    table gives an empty result.
    """
    given = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    rows = dense_keys(given, ["conv_id", "turn", "role", "text"], key="place")
    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(F.col("end") == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNull(), initial).otherwise("-")
    judged = materialise(rows.select("place", "conv_id", F.substring("role", 1, 1).alias("initial"), end.alias("end"))
                         .join(firsts, "place", "left").withColumn("fault", fault)
                         .select("place", "conv_id", "fault", letter.alias("letter")), "judged")

    ordered = F.array_sort(F.collect_list(F.struct("place", "letter")))  # part of one conversation, at most a block
    blocks = materialise(judged.groupBy("conv_id", F.expr(f"place div {BLOCK}")).agg(ordered.alias("turns")).select(
        "conv_id", F.col("turns.place").alias("places"), F.array_join("turns.letter", "").alias("letters"), F.col("turns")[0]["place"].alias("first")), "blocks")
    cut = blocks.groupBy(F.col("conv_id").alias("_id")).agg(F.count("*").alias("n")).where("n > 1")
    name = turns.schema["conv_id"].dataType.simpleString()
    sums = blocks.join(cut, F.col("conv_id").eqNullSafe(F.col("_id")), "left_semi").select("conv_id", "first", "letters").mapInArrow(
        _summaries, f"conv_id {name}, first long, costs array<double>, ranks array<int>")
    borders = sums.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(_borders, "first long, start int, end int")
    edits = blocks.join(borders, "first", "left").select("places", "letters", F.coalesce("start", F.lit(NOTHING)).alias("start"), "end").mapInArrow(
        _solved, "places array<long>, edits array<struct<edits:string, roles:string>>")
    edits = edits.select(F.inline(F.arrays_zip("places", "edits"))).select(F.col("places").alias("place"), "edits.edits", "edits.roles")

    steps = (rows.join(judged.select("place", "fault"), "place").join(edits, "place")
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.length("edits"))))
             .withColumns({"edit": F.expr("substring(edits, step, 1)"), "due": F.expr("substring(roles, step, 1)"), "own": F.expr("step = instr(translate(edits, 'KRD', '###'), '#')")}))
    given_only = lambda c: F.when(F.col("own"), F.col(c)).alias(c)
    new_role = F.when(F.col("due") == "u", "user").when(F.col("due") == "a", "assistant").when(F.col("edit") == "K", F.col("role"))
    new_text = F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text"))
    return steps.select("conv_id", "place", "step", *[given_only(c) for c in ("turn", "role", "text", "fault")], "edit",
                        new_role.alias("new_role"), new_text.alias("new_text"))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = []
    for name, steps in _runs(batches, "conv_id"):
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        audit, digest, turns, first, turn, initial, lines = [], hashlib.sha256(), 0, None, None, None, 0
        for step in steps:
            audit.append(step["edit"])
            counts["cost"] += COSTS[step["edit"]] + (step["fault"] == "truncated" and step["edit"] != "D")
            if step["edit"] != "D":
                digest.update(f"{chr(10) if lines else ''}{step['new_role']}:{step['new_text']}".encode())
                lines += 1
            if step["edit"] == "I":
                continue
            if step["fault"]:
                counts[step["fault"]] += 1
            counts["illegal"] += initial is not None and initial + step["role"][:1] not in ALLOWED
            initial = step["role"][:1]
            if step["turn"] is not None:
                turns += step["turn"] != turn
                turn = step["turn"]
                first = turn if first is None else first
        gaps = turn - first + 1 - turns if turns else 0
        out.append({"conv_id": name, "gaps": gaps, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
        if len(out) == 1000:
            yield pa.RecordBatch.from_pylist(out)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out)


def repair_reports(steps: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its faults, the cost and text of its edits and a digest of what they give.

    ``gaps`` counts numbers missing between the first and the last turn, ``illegal`` neighbouring roles that
    can't follow each other. A digest needs its turns in order, so one task reads a conversation's
    turns one after the other; it keeps only their edits, a byte each.
    """
    name = steps.schema["conv_id"].dataType.simpleString()
    return steps.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(
        _reports, f"conv_id {name}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
