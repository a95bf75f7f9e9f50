"""Sessions over events that arrive late, repeated and in any order; all events are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tarmac.streaming.sessions import follow_sessions, user_sessions

DDL = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"


def plain_sessions(rows: list[tuple], gap: timedelta) -> set[tuple]:
    found = []
    for _, ts, user, kind, _ in sorted({r for r in rows if r[1] and r[2] is not None}, key=lambda r: (r[2], r[1])):
        if not found or found[-1][0] != user or ts - found[-1][2] > gap:
            found.append([user, ts, ts, 0, 0])
        found[-1][2] = ts
        found[-1][3] += 1
        found[-1][4] += kind == "purchase"
    return {tuple(s) for s in found}


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_stay_right_while_late_events_arrive(spark, tmp_path, seed):
    pick = random.Random(seed)
    start = datetime(2024, 2, 27)
    rows = [(k, start + timedelta(hours=pick.choice([1, 3, 6]) * pick.randrange(40)), pick.randrange(5), pick.choice(["purchase", "view", None]), None)
            for k in range(120)]
    rows += [(200, None, 1, "view", 1.0), (201, start, None, "view", 1.0), *rows[:20]]
    pick.shuffle(rows)
    schema = spark.createDataFrame([], DDL).schema
    source, state = str(tmp_path / "events"), str(tmp_path / "state")
    seen = []
    for k in range(4):
        # Each round starts a new stream that goes on from the saved progress.
        part = rows[k::4]
        seen += part
        spark.createDataFrame(part, DDL).coalesce(1).write.parquet(f"{source}/arrival={k}")
        follow_sessions(spark, source, schema, state)
        got = [tuple(r) for r in user_sessions(spark, state).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_sessions(seen, timedelta(hours=6))
    running = spark.read.parquet(f"{state}/running").where("batch = 3")
    assert running.count() <= 5 < len(got)
