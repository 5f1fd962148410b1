"""Conversation repair against a search through all edits. All turns are made up."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from eventlake.llm.repair import repair_conversations, summarise_repairs

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """(cost, edits, repaired lines, faults) of sorted (role, text) turns, by the cheapest and then the ASCII-least way."""
    faults, seen = [], set()
    for turn in turns:
        letters = re.sub(r"[\x20\x09-\x0D]", "", turn[1])
        faults.append("blank" if not letters else "duplicate" if turn in seen else "truncated" if letters[-1] not in ".!?" else "")
        seen.add(turn)
    ways, done = [(0, "", 0, "", ())], set()
    while ways:
        cost, edits, i, at, lines = heapq.heappop(ways)
        if (i, at) in done:
            continue
        done.add((i, at))
        if i == len(turns) and at in ("", "a"):
            return cost, edits, "\n".join(lines), faults
        steps = [(2, "I", 0, to, (f"{NAMES[r]}:",)) for (a, r), to in NEXT.items() if a == at and r in NAMES]
        if i < len(turns):
            role, text = turns[i]
            steps.append((3, "D", 1, at, ()))
            if faults[i] not in ("blank", "duplicate"):
                broken = faults[i] == "truncated"
                if (at, role[:1]) in NEXT:
                    steps.append((broken, "K", 1, NEXT[at, role[:1]], (f"{role}:{text}",)))
                steps += [(2 + broken, "R", 1, to, (f"{NAMES[r]}:{text}",)) for (a, r), to in NEXT.items() if a == at and r in NAMES]
        for more, edit, forward, to, line in steps:
            heapq.heappush(ways, (cost + more, edits + edit, i + forward, to, lines + line))


@pytest.mark.parametrize("batch", [3, 10_000])  # small batches cut conversations into many parts
def test_repairs_equal_a_search_through_all_edits(spark, batch):
    rng, rows = random.Random(5), []
    for conversation in [*range(60), None]:
        for turn in range(rng.choice([1, 3, 8, 40])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Well", "", " \n", None, "Go on. ", f"It is {turn}."])
            rows += [(conversation, rng.choice([turn, turn, None]), role, text, 1)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    told = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        told[conversation].append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    want = {}
    for conversation, found in told.items():
        pairs = [t[2:] for t in sorted(found)]
        cost, edits, lines, faults = cheapest(pairs)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:], strict=False))
        want[conversation] = (edits, cost, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal,
                              hashlib.sha256(lines.encode()).hexdigest())
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, batch)
    try:
        repaired = repair_conversations(turns)
        got = {r[0]: tuple(r)[1:] for r in summarise_repairs(repaired).collect()}
        assert (repaired.where("NOT whole").count() > 60) == (batch == 3)
    finally:
        spark.conf.set(key, before)
    assert got == want
    assert summarise_repairs(repair_conversations(turns.limit(0))).count() == 0
