"""Repair of conversations whose turns are missing, doubled, empty or given to the wrong role.

A sound conversation is empty or has an optional system turn and then user and assistant
turns by turns, each user turn answered. The repair reaches that form with the cheapest
edits (`COSTS`): it keeps, reroles and deletes turns and inserts empty ones. Blank and
duplicate turns must go; keeping one whose text breaks off costs a little. Among equally
cheap repairs the one whose edits, written as letters, come first in ASCII order is taken.

Each turn matters only by its role and fault, so the costs of repairing the rest of a
conversation, seen from its four possible places in the form, are one of a few vectors.
The repair goes backward over the turns and keeps the vectors at checkpoints, every
square root of their number; then it goes forward, works the vectors between two
checkpoints out again and writes the edits down.

Turns are sorted by conversation across the cluster and cut into parts of at most one
Arrow batch, so a conversation of any length is spread over many tasks. For each cut part
a table says what it does to any cost vector; chaining these small tables gives every part
its place and the costs behind it, and then all parts are repaired at once.

Results for unusual rows: rows with equal turn numbers are ordered by role and text, those
without a number come first; null roles and texts count as one space; rows without a
conversation id form one conversation; a role other than system, user and assistant (by
its first letter) can't be kept; an empty table gives no rows; further columns play no part.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import WORD_PATTERN, same, small_enough, stored

#: Edits and their costs. A kept or reroled turn whose text breaks off adds `BROKEN`.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
BROKEN = 1

ROLES = "sua"  # other roles have number 3
FAULTS = ("none", "blank", "duplicate", "truncated")

#: Places in a conversation: at its start, after the system turn, after a user turn, after an answer.
#: From each, the role that an inserted or reroled turn takes, and the place that it leads to.
_NEXT = {0: ("u", 2), 1: ("u", 2), 2: ("a", 3), 3: ("u", 2)}
_KEPT = {(0, 0): 1} | {(p, ROLES.index(role)): to for p, (role, to) in _NEXT.items()}
#: What completing a conversation costs from each place, and the edits that do it.
END = (0, 4, 2, 0)
_ENDING = ("", "II", "I", "")


@cache
def _step(turn: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before a turn, less their minimum, given those after it; and per place the edits up to it and where they lead."""
    role, fault = divmod(turn, 4)
    broken = BROKEN * (fault == 3)
    options = []
    for place in range(4):
        own = [(COSTS["D"] + after[place], "D", place)]
        if fault not in (1, 2):
            if (place, role) in _KEPT:
                own.append((COSTS["K"] + broken + after[_KEPT[place, role]], "K", _KEPT[place, role]))
            own.append((COSTS["R"] + broken + after[_NEXT[place][1]], "R", _NEXT[place][1]))
        options.append(own)
    # More than three inserts before one turn never pay.
    found = []
    for place in range(4):
        ways, inserted, at = [], "", place
        for _ in range(4):
            ways += [(len(inserted) * COSTS["I"] + cost, inserted + edit, to) for cost, edit, to in options[at]]
            inserted, at = inserted + "I", _NEXT[at][1]
        found.append(min(ways))
    least = min(cost for cost, _, _ in found)
    return tuple(cost - least for cost, _, _ in found), tuple((edits, to) for _, edits, to in found)


def _all_costs() -> list[tuple[int, ...]]:
    known = [END]
    for costs in known:
        known += {_step(turn, costs)[0] for turn in range(16)} - set(known)
    return known


#: Every cost vector that can stand behind a turn.
VECTORS = _all_costs()
_NUMBER = {v: k for k, v in enumerate(VECTORS)}


def edits_of(turns: bytes, after: int = 0, place: int = 0) -> list[str]:
    """The edits up to each turn, given the number of the cost vector behind the last one and the place before the first."""
    n, costs, kept, out = len(turns), VECTORS[after], {}, []
    gap = math.isqrt(n) + 1
    for i in range(n - 1, -1, -1):
        if i == n - 1 or (i + 1) % gap == 0:
            kept[i] = costs
        costs = _step(turns[i], costs)[0]
    for start in range(0, n, gap):
        end, steps = min(start + gap, n), []
        costs = kept[end - 1]
        for i in range(end - 1, start - 1, -1):
            costs, ways = _step(turns[i], costs)
            steps.append(ways)
        for ways in reversed(steps):
            edits, place = ways[place]
            out.append(edits)
    return out


def _effect(turns: bytes) -> list[int]:
    """For each cost vector behind these turns: the number of the one before them, then the place after them from each place.
    At the end, the role of the last turn."""
    out = []
    for costs in VECTORS:
        places = range(4)
        for turn in reversed(turns):
            costs, ways = _step(turn, costs)
            places = [places[to] for _, to in ways]
        out += [_NUMBER[costs], *places]
    return [*out, turns[-1] // 4]


def _marked(rows: DataFrame) -> DataFrame:
    """Each turn with its role and fault as one number, but for copies within one turn number; `copy_of` finds those."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("copy_of"))
    # Only texts that a conversation holds more than once need a comparison of their places.
    said = rows.groupBy("conv_id", "role", "copy_of").agg(
        F.count("*").alias("n"), F.min("turn").alias("first_turn"), F.count_if(F.col("turn").isNull()).alias("n_unnumbered"))
    said = said.where("n > 1").drop("n").withColumnsRenamed({"conv_id": "c", "role": "r", "copy_of": "t"})
    said = small_enough(stored(said), 100)
    rows = rows.join(said, same(rows, said, {"conv_id": "c", "role": "r", "copy_of": "t"}), "left")
    later = F.coalesce(F.col("turn").isNotNull() & ((F.col("n_unnumbered") > 0) | (F.col("turn") > F.col("first_turn"))), F.lit(False))
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = (F.when(~F.col("text").rlike(WORD_PATTERN), 1).when(later, 2).when(~last.isin(".", "!", "?"), 3).otherwise(0))
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return rows.select("conv_id", "turn", "role", "text", "copy_of", (number * 4 + fault).cast("int").alias("mark"))


def _same_as_before(column: pa.Array, last: pa.Array | None) -> np.ndarray:
    """Whether each value equals the one before it, null being equal to null; `last` ended the batch before."""
    joined = pa.concat_arrays([column[:1] if last is None else last, column])
    a, b = joined[1:], joined[:-1]
    equal = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(a.is_null(), b.is_null())).to_numpy(zero_copy_only=False)
    return equal if last is not None else np.append(False, equal[1:])


def _parts(rows: DataFrame) -> DataFrame:
    """Sorted turns packed into one row per conversation, or several where it may lie in several batches (`cut`)."""
    compared = ("conv_id", "turn", "role", "copy_of")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, last = 0, {}
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            equal = [_same_as_before(batch.column(c), last.get(c)) for c in compared]
            last = {c: batch.column(c)[n - 1 :] for c in compared}
            marks = batch.column("mark").to_numpy().astype(np.uint8)
            copies = np.logical_and.reduce(equal) & (marks % 4 != 1)
            marks[copies] = marks[copies] // 4 * 4 + 2
            first = np.flatnonzero(np.append(True, ~equal[0][1:]))
            bounds = np.append(first, n)
            cut = np.isin(np.arange(len(first)), (0, len(first) - 1))
            turns = [marks[a:b].tobytes() for a, b in pairwise(bounds)]
            ends = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id").take(pa.array(first)),
                pa.array((batch.column("range")[0].as_py() << 40) + at + first, pa.int64()),
                pa.array(cut),
                pa.array(turns, pa.binary()),
                pa.array([_effect(t) if c else None for t, c in zip(turns, cut, strict=True)], pa.list_(pa.int32())),
                pa.ListArray.from_arrays(ends, batch.column("role")),
                pa.ListArray.from_arrays(ends, batch.column("text")),
            ], names=["conv_id", "part", "cut", "marks", "effect", "roles", "texts"])
            at += n

    # Equal turn numbers are dealt by role and the start of the text too, as there may be many.
    dealt = rows.repartitionByRange(F.col("conv_id"), F.col("turn"), F.col("role"), F.left("text", F.lit(40)))
    dealt = dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("range", F.spark_partition_id())
    kind = rows.schema["conv_id"].dataType.simpleString()
    return stored(dealt.mapInArrow(
        pack, f"conv_id {kind}, part long, cut boolean, marks binary, effect array<int>, roles array<string>, texts array<string>"))


def _linked(parts: pd.DataFrame) -> pd.DataFrame:
    """Where the repair stands before each part of one conversation, and the costs behind it."""
    parts = parts.sort_values("part", ignore_index=True)
    after, costs = [], 0
    for effect in reversed(parts["effect"]):
        after.append(costs)
        costs = effect[5 * costs]
    parts["after"], places, place = after[::-1], [], 0
    for effect, costs in zip(parts["effect"], parts["after"], strict=True):
        places.append(place)
        place = effect[5 * costs + 1 + place]
    parts["place"] = places
    parts["last"] = parts.index == len(parts) - 1
    parts["role_before"] = [-1, *(effect[-1] for effect in parts["effect"][:-1])]
    return parts[["part", "after", "place", "last", "role_before"]]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation's cheapest repair, from rows with conv_id, turn, role and text.

    Columns: conv_id, part (conversations may come in several rows; ascending), whole (it is the only
    row), edits (letters of `COSTS`), cost, blank, duplicate, truncated (turns by their first fault),
    illegal (neighbouring turns whose roles can't follow each other) and turns, the repaired
    ones with role and text.
    """
    parts = _parts(_marked(turns))
    links = parts.where("cut").select("conv_id", "part", "effect").groupBy("conv_id").applyInPandas(
        _linked, "part long, after int, place int, last boolean, role_before int")
    links = small_enough(stored(links), 40)
    follows = {(ROLES.index(a), ROLES.index(b)) for a, b in ("su", "ua", "au")}
    names = {"u": "user", "a": "assistant"}

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.select(["marks", "roles", "texts", "after", "place", "last", "role_before"]).to_pylist():
                marks, place = row["marks"], row["place"]
                edits = edits_of(marks, row["after"], place)
                cost, told = 0, []
                for mark, done, role, text in zip(marks, edits, row["roles"], row["texts"], strict=True):
                    cost += BROKEN * (mark % 4 == 3 and done[-1] != "D")
                    for edit in done:
                        if edit == "D":
                            continue
                        new, to = _NEXT[place]
                        if edit == "K":
                            told.append((role, text))
                            to = _KEPT[place, mark // 4]
                        else:
                            told.append((names[new], text if edit == "R" else ""))
                        place = to
                if row["last"]:
                    edits.append(_ENDING[place])
                    for _ in _ENDING[place]:
                        new, place = _NEXT[place]
                        told.append((names[new], ""))
                edits = "".join(edits)
                roles = [m // 4 for m in marks]
                pairs = zip([row["role_before"], *roles], roles, strict=False)
                faults = [m % 4 for m in marks]
                out.append({
                    "edits": edits, "cost": cost + sum(COSTS[e] for e in edits),
                    **{FAULTS[k]: faults.count(k) for k in (1, 2, 3)},
                    "illegal": sum(a >= 0 and (a, b) not in follows for a, b in pairs),
                    "turns": [{"role": r, "text": t} for r, t in told],
                })
            done = pa.RecordBatch.from_pylist(out, schema=_REPAIRED)
            whole = pc.and_(pc.less(batch.column("role_before"), 0), batch.column("last"))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), whole, *done.columns],
                                             names=["conv_id", "part", "whole", *_REPAIRED.names])

    alone = {"after": 0, "place": 0, "last": True, "role_before": -1}
    rows = parts.drop("effect", "cut").join(links, "part", "left").fillna(alone)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(
        repair, f"conv_id {kind}, part long, whole boolean, edits string, cost long, blank long, duplicate long, "
                "truncated long, illegal long, turns array<struct<role: string, text: string>>")


_REPAIRED = pa.schema([
    ("edits", pa.string()), *((name, pa.int64()) for name in ("cost", *FAULTS[1:], "illegal")),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
])


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its edits, the summed counts and the SHA-256 of its repaired turns as `role:text` lines.

    Conversations in one row are summed up where they lie; a longer one streams through one task in order.
    """
    counts = ["cost", *FAULTS[1:], "illegal"]
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = repaired.select("conv_id", "part", "whole", "edits", *counts, F.size("turns").alias("n"), lines.alias("lines"))
    alone = rows.where("whole").select("conv_id", "edits", *counts, F.sha2("lines", 256).alias("repaired_sha256"))

    def stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, edits, digest, n = None, [], hashlib.sha256(), 0
        done = lambda: pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (of[0], "".join(edits), digest.hexdigest())], names=["conv_id", "edits", "repaired_sha256"]
        ).cast(schema)
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("edits", pa.string()), ("repaired_sha256", pa.string())])
            for row in batch.to_pylist():
                if of != (row["conv_id"],):
                    if of is not None:
                        yield done()
                    of, edits, digest, n = (row["conv_id"],), [], hashlib.sha256(), 0
                edits.append(row["edits"])
                if row["n"]:
                    digest.update(("\n" * (n > 0) + row["lines"]).encode())
                    n += row["n"]
        if of is not None:
            yield done()

    cut = rows.where("NOT whole")
    kind = repaired.schema["conv_id"].dataType.simpleString()
    told = cut.select("conv_id", "part", "edits", "n", "lines").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    told = told.mapInArrow(stream, f"conv_id {kind}, edits string, repaired_sha256 string")
    sums = cut.groupBy(F.col("conv_id").alias("c")).agg(*(F.sum(c).alias(c) for c in counts))
    joined = told.join(sums, told["conv_id"].eqNullSafe(sums["c"])).select(alone.columns)
    return alone.unionByName(joined)
