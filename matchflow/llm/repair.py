"""Repair of conversation structure with the fewest costs.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
exchange. Turns are kept, given another role or deleted, and empty ones are inserted, at the least
total cost; of the cheapest repairs the one counts whose letters (D, I, K, R) come first.

Costs of finishing are worked out backwards, and only those at checkpoints are stored, about the
square root of the turns apart; walking forward, what lies between is worked out again. Long
conversations are cut into blocks. The costs through a block are a small table, so blocks are worked
on by themselves, and only their tables are put together for a whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.tables import stored

BLOCK = 4096  # turns that are held together
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3

# What stands last: nothing yet, a system, user or assistant turn; and the role that follows it.
STATES = "-sua"
FOLLOWING = [2, 2, 3, 2]
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
# A turn's kind: its role's initial (or another one), and 4 more if truncated, 8 more if it must go.
INITIALS = "sua?"


def _inserts() -> np.ndarray:
    costs = np.full((4, 4), np.inf)
    for state in range(4):
        at, cost = state, 0
        while costs[state, at] == np.inf:
            costs[state, at], at, cost = cost, FOLLOWING[at], cost + INSERT
    return costs


def _edits(kind: int) -> dict[str, np.ndarray]:
    """Cost of each edit of a turn from every state, with the state after it: (4, 2)."""
    extra, nowhere = TRUNCATED * (kind // 4 == 1), (np.inf, 0)
    goes = kind >= 8
    return {
        "D": np.array([(DELETE, s) for s in range(4)]),
        "K": np.array([(extra, KEPT[s, INITIALS[kind % 4]]) if (s, INITIALS[kind % 4]) in KEPT and not goes else nowhere for s in range(4)]),
        "R": np.array([nowhere if goes else (REROLE + extra, FOLLOWING[s]) for s in range(4)]),
    }


def _step(kind: int) -> np.ndarray:
    """Least cost from state to state over one turn and any inserts before it."""
    one = np.full((4, 4), np.inf)
    for edit in EDITS[kind].values():
        for state, (cost, after) in enumerate(edit):
            one[state, int(after)] = min(one[state, int(after)], cost)
    return (INSERTS[:, :, None] + one[None]).min(axis=1)


INSERTS = _inserts()
EDITS = [_edits(kind) for kind in range(12)]
STEPS = np.array([_step(kind) for kind in range(12)])
END = INSERTS[:, [0, 3]].min(axis=1)  # cost of finishing after the last turn


def costs_through(kinds: np.ndarray) -> np.ndarray:
    """Least costs from every state before some turns to every state after them."""
    costs = np.where(np.eye(4, dtype=bool), 0, np.inf)
    for kind in kinds[::-1]:
        costs = (STEPS[kind][:, :, None] + costs[None]).min(axis=1)
    return costs


def _forward(kinds: np.ndarray, after: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each turn's kind with the costs of finishing before and after it."""
    size, marks, costs = isqrt(len(kinds)) + 1, {len(kinds): after}, after
    for i in range(len(kinds) - 1, -1, -1):
        costs = (STEPS[kinds[i]] + costs).min(axis=1)
        if i % size == 0:
            marks[i] = costs
    for begin in range(0, len(kinds), size):
        end = min(begin + size, len(kinds))
        between = [marks[end]]
        for i in range(end - 1, begin - 1, -1):
            between.append((STEPS[kinds[i]] + between[-1]).min(axis=1))
        for i in range(begin, end):
            yield kinds[i], between[end - i], between[end - i - 1]


def cheapest_edits(kinds: np.ndarray, after: np.ndarray, state: int, last: bool) -> tuple[list[tuple[str, int]], int]:
    """The first of the cheapest edits, each with the state after it, and the last state.
    ``after`` has the costs of finishing after these turns; ``last`` tells that no more follow."""
    out: list[tuple[str, int]] = []
    for kind, before, later in _forward(kinds, after):
        done = False
        while not done:
            for letter in "DIKR":
                if letter == "I":
                    cost, new, left = INSERT, FOLLOWING[state], before
                else:
                    (cost, new), left = EDITS[kind][letter][state], later
                if cost + left[int(new)] == before[state]:
                    state, done = int(new), letter != "I"
                    out.append((letter, state))
                    break
    while last and STATES[state] in "su":
        state = FOLLOWING[state]
        out.append(("I", state))
    return out, state


def _blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as blocks of one conversation each. Rising numbers keep their order."""
    number, own, rows = TaskContext.get().partitionId() << 33, None, []

    def block() -> pa.RecordBatch:
        roles, texts, kinds = zip(*rows)
        return pa.record_batch([pa.array([own], pa.int64()), pa.array([number]), pa.array([list(roles)]), pa.array([list(texts)]),
                                pa.array([bytes(kinds)])], names=["conv_id", "block", "roles", "texts", "kinds"])

    for batch in batches:
        for conv, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and (conv != own or len(rows) == BLOCK):
                yield block()
                number, rows = number + 1, []
            own = conv
            rows.append(row)
    if rows:
        yield block()


def _through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds = [np.frombuffer(k, np.uint8) for k in batch.column("kinds").to_pylist()]
        yield pa.record_batch([batch.column("conv_id"), batch.column("block"), batch.column("kinds"), pa.array(
            [costs_through(k).ravel().tolist() for k in kinds], pa.list_(pa.float64()))], names=["conv_id", "block", "kinds", "costs"])


def _finishing(blocks: pa.Table) -> pa.Table:
    """For each block of a conversation the costs of finishing after it, and before it."""
    blocks = blocks.sort_by("block")
    after = [END]
    for costs in reversed(blocks.column("costs").to_pylist()):
        after.append((np.array(costs).reshape(4, 4) + after[-1]).min(axis=1))
    after.reverse()
    n = len(blocks)
    return pa.table({"conv_id": blocks.column("conv_id"), "block": blocks.column("block"), "nth": pa.array(range(n), pa.int64()),
                     "last": [i == n - 1 for i in range(n)], "cost": pa.array([int(after[0][0])] * n, pa.int64()),
                     "after": pa.array([v.tolist() for v in after[1:]], pa.list_(pa.float64()))})


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state after each block for every state before it."""
    for batch in batches:
        kinds, after, last = (batch.column(c).to_pylist() for c in ("kinds", "after", "last"))
        ends = [[cheapest_edits(np.frombuffer(k, np.uint8), np.array(a), s, end)[1] if np.isfinite(
            (costs_through(np.frombuffer(k, np.uint8)) + np.array(a)).min(axis=1)[s]) else 0 for s in range(4)]
            for k, a, end in zip(kinds, after, last)]
        yield pa.record_batch([*(batch.column(c) for c in ("conv_id", "block", "after", "last")), pa.array(ends, pa.list_(pa.int32()))],
                              names=["conv_id", "block", "after", "last", "ends"])


def _starts(blocks: pa.Table) -> pa.Table:
    """The state before each block of a conversation."""
    blocks, states = blocks.sort_by("block"), [0]
    for ends in blocks.column("ends").to_pylist()[:-1]:
        states.append(ends[states[-1]])
    return blocks.select(["conv_id", "block", "after", "last"]).append_column("state", pa.array(states, pa.int32()))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {2: "user", 3: "assistant"}
    for batch in batches:
        for row in batch.to_pylist():
            edits, _ = cheapest_edits(np.frombuffer(row["kinds"], np.uint8), np.array(row["after"]), row["state"], row["last"])
            turns, out = zip(row["roles"], row["texts"]), []
            for letter, state in edits:
                role, text = ("", "") if letter == "I" else next(turns)
                out.append((letter, role if letter in "DK" else names[state], text))
            n = len(out)
            yield pa.record_batch([pa.array([row["conv_id"]] * n, pa.int64()), pa.array([row["block"]] * n, pa.int64()), pa.array(range(n), pa.int64()),
                                   *(pa.array(c, pa.string()) for c in (zip(*out) if out else ([], [], [])))],
                                  names=["conv_id", "block", "place", "edit", "role", "text"])


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault: blank, duplicate (role and text stand earlier in the conversation)
    or truncated (the last visible character ends no sentence); else null."""
    visible = r"[^\x20\x09-\x0D]"
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return turns.withColumn("fault", F.when(~F.col("text").rlike(visible), "blank").when(earlier, "duplicate")
                            .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits that repair every conversation, and a report on each.

    Edits: conv_id, block, place, edit, role, text. By block and place they stand in order; edit is D
    (deleted), I (inserted, with an empty text), K (kept) or R (given the role shown). Blank and duplicate
    turns must go. Report: conv_id, gaps (missing turn numbers between the first and the last), blank,
    duplicate, truncated, illegal (neighbours that may not follow each other) and cost.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by number, those
    without one first, then by role and text. A null role or text counts as one space, so its turn is
    reroled or deleted. Rows without conv_id are left out. No conversation is ever held as a whole.
    """
    space = F.lit(" ")
    rows = with_faults(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")))
    initial = F.substring("role", 1, 1)
    place: Column = F.when(F.col("fault").isin("blank", "duplicate"), 8).when(F.col("fault") == "truncated", 4).otherwise(0)
    kind = place + F.when(initial == "", 3).otherwise(F.coalesce(F.nullif(F.instr(F.lit("sua"), initial), F.lit(0)) - 1, F.lit(3)))
    order = ["conv_id", "turn", "role", "text"]
    kinds = rows.select(*order, "fault", kind.cast("int").alias("kind"))
    blocks = stored(kinds.repartitionByRange(*order).sortWithinPartitions(*order, "kind").select("conv_id", "role", "text", "kind")
                    .mapInArrow(_blocked, "conv_id bigint, block bigint, roles array<string>, texts array<string>, kinds binary"), "turns")
    small = blocks.select("conv_id", "block", "kinds")
    finishing = stored(small.mapInArrow(_through, "conv_id bigint, block bigint, kinds binary, costs array<double>")
                       .select("conv_id", "block", "costs").groupBy("conv_id").applyInArrow(
        _finishing, "conv_id bigint, block bigint, nth bigint, last boolean, cost bigint, after array<double>"), "finishing")
    starts = (small.join(finishing.select("conv_id", "block", "last", "after"), ["conv_id", "block"])
              .mapInArrow(_ends, "conv_id bigint, block bigint, after array<double>, last boolean, ends array<int>")
              .groupBy("conv_id").applyInArrow(_starts, "conv_id bigint, block bigint, after array<double>, last boolean, state int"))
    edits = blocks.join(starts, ["conv_id", "block"]).mapInArrow(
        _repaired, "conv_id bigint, block bigint, place bigint, edit string, role string, text string")

    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    sides = F.transform("roles", lambda r: F.substring(r, 1, 1))
    inner = F.zip_with(F.slice(sides, 1, F.size("roles") - 1), F.slice(sides, 2, F.size("roles") - 1), lambda a, b: F.concat(a, b))
    allowed = F.array(*(F.lit(p) for p in ("su", "ua", "au")))
    seams = Window.partitionBy("conv_id").orderBy("block")
    joints = blocks.select("conv_id", F.size(F.filter(inner, lambda p: ~F.array_contains(allowed, p))).alias("within"),
                           F.concat(F.lag(F.element_at(sides, -1)).over(seams), sides[0]).alias("seam"))
    illegal = joints.groupBy("conv_id").agg((F.sum("within") + F.count_if(~F.array_contains(allowed, F.col("seam")))).alias("illegal"))
    return edits, (counts.join(illegal, "conv_id").join(finishing.where("nth = 0").select("conv_id", "cost"), "conv_id"))
