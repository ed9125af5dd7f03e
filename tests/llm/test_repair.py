"""Repair of conversations against a search over all edits, on made-up chat turns."""

import heapq
import random
import re

import pytest

from matchflow.llm import repair

ENDS = ".!?"


def cheapest(turns):
    """Cost, letters and turns of the best repair: least cost, then first in the alphabet."""
    seen, rows = set(), []
    for role, text in turns:
        role, text = (" " if v is None else v for v in (role, text))
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ENDS else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, given, kept = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", given):
            return cost, letters, list(kept), [r[2] for r in rows]
        if (i, given[-2:]) in done:
            continue
        done.add((i, given[-2:]))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, given, kept))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                for new, price, letter in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                    heapq.heappush(heap, (cost + price + more, letters + letter, i + 1, given + (new[:1] or "?"), (*kept, (new, text))))
        for new in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, letters + "I", i, given + new[0], (*kept, (new, ""))))
        heap = [h for h in heap if re.fullmatch("(s?(ua)*u?)?", h[3])]
        heapq.heapify(heap)


@pytest.mark.parametrize("block", [3, 4096])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    rng = random.Random(block)
    made = {i: [(rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool", ""]), rng.choice(
        ["Yes.", "No!", "so", "", " \n", None, f"Well {rng.random()}.", f"Then {rng.random()}.", "ok?"])) for _ in range(rng.randrange(1, 9))] for i in range(120)}
    made[200] = [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    table = spark.createDataFrame([(i, t, role, text, "x") for i, turns in made.items() for t, (role, text) in enumerate(turns)],
                                  "conv_id bigint, turn bigint, role string, text string, block string").repartition(3)
    edits, report = repair.repair_conversations(table)
    found, reports = {}, {r["conv_id"]: r for r in report.collect()}
    for e in sorted(edits.collect(), key=lambda e: (e["block"], e["place"])):
        found.setdefault(e["conv_id"], []).append(e)
    for i, turns in made.items():
        cost, letters, kept, faults = cheapest(turns)
        own = found[i]
        assert "".join(e["edit"] for e in own) == letters and reports[i]["cost"] == cost
        assert [(e["role"], e["text"]) for e in own if e["edit"] != "D"] == kept
        assert [reports[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = zip(turns, turns[1:])
        assert reports[i]["illegal"] == sum((a[0] or " ")[:1] + (b[0] or " ")[:1] not in ("su", "ua", "au") for a, b in pairs)
        assert reports[i]["gaps"] == 0


def test_no_turns_and_missing_numbers(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    edits, report = repair.repair_conversations(spark.createDataFrame([], schema))
    assert edits.collect() == [] and report.collect() == []
    rows = [(1, 2, "user", "a."), (1, 7, "assistant", "b."), (1, None, "user", "c."), (2, None, "user", "d."), (None, 1, "user", "e.")]
    _, report = repair.repair_conversations(spark.createDataFrame(rows, schema))
    assert {r["conv_id"]: r["gaps"] for r in report.collect()} == {1: 4, 2: 0}
