"""Repairs against a search over all edits, on conversations made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from wordsurge.llm import repair as R
from wordsurge.llm.repair import repair, repair_report, numbered_turns


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]+", "", text or "")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit, lines) by trying edits in the order of cost and audit."""
    wrong, heap, done = faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, lines
        if (at, roles) in done or not re.fullmatch(r"s?(ua)*u?", roles) or len(roles) > 2 * len(turns) + 2:
            continue
        done.add((at, roles))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role[0], (*lines, role + ":")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if wrong[at] not in ("blank", "duplicate"):
                cost += wrong[at] == "truncated"
                heapq.heappush(heap, (cost, audit + "K", at + 1, roles + ((role or "?")[0] if role else "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2, audit + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))


@pytest.mark.parametrize("part", [2, 4096])
def test_repairs_are_cheapest(spark, monkeypatch, part):
    monkeypatch.setattr(R, "PART", part)
    rng = random.Random(part)
    talks = {}
    for conv in range(150):
        turns = [(rng.choice(["user", "assistant"] * 4 + ["system", "summary", "tool", "", None]),
                  rng.choice(["a.", "b!", "c? ", "open", "é.\n", "x.\ty", " ", "", None, f"{conv}.", "yes.", "no."])) for _ in range(rng.randint(1, 7))]
        talks[conv] = turns
    rows = [(conv, i if conv % 5 else i * 2, role, text) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in repair_report(table).collect()}
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        cost, audit, lines = cheapest(turns)
        row, wrong = got[conv], faults(turns)
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(wrong.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.gaps == (0 if conv % 5 else len(turns) - 1)
        assert row.illegal == sum((a or "")[:1] + (b or "")[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))


def test_turns_without_numbers(spark):
    rows = [(1, None, "user", "b?"), (1, None, "user", "b?"), (1, 3, "assistant", "c."), (None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in repair_report(table).collect()}
    assert got == {1: (0, 0, 1, 1, 3, "KDK"), None: (0, 1, 0, 0, 3, "D")}
    kept = repair(numbered_turns(table)).where("edit != 'D'").orderBy("nth", "step").collect()
    assert [(r.role, r.text) for r in kept] == [("user", "b?"), ("assistant", "c.")]
    assert repair_report(table.limit(0)).count() == 0
