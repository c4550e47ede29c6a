"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or user and assistant turns in alternation,
perhaps after one system turn, that ends with the assistant.  Each turn is
kept (K), given the role that is due (R, cost 2) or deleted (D, cost 3), and
empty turns are inserted (I, cost 2).  Blank and repeated turns must go; a turn
that breaks off and stays costs 1.  Of equally cheap repairs, the one whose
edits come first in the alphabet is taken.

While reading a conversation, only four states can occur.  Costs from its start
and costs from its end therefore are vectors of four; where they meet in the
middle, the cheapest state is the crossing, and both halves are solved in the
same way (Hirschberg, 1975).  Space stays linear without a table of choices.
Long conversations are cut into parts that take the place of turns in this
scheme, so that no task has to hold more than one part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.ordering import number_rows
from wordsurge.llm.tables import store

# Turns of a part, and parts of a larger part.
PART = 4096

# Characters of a text that decide its place among turns of one number and role.
KEY_CHARS = 64

# States: nothing read yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

# Kinds of turns: the role's initial and what is wrong with it; the last kind is the end of a conversation.
INITIALS = "sua?"
SOUND, TRUNCATED, DELETED = range(3)
END = 3 * len(INITIALS)

# What a turn or a part can do: for each state before it, (state after it, cost, order among those from that state).
Moves = list[list[tuple[int, int, object]]]


def _turn_moves(kind: int) -> Moves:
    """Each move's order is its edits."""
    if kind == END:
        return [[(START, 0, "")], [(START, 4, "II")], [(START, 2, "I")], [(START, 0, "")]]
    fault, initial = divmod(kind, len(INITIALS))
    found = []
    for state in range(4):
        best = {state: (3, "D")}
        for edits, at in (("", state), ("I", DUE[state])) if fault != DELETED else ():
            cost = 2 * len(edits) + (fault == TRUNCATED)
            for edit, to, more in (("K", KEPT.get((INITIALS[initial], at)), 0), ("R", DUE[at], 2)):
                if to is not None:
                    best[to] = min(best.get(to, (99, "")), (cost + more, edits + edit))
        found.append([(to, cost, edits) for to, (cost, edits) in best.items()])
    return found


TURNS = [_turn_moves(kind) for kind in range(END + 1)]


def _forward(items: Sequence[Moves], start: int) -> dict[int, tuple[int, int]]:
    """Cost and alphabetical rank of the best edits from ``start`` to each state after ``items``.

    No edits begin with all the edits that lead to another state, as both end with a turn's own;
    so earlier ranks decide before later ones, and ranks are all that has to be remembered.
    """
    ahead = {start: (0, 0)}
    for item in items:
        best: dict[int, tuple] = {}
        for state, (cost, rank) in ahead.items():
            for to, more, order in item[state]:
                new = (cost + more, (rank, order))
                if to not in best or new < best[to]:
                    best[to] = new
        ranks = {key: i for i, key in enumerate(sorted(key for _, key in best.values()))}
        ahead = {to: (cost, ranks[key]) for to, (cost, key) in best.items()}
    return ahead


def _backward(items: Sequence[Moves], end: int) -> dict[int, int]:
    """Least cost from each state before ``items`` to ``end``."""
    behind = {end: 0}
    for item in reversed(items):
        costs = {state: [cost + behind[to] for to, cost, _ in item[state] if to in behind] for state in range(4)}
        behind = {state: min(c) for state, c in costs.items() if c}
    return behind


def crossings(items: Sequence[Moves], start: int, end: int) -> list[int]:
    """The state after each of ``items`` on the best way from ``start`` to ``end``."""
    if len(items) == 1:
        return [end]
    half = len(items) // 2
    behind = _backward(items[half:], end)
    middle = min((cost + behind[s], rank, s) for s, (cost, rank) in _forward(items[:half], start).items() if s in behind)[2]
    return crossings(items[:half], start, middle) + crossings(items[half:], middle, end)


def _items(part: Sequence) -> list[Moves]:
    """Kinds of turns, or numbers made by ``_join``, as moves."""
    return [TURNS[x] if not hasattr(x, "__len__") else [
        [(int(to), int(cost), int(rank)) for at, to, cost, rank in zip(*[iter(x)] * 4) if at == state] for state in range(4)] for x in part]


def _join(part: Sequence) -> list[int]:
    """The moves of a whole part as numbers: state before, state after, cost, rank."""
    items = _items(part)
    return [n for start in range(4) for to, (cost, rank) in _forward(items, start).items() for n in (start, to, cost, rank)]


def _edits(kinds: Sequence[int], start: int, end: int) -> list[tuple[int, int, str, str | None]]:
    """(turn, step, edit, new role) for a part's turns."""
    found, state = [], start
    for i, (kind, to) in enumerate(zip(kinds, crossings(_items(kinds), start, end))):
        for step, edit in enumerate(next(edits for at, _, edits in TURNS[kind][state] if at == to)):
            if edit in "IR":
                found.append((i, step, edit, ROLES[DUE[state]]))
                state = DUE[state]
            else:
                found.append((i, step, edit, None))
        state = to
    return found


def _joined_moves(items: pd.Series) -> pd.Series:
    return items.map(_join)


def _states(items: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([[s, *crossings(_items(x), s, e)] for x, s, e in zip(items, start, end)], dtype=object)


def _part_edits(kinds: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    names = ("i", "step", "edit", "due")
    return pd.Series([[dict(zip(names, edit)) for edit in _edits(*part)] for part in zip(kinds, start, end)], dtype=object)


def _spans(parts: DataFrame) -> DataFrame:
    """``parts`` (conv_id, part, items) with the states (start, end) between which each part leads."""
    if not parts.agg(F.max("part")).first()[0]:
        return parts.withColumns({"start": F.lit(START), "end": F.lit(START)})
    joined = F.pandas_udf(_joined_moves, "array<long>")
    above = parts.select("conv_id", "part", joined("items").alias("moves")).groupBy(
        "conv_id", F.floor(F.col("part") / PART).alias("part")).agg(F.sort_array(F.collect_list(F.struct("part", "moves"))).alias("own"))
    above = store(above.select("conv_id", "part", F.transform("own", lambda p: p["moves"]).alias("items")), "conversation-parts")
    crossed = F.pandas_udf(_states, "array<int>")
    states = _spans(above).select("conv_id", (F.col("part") * PART).alias("first"), crossed("items", "start", "end").alias("states"))
    spans = states.select(F.col("conv_id").alias("of"), "first", F.posexplode(F.arrays_zip(
        F.slice("states", 1, F.size("states") - 1).alias("start"), F.slice("states", 2, F.size("states")).alias("end"))).alias("i", "span"))
    found = spans.select(F.struct("of", (F.col("first") + F.col("i")).alias("part")).alias("at"), "span.*")
    return parts.join(found, F.struct("conv_id", "part") == F.col("at")).drop("at")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place ``nth`` in the conversation and their first ``fault``.

    Turns are ordered by number, null first, then by role and text.  Faults
    are ``blank`` (only white space, or null), ``duplicate`` (role and text
    stand earlier) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end).
    """
    said = turns.select("conv_id", "turn", "role", "text", F.left("text", F.lit(KEY_CHARS)).alias("begins"),
                        F.sha2(F.to_json(F.struct("role", "text")), 256).alias("said"))
    rows = store(number_rows(store(said, "turns"), ["conv_id"], ["turn", "role", "begins", "said"], "nth"), "turns")
    # The first of equal turns is found by counting, as one turn may fill most of a conversation.
    first = rows.groupBy("conv_id", "said").agg(F.min("nth").alias("nth")).select(F.struct("conv_id", "nth").alias("first"))
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(F.coalesce(ending, F.lit("")) == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~ending.isin(".", "!", "?"), "truncated"))
    return rows.join(first, F.struct("conv_id", "nth") == F.col("first"), "left").select("conv_id", "nth", "turn", "role", "text", fault.alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits of ``numbered_turns``, one row each, in the order of ``nth`` and ``step``.

    Columns: conv_id, nth, step, edit (K, R, D or I), role and text after the
    edit, and cost.  The rows that are not D are the repaired conversation.
    """
    initial = F.coalesce(*[F.when(F.col("role").startswith(letter), i) for i, letter in enumerate(INITIALS)], F.lit(INITIALS.index("?")))
    level = F.when(F.col("fault").isin("blank", "duplicate"), DELETED).when(F.col("fault") == "truncated", TRUNCATED).otherwise(SOUND)
    kinds = turns.select("conv_id", "nth", (level * len(INITIALS) + initial).alias("kind"))
    ends = turns.groupBy("conv_id").agg(F.count("*").alias("nth")).withColumn("kind", F.lit(END))
    parts = kinds.unionByName(ends).groupBy("conv_id", F.floor(F.col("nth") / PART).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("nth", "kind"))).alias("own"))
    parts = store(parts.select("conv_id", "part", F.transform("own", lambda t: t["kind"]).alias("items")), "conversation-parts")
    solved = F.pandas_udf(_part_edits, "array<struct<i: int, step: int, edit: string, due: string>>")
    edits = _spans(parts).select("conv_id", "part", F.explode(solved("items", "start", "end")).alias("e")).select(
        F.struct("conv_id", (F.col("part") * PART + F.col("e.i")).alias("nth")).alias("at"), "e.step", "e.edit", "e.due")
    found = edits.join(turns.select(F.struct("conv_id", "nth").alias("of"), "role", "text", "fault"), F.col("at") == F.col("of"), "left")
    inserted = F.col("edit") == "I"
    cost = F.when(inserted, 2).when(F.col("edit") == "D", 3).otherwise(
        F.when(F.col("edit") == "R", 2).otherwise(0) + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    return found.select("at.conv_id", "at.nth", "step", "edit", F.coalesce("due", "role").alias("role"),
                        F.when(inserted, "").otherwise(F.col("text")).alias("text"), cost.cast("long").alias("cost"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from sorted edits; a conversation may span batches."""
    conv, audit, digest, lines = None, [], None, 0

    def done() -> pd.DataFrame:
        return pd.DataFrame({"conv_id": pd.array([None if pd.isna(conv) else conv], "Int64"), "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        found = []
        for of, edit, line in zip(batch["conv_id"], batch["edit"], batch["line"]):
            if digest is None or not (of == conv or pd.isna(of) and pd.isna(conv)):
                if digest is not None:
                    found.append(done())
                conv, audit, digest, lines = of, [], hashlib.sha256(), 0
            audit.append(edit)
            if edit != "D":
                digest.update((("\n" if lines else "") + line).encode())
                lines += 1
        if found:
            yield pd.concat(found)
    if digest is not None:
        yield done()


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and its repair.

    Returns conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated (turns by their first fault), illegal
    (neighbours whose roles do not follow each other), cost, audit (the
    edits) and repaired_sha256 (of the lines ``role:text``).  A digest is
    made in one pass over the sorted conversation, which is never held whole.
    """
    rows = store(numbered_turns(turns), "turns")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    numbers = rows.where("turn is not null").groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    # Neighbours meet by place; a window would gather a long conversation in one task.
    sides = rows.select("conv_id", "nth", F.struct(F.lit(1).alias("side"), initial.alias("r")).alias("x")).unionByName(
        rows.select("conv_id", (F.col("nth") + 1).alias("nth"), F.struct(F.lit(0).alias("side"), initial.alias("r")).alias("x")))
    pairs = sides.groupBy("conv_id", "nth").agg(F.count("*").alias("n"), F.concat(F.min("x")["r"], F.max("x")["r"]).alias("pair"))
    illegal = pairs.groupBy("conv_id").agg(F.count_if((F.col("n") == 2) & ~F.col("pair").isin("su", "ua", "au")).alias("illegal"))
    edits = store(repair(rows), "edits")
    costs = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"))
    lines = edits.select("conv_id", "nth", "step", "edit", F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text")).alias("line"))
    digests = lines.repartition("conv_id").sortWithinPartitions("conv_id", "nth", "step").mapInPandas(
        _digests, "conv_id long, audit string, repaired_sha256 string")
    found = rows.groupBy("conv_id").agg(*faults)
    for more in (numbers, illegal, costs, digests):
        found = found.join(more.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return found.select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal",
                        "cost", "audit", "repaired_sha256")
