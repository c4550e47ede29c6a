"""Groups of linked items, and how influential the nodes of a graph are.

Both work through a graph in rounds.  Each round is one join and one
aggregate over the links, and its result is written to the shared checkpoint
folder, so plans stay short and a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.workspace import run_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_groups(items: DataFrame, links: DataFrame, within: Sequence[str], item: str, first: Column) -> DataFrame:
    """Adds ``group`` to ``items``: the first item that is linked to it, directly or through others.

    ``items`` has one row per ``within`` and ``item``; ``links`` has the columns
    ``within``, ``item`` and ``other``, in one direction or both.  ``first``
    orders items, smallest first; equal ones go by name.  An item without links
    is its own group.
    """
    root, within = run_dir(items.sparkSession, "groups"), list(within)
    other = F.col("other").alias(item)
    both = _stored(links.select(*within, item, "other").union(links.select(*within, other, F.col(item).alias("other"))), f"{root}/links")
    own = F.struct(first.alias("rank"), F.col(item).alias("name"))
    groups = _stored(items.select("*", own.alias("best"), F.lit(True).alias("changed")), f"{root}/0")
    turn = 0
    while groups.where("changed").limit(1).count():
        turn += 1
        known = groups.select(*within, item, "best")
        # The best item that a neighbour knows, and the one that the best item itself knows.
        near = both.join(known, [*within, item]).select(*within, other, "best")
        far = known.select(*within, item, F.col("best.name").alias("via")).where(F.col("via") != F.col(item)).join(
            known.select(*within, F.col(item).alias("via"), "best"), [*within, "via"]).select(*within, item, "best")
        offered = near.union(far).groupBy(*within, item).agg(F.min("best").alias("offer"))
        best = F.least("best", "offer")
        groups = _stored(groups.join(offered, [*within, item], "left").select(
            *items.columns, best.alias("best"), (best != F.col("best")).alias("changed")), f"{root}/{turn}")
    return groups.select(*items.columns, F.col("best.name").alias("group"))


def influence(links: DataFrame, follow: float = 0.85, error: float = 5e-4, steps: int = 5) -> DataFrame:
    """``node``, ``score`` and ``links_in`` (number of links to it) of every node of a graph.

    ``links`` has distinct pairs ``source``, ``target``.  A reader who starts at a
    random node follows a random link with probability ``follow``, and else,
    or where there is no link, starts again; ``score`` is the share of time
    spent at a node.  Scores add up to 1, each within about ``error`` of its exact
    value, relative to it.

    Visits are added up by the number of links followed since the last start.
    Once no node gets more than ``error`` of a start's weight from walks of one
    length, all longer walks together add less than that share to any node.
    ``steps`` lengths are computed between two writes.

    Both sides of each join grow with the graph and there is a join for each
    length, so none is broadcast: nodes and links only pass between tasks.
    """
    root = run_dir(links.sparkSession, "influence")
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("out"))
    links = _stored(links.join(out.hint("merge"), "source").select("source", "target", (F.lit(follow) / F.col("out")).alias("weight")), f"{root}/links")
    ends = links.select(F.explode(F.array(F.struct(F.col("source").alias("node"), F.lit(0).alias("one")),
                                          F.struct(F.col("target").alias("node"), F.lit(1).alias("one")))).alias("e"))
    nodes = _stored(ends.groupBy("e.node").agg(F.sum("e.one").alias("links_in")), f"{root}/nodes")
    # Weights are in units of a start, so they don't depend on the number of nodes.
    visits, last, turn = nodes.select("node", F.lit(1.0).alias("weight")), 1.0, 0
    parts = [visits]
    while last > error:
        turn += 1
        lengths = []
        for step in range(steps):
            visits = visits.select(F.col("node").alias("source"), F.col("weight").alias("visits")).join(links.hint("merge"), "source").groupBy(
                F.col("target").alias("node")).agg(F.sum(F.col("visits") * F.col("weight")).alias("weight"))
            lengths.append(visits.select("node", "weight", F.lit(step).alias("step")))
        done = lengths[0]
        for length in lengths[1:]:
            done = done.union(length)
        done = _stored(done, f"{root}/{turn}")
        parts.append(done.select("node", "weight"))
        visits = done.where(F.col("step") == steps - 1).select("node", "weight")
        last = visits.agg(F.max("weight")).first()[0] or 0.0
    total = parts[0]
    for part in parts[1:]:
        total = total.union(part)
    total = _stored(total.groupBy("node").agg(F.sum("weight").alias("weight")), f"{root}/total")
    everything = total.agg(F.sum("weight")).first()[0] or 1.0
    return nodes.join(total.hint("merge"), "node").select("node", (F.col("weight") / F.lit(everything)).alias("score"), "links_in")
