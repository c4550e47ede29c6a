"""A Merkle manifest: one digest for a dataset, and for each row a proof that it belongs to it.

Rows are leaves.  In each group (such as a language), runs of ``fanout``
neighbours are hashed into one node, level by level, until one node remains;
the groups' nodes are then hashed to one root in the same way.

Leaves lie in aligned blocks, each hashed on its own.  Above the blocks there
is a butterfly exchange: in each round, ``fanout`` blocks swap the digests of
the subtrees that they stand for and all of them hash these to the same
parent.  So every block gathers its own upper proofs on the way up, and nothing
has to be sent down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.ordering import number_rows
from wordsurge.llm.tables import store
from wordsurge.operators.joins import broadcast_if_small

# Most leaves of a block.
BLOCK_LEAVES = 1024
STEP = "struct<left: string, right: string>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record, as hex: ``-`` for each null field, else its length in bytes, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof; equals the manifest's root if the row is genuine."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, from leaf to root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Adds to each row its ``proof``, the ``subroot`` of its group and the ``root`` of all.

    ``leaf`` holds the rows' digests (``record_digest``).  Leaves follow each
    other by ``order``, null first, then by digest; groups likewise, the null
    group first.  A proof has one step for each level, with the digests to the
    left and to the right of the node; both are empty where a node is hashed
    alone.  Equal rows are leaves of their own.  No rows give no rows.  Columns
    with the added names are replaced.
    """
    if not 2 <= fanout <= BLOCK_LEAVES:
        raise ValueError(f"fanout must be from 2 to {BLOCK_LEAVES}")
    kept = [c for c in rows.columns if c not in ("proof", "subroot", "root")]
    leaves = rows.select(F.struct(*kept).alias("row"), F.col(group).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"))
    trees = store(_proofs(leaves, fanout), "tree-proofs")
    roots = trees.where("first").select(F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("root").alias("digest"), F.struct("tree").alias("row"))
    tops = _proofs(roots, fanout).select(F.struct("row.tree").alias("of"), F.col("proof").alias("above"), F.col("root").alias("top"))
    joined = trees.join(broadcast_if_small(store(tops, "group-proofs")), F.struct("tree") == F.col("of"))
    return joined.select("row.*", F.concat("proof", "above").alias("proof"), F.col("root").alias("subroot"), F.col("top").alias("root"))


def _proofs(leaves: DataFrame, fanout: int) -> DataFrame:
    """(tree, first, row, proof, root) for leaves (tree, order, digest, row); ``first`` marks one leaf of each tree."""
    depth = next(d for d in range(1, 99) if fanout ** (d + 1) > BLOCK_LEAVES)
    numbered = number_rows(store(leaves, "leaves"), ["tree"], ["order", "digest"], "nth")
    full = fanout**depth
    gathered = numbered.groupBy("tree", F.floor(F.col("nth") / full).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("nth", "digest", "row"))).alias("leaves"))
    # A tree's only block ends at its root, all others at the same height.
    heights = F.array(*[F.lit(fanout**d) for d in range(depth)])
    levels = F.when(F.col("block") > 0, heights).otherwise(F.filter(heights, lambda width: width < F.size("leaves")))

    def parents(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(fanout)), lambda at: _hash(F.slice(nodes, at, fanout)))

    nodes = F.aggregate(levels, F.array(F.transform("leaves", lambda x: x["digest"])),
                        lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1)))))
    blocks = store(gathered.withColumn("levels", levels).withColumn("nodes", nodes), "blocks")
    upper = _exchange(blocks.select("tree", "block", F.get(F.element_at("nodes", -1), F.lit(0)).alias("digest")), fanout)

    def step(i: Column, width: Column, level: Column) -> Column:
        at = F.floor(i / width).cast("int")
        run = at - at % fanout
        return F.struct(F.array_join(F.slice(level, run + 1, at - run), "").alias("left"),
                        F.array_join(F.slice(level, at + 2, run + fanout - at - 1), "").alias("right"))

    below = F.transform("leaves", lambda x, i: F.struct(
        x["row"].alias("row"), x["nth"].alias("nth"), F.zip_with("levels", F.slice("nodes", 1, F.size("levels")), lambda width, level: step(i, width, level)).alias("below")))
    rows = blocks.select(F.struct("tree", "block").alias("at"), "tree", F.explode(below).alias("leaf"))
    found = upper.select(F.struct("tree", "block").alias("of"), "proof", F.col("digest").alias("root"))
    return rows.join(broadcast_if_small(found), F.col("at") == F.col("of")).select(
        "tree", (F.col("leaf.nth") == 0).alias("first"), "leaf.row", F.concat("leaf.below", "proof").alias("proof"), "root")


def _hash(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """The proof above each block (tree, block, digest) and, as ``digest``, the root of its tree.

    In round r, the blocks that differ only in digit r of their number, written
    to base ``fanout``, swap digests.  Numbers missing at a tree's end are taken
    by empty blocks, which pass on what they learn.
    """
    ends = blocks.groupBy("tree").agg(F.max("block").alias("last"))
    rounds, last = 0, ends.agg(F.max("last")).first()[0] or 0
    while fanout**rounds <= last:
        rounds += 1
    state = blocks.withColumns({"filled": F.lit(True), "proof": F.array().cast(f"array<{STEP}>")})
    powers = F.array(*[F.lit(fanout**r) for r in range(rounds + 1)])
    missing = ends.where("last > 0").select("tree", F.explode(F.sequence(
        F.col("last"), F.array_min(F.filter(powers, lambda p: p > F.col("last"))) - 1)).alias("block"), "last").where("block > last")
    state = state.unionByName(missing.select("tree", "block", F.lit(None).cast("string").alias("digest"), F.lit(False).alias("filled"),
                                             F.array().cast(f"array<{STEP}>").alias("proof")))
    for r in range(rounds):
        width = fanout**r
        digit = (F.floor(F.col("block") / width) % fanout).alias("digit")
        run = F.floor(F.col("block") / (width * fanout)).alias("run")
        met = state.groupBy("tree", run, (F.col("block") % width).alias("lane")).agg(
            F.sort_array(F.collect_list(F.struct(digit, "digest", "block", "filled", "proof"))).alias("members"))

        def told(keep) -> Column:
            return F.array_join(F.transform(F.filter("members", keep), lambda m: m["digest"]), "")

        # A tree no wider than this round's subtrees has reached its root.
        done = (F.col("run") == 0) & (F.size("members") == 1)
        state = met.withColumn("parent", F.when(told(lambda m: F.lit(True)) != "", F.sha2(told(lambda m: F.lit(True)), 256))).select(
            "tree", F.when(done, F.get("members", F.lit(0))["digest"]).otherwise(F.col("parent")).alias("digest"),
            F.explode(F.transform("members", lambda me: F.struct(
                me["block"].alias("block"), me["filled"].alias("filled"),
                F.when(done, me["proof"]).otherwise(F.concat(me["proof"], F.array(F.struct(
                    told(lambda m: m["digit"] < me["digit"]).alias("left"), told(lambda m: m["digit"] > me["digit"]).alias("right"))))).alias("proof")))).alias("m"),
        ).select("tree", "m.block", "digest", "m.filled", "m.proof")
    return store(state.where("filled").drop("filled"), "block-proofs")
