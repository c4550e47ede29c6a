"""The manifest against a tree hashed level by level in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wordsurge.llm import manifest
from wordsurge.llm.manifest import folded_root, prove, record_digest, siblings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and for each leaf the digests of its siblings from below."""
    found, nodes = [""] * len(leaves), [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                for i in below:
                    found[i] += "".join(x for k, (x, _) in enumerate(run) if k != at)
        nodes = [(sha("".join(x for x, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], found


def record(*fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


@pytest.mark.parametrize("fanout, block", [(2, 4), (3, 9), (2, 1024), (5, 5)])
def test_proofs_match_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    rng = random.Random(fanout)
    sizes = {"a": 1, "b": 2, "é": 3, None: 57, "": 16, "z": 5, "ab": 33}
    rows = [(rng.choice([None, *range(30)]) if lang == "z" else i, lang, rng.choice([None, "", "é 1", "x"])) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, root string").repartition(5)
    docs = docs.withColumn("leaf", record_digest(F.col("doc_id"), F.col("lang"), F.col("root")))
    got = prove(docs.withColumn("wrong", record_digest(F.col("doc_id"))), "lang", "doc_id", fanout=fanout).select(
        "*", siblings(F.col("proof")).alias("told"), folded_root(F.col("leaf"), F.col("proof")).alias("same"),
        folded_root(F.col("wrong"), F.col("proof")).alias("other")).collect()
    groups = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {g: sorted((-1 if i is None else i, record(i, x, t)) for i, x, t in rows if x == g) for g in groups}
    trees = {g: tree([leaf for _, leaf in leaves[g]], fanout) for g in groups}
    root, above = tree([trees[g][0] for g in groups], fanout)
    want = sorted((leaf, trees[g][0], root, trees[g][1][i] + above[groups.index(g)]) for g in groups for i, (_, leaf) in enumerate(leaves[g]))
    assert sorted((r.leaf, r.subroot, r.root, r.told) for r in got) == want
    assert all(r.same == root and r.other != root for r in got)


def test_single_rows_and_nothing(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, leaf string")
    row = prove(docs, "lang", "doc_id").first()
    assert (row.root, row.subroot, row.proof) == ("x", "x", [])
    assert prove(docs.limit(0), "lang", "doc_id").count() == 0
    with pytest.raises(ValueError):
        prove(docs, "lang", "doc_id", fanout=1)
