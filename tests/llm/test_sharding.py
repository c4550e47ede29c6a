"""Sharding against the published jump hash in plain Python, and numbering against sorting."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from wordsurge.llm.ordering import number_rows
from wordsurge.llm.queries import document_shards
from wordsurge.llm.sharding import number_in_shards, walk, with_shard, write_shards


def jump_hash(key, shards):
    key, at, then = key % 2**64, -1, 0
    while then < shards:
        at = then
        key = (key * 2862933555777941757 + 1) % 2**64
        then = int((at + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return at


@pytest.mark.parametrize("shards", [1, 2, 24, 3000])
def test_walk_is_the_published_jump_hash(spark, shards):
    rng = random.Random(shards)
    keys = [0, 1, -1, 2**63 - 1, -2**63] + [rng.randrange(-2**63, 2**63) for _ in range(500)]
    got = spark.createDataFrame([(k,) for k in keys], "k long").select("k", walk(F.col("k"), shards)["shard"].alias("shard")).collect()
    assert {r.k: r.shard for r in got} == {k: jump_hash(k, shards) for k in keys}


def test_one_more_shard_only_takes_rows(spark):
    rows = spark.range(20000).toDF("doc_id")
    now, grown = [{r.doc_id: r for r in with_shard(rows, n).collect()} for n in (24, 25)]
    assert all(now[k].grown_shard == grown[k].shard for k in now)
    moved = [k for k in now if now[k].shard != grown[k].shard]
    assert all(grown[k].shard == 24 for k in moved) and 600 < len(moved) < 1000
    with pytest.raises(ValueError):
        with_shard(rows, 0)


def test_slots_have_no_gaps(spark):
    # One id holds a third of all rows; ids and texts may be null.
    rows = [(i if i % 3 else 7, None if i % 11 == 0 else f"t{i}", i) for i in range(3000)] + [(None, None, 0)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(7)
    got = number_in_shards(docs, 5).collect()
    assert sorted(map(str, (r.text for r in got))) == sorted(str(t) for _, t, _ in rows)
    for shard in range(5):
        mine = sorted((r for r in got if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in mine] == list(range(len(mine)))
        ids = [-1 if r.doc_id is None else r.doc_id for r in mine]
        assert ids == sorted(ids)
    assert number_in_shards(docs.limit(0), 5).count() == 0


def test_numbering_spans_ranges(spark):
    rng = random.Random(3)
    # The names are those that the numbering uses itself.
    rows = [(rng.choice(["a"] * 9 + ["b", None, "c"]), rng.choice([None, *range(40)]), i) for i in range(4000)]
    got = number_rows(spark.createDataFrame(rows, "part string, came int, row int").repartition(6), ["part"], ["came"], "nth").collect()
    for group in {r[0] for r in rows}:
        mine = sorted((r for r in got if r.part == group), key=lambda r: r.nth)
        assert [r.nth for r in mine] == list(range(sum(r[0] == group for r in rows)))
        order = [-1 if r.came is None else r.came for r in mine]
        assert order == sorted(order)


def test_written_shards(spark, tmp_path):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    write_shards(docs, str(tmp_path / "out"), shards=4, files=2)
    back = {r.doc_id: r.shard for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert back == {r.doc_id: r.shard for r in with_shard(docs, 4).collect()}


def test_document_shards(spark, odd):
    texts = spark.read.parquet(f"{odd}/documents.parquet").collect()
    want = sorted((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in texts)
    got = document_shards(spark, odd).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    assert {r.law for r in got} == {"key"} and {r.shard for r in got} == set(range(24))
