"""Near-duplicate documents by similarity sketches, checked on full shingle sets.

Each text's set of word shingles gets a sketch whose coordinates agree between
two sets about as often as the sets' Jaccard similarity.  The coordinates are
bins: in each round every shingle is hashed into one bin, and a bin keeps the
smallest hash of the first round that reached it.  After as many random rounds
as there are bins, one round per bin sends every shingle there, so no bin ever
stays empty and short texts are sketched as reliably as long ones (Dahlgaard,
Knudsen and Thorup, "Fast similarity sketching", 2017).

Sketches are cut into bands; texts sharing a band are candidates.  A bucket of
candidates is never expanded into rows of pairs: its members are compared with a
hub first, and what that leaves apart is compared in blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.components import connected_components
from wordsurge.llm.tables import store, text_key
from wordsurge.llm.words import mix, pieces, shingles

ROWS_PER_BAND = 5
# Chance that a pair exactly at the threshold shares no band.
MISS = 1e-6
# Texts in a block that is compared with itself or another one, and shingles looked at together.
BLOCK = 256
COLUMNS = 4096
_BAND = np.uint64(0xD6E8FEB86659FD93)
_ROUNDS = mix(np.arange(1, 4096, dtype=np.uint64))


def band_count(similarity: float) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - similarity**ROWS_PER_BAND))


def sketch(values: np.ndarray, owner: np.ndarray, owners: int, bins: int) -> np.ndarray:
    """An ``owners`` x ``bins`` array of sketches of the sets ``values[owner == i]``.

    Every owner needs at least one value.
    """
    out = np.full(owners * bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    for turn in range(2 * bins):
        hashed = mix(values ^ _ROUNDS[turn])
        at = (hashed >> np.uint64(32)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        # The round in the top bits makes any earlier round's value the smaller one.
        value = (np.uint64(turn) << np.uint64(48)) | (mix(hashed) >> np.uint64(16))
        np.minimum.at(out, owner * bins + at.astype(np.int64), value)
        if turn % 4 == 3 or turn >= bins:
            filled = (out.reshape(owners, bins) >> np.uint64(48) < np.uint64(2 * bins)).all(axis=1)
            if filled.all():
                break
            keep = ~filled[owner]
            values, owner = values[keep], owner[keep]
    return out.reshape(owners, bins)


def _distinct(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct values of each range."""
    sets = []
    for i in range(len(bounds) - 1):
        part = np.sort(values[bounds[i]:bounds[i + 1]])
        sets.append(part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) > 1 else part)
    return sets


SIGNATURE = "doc_id long, text_key long, n_shingles long, set_id binary, bands array<long>"


def _signatures(shingle_words: int, bands: int):
    bins = bands * ROWS_PER_BAND

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in pieces(batch.column("text"), lower=True):
                sets = _distinct(*shingles(words, words.hashes(), shingle_words))
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                keys = np.zeros((len(some), bands), np.uint64)
                if len(some):
                    owner = np.repeat(np.arange(len(some)), sizes[some])
                    rows = sketch(np.concatenate(sets), owner, len(some), bins).reshape(len(some), bands, -1)
                    keys += np.arange(1, bands + 1, dtype=np.uint64) * _BAND
                    for k in range(ROWS_PER_BAND):
                        keys = mix(keys ^ rows[:, :, k]) + _BAND
                bounds = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[row:end], batch.column("text_key")[row:end], pa.array(sizes, pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(bounds, keys.reshape(-1).view(np.int64)),
                ], names=["doc_id", "text_key", "n_shingles", "set_id", "bands"])

    return sign


def _confirm(shingle_words: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("text_a", "text_b"):
                # A hub's text comes in many rows of a batch; its set is made once.
                texts = batch.column(name).dictionary_encode()
                sets = []
                for _, _, words in pieces(texts.dictionary, lower=True):
                    sets += _distinct(*shingles(words, words.hashes(), shingle_words))
                sides.append([sets[i] for i in texts.indices.to_pylist()])
            keep = []
            for a, b in zip(*sides):
                both = len(a) + len(b)
                union = len(np.unique(np.concatenate([a, b])))
                keep.append(100 * (both - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose texts are near copies of each other.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs without ASCII white space, with A-Z lower-cased.  Two
    documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``percent`` per cent.

    Returns one row per input row: doc_id, text_key, n_shingles,
    component_id (the smallest doc_id that links lead to) and kept (it is the
    row's own).  A null or blank text has no shingles and stays alone; a text
    of fewer words than a shingle is one shingle.  Rows that repeat a doc_id
    count as separate documents; a null doc_id never names a component that
    has another one.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), text_key("text").alias("text_key"), "text")
    bands = band_count(percent / 100)
    signed = store(keyed.mapInArrow(_signatures(shingle_words, bands), SIGNATURE), "near-duplicate-signatures")
    # Texts with equal sets are one node from here on, however many copies there are.
    nodes = signed.where("n_shingles > 0").groupBy(F.col("set_id").alias("node")).agg(
        F.min(F.struct("doc_id", "text_key")).alias("copy"), F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    members = nodes.select("node", "size", "copy", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared, "bucket")
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    members = store(members.drop("n").join(company, "node"), "near-duplicate-buckets")
    groups = _groups(members.select("node", "size", "company", "bucket"), _texts(members, keyed), shingle_words, percent)
    named = groups.join(nodes.select("node", "doc_id"), "node")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select(F.col("node").alias("set_id"), "component_id")
    alone = nodes.select(F.col("node").alias("set_id"), F.col("doc_id").alias("own_id"))
    names = alone.join(named, "set_id", "left").select("set_id", F.coalesce("component_id", "own_id").alias("component_id"))
    blank = F.col("n_shingles") == 0
    return signed.drop("bands").join(names, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(blank, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _texts(members: DataFrame, keyed: DataFrame) -> DataFrame:
    """The text of one document per candidate node."""
    wanted = members.select("node", "copy.doc_id", "copy.text_key").distinct()
    found = keyed.join(wanted, keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_key"] == wanted["text_key"]))
    return store(found.select("node", "text").dropDuplicates(["node"]), "near-duplicate-texts")


def _groups(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, component) of all nodes joined by confirmed links.

    The hub of a bucket is the text that shares buckets with most others, which
    tends to be the original that copies were edited from.  First every member
    is compared with its hubs.  Where members of a hub's buckets are then still
    in different groups, they are all compared, in blocks of bounded size, and
    only links between groups come out.  So no pair that shares a bucket is
    left out, and none is ever a row of its own.
    """
    top = members.groupBy("bucket").agg(F.max(F.struct("company", "node", "size")).alias("top"))
    tied = store(members.join(top, "bucket").select(
        "node", "size", F.col("top.node").alias("hub"), F.col("top.size").alias("hub_size")).distinct(), "near-duplicate-hubs")
    fits = 100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size")
    pairs = tied.where((F.col("node") != F.col("hub")) & fits).select(
        F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = store(pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                  .mapInArrow(_confirm(shingle_words, percent), "a binary, b binary"), "near-duplicate-links")
    groups = connected_components(links)
    labelled = tied.join(groups, "node", "left").select("hub", "node", F.coalesce("component", "node").alias("label"))
    # With two members, the hub is one of them and the pair was compared.
    mixed = labelled.groupBy("hub").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).where(
        "n > 2 and low != high").select("hub", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    spread = labelled.join(mixed, "hub").select("hub", "node", "label", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    blocks = spread.select("hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "label")
    more = store(blocks.join(texts, "node").groupBy("hub", "low", "high").applyInArrow(
        _compare(shingle_words, percent), "a binary, b binary"), "near-duplicate-links")
    if more.isEmpty():
        return groups
    return connected_components(more.union(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _compare(shingle_words: int, percent: int):
    def compare(block: pa.Table) -> pa.Table:
        sets = []
        for _, _, words in pieces(block["text"], lower=True):
            sets += _distinct(*shingles(words, words.hashes(), shingle_words))
        size = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of one text only add to no overlap; the others get the columns of a matrix.
        shared = times > 1
        keep = shared[column]
        row, column = np.repeat(np.arange(len(sets)), size)[keep], (np.cumsum(shared) - 1)[column[keep]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(shared.sum()), COLUMNS):
            a, b = np.searchsorted(column, [low, low + COLUMNS])
            held = np.zeros((len(sets), COLUMNS), np.float32)
            held[row[a:b], column[a:b] - low] = 1
            overlap += held @ held.T
        label = np.unique(np.array(block["label"].to_pylist(), dtype=object), return_inverse=True)[1]
        x, y = np.nonzero((100 * overlap >= percent * (size[:, None] + size - overlap)) & (label[:, None] < label))
        # One link between two groups is as good as many.
        one = np.unique(label[x] * len(sets) + label[y], return_index=True)[1]
        node = block["node"]
        return pa.table({"a": node.take(pa.array(x[one])), "b": node.take(pa.array(y[one]))})

    return compare
