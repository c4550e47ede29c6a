"""Removal of passages that stand earlier in the corpus, word for word.

Every run of ``window`` words is compared with every other one in the corpus
without shipping each run on its own.  The minimiser of a window is the
smallest hash among its short word groups; neighbouring windows mostly share
it.  Such a stretch of windows travels as one packed string to the bucket of
its minimiser (a super-k-mer, as in k-mer counting), so equal windows always
meet, and sorting a bucket's windows finds the repeated ones.

A passage held by a large share of all documents is thinned out first: of the
equal windows in one piece of input only the earliest travels.  A frequent word
group would draw many different windows into one bucket; the windows of every
bucket are counted beforehand, and groups of overfull buckets come last when
minimisers are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.tables import store, text_key
from wordsurge.llm.words import Words, mix, pieces, split_words

# Words in the groups whose smallest hash is a window's minimiser.
GROUP_WORDS = 3
# Bytes of text that a bucket's windows cover on average.
BUCKET_BYTES = 3 << 20
# A bucket with this many times the mean number of windows is overfull.
OVERFULL = 4
# Bytes of text within which equal windows are thinned out before they travel.
PIECE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
PACKED = "bucket long, doc_id array<long>, text_key array<long>, start array<int>, windows array<int>, text binary"
REPEATS = "doc_id long, text_key long, start int, windows int"


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base):
        out = np.full(n + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(_BASE_INVERSE)


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring entries, from prefix sums of a polynomial."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << n.bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:n])])
    return mix((sums[size:] - sums[:-size]) * down[:n - size + 1])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _window_starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every window; windows never cross texts."""
    count = np.maximum(words.counts - size + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    return np.arange(len(text)) + (words.first[:-1] - np.cumsum(count) + count)[text], text


_LAST = np.uint64(1 << 63)


def _minimisers(hashes: np.ndarray, size: int, buckets: int, overfull: np.ndarray) -> np.ndarray:
    """The minimiser of every run of ``size`` words; its bucket is the remainder by ``buckets``.

    Groups of buckets in the sorted array ``overfull`` count only where a run has
    no others, and such a run goes by the hash of all its words.
    """
    groups = _run_hashes(hashes, GROUP_WORDS) >> np.uint64(1)
    if not len(overfull) or len(hashes) < size:
        return _sliding_min(groups, size - GROUP_WORDS + 1)
    frequent = np.isin((groups % np.uint64(buckets)).astype(np.int64), overfull)
    lowest = _sliding_min(np.where(frequent, groups | _LAST, groups), size - GROUP_WORDS + 1)
    return np.where(lowest >= _LAST, _run_hashes(hashes, size) >> np.uint64(1), lowest)


def _weigh(size: int, buckets: int):
    """Counts the windows of each bucket."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in pieces(batch.column("text"), limit=PIECE_BYTES):
                at, _ = _window_starts(words, size)
                if len(at):
                    lowest = _minimisers(words.hashes(), size, buckets, np.zeros(0, np.int64))[at]
                    bucket, windows = np.unique(lowest % np.uint64(buckets), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int64)), pa.array(windows)], names=["bucket", "windows"])

    return weigh


def _single_spaced(words: Words) -> Words:
    """The same words with one space between them, so that equal runs have equal bytes."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    data = np.where(inside, words.data, np.uint8(32))[keep]
    starts = (np.cumsum(keep) - 1)[words.starts]
    return Words(data, starts, starts + words.ends - words.starts, words.first)


def _later_repeats(words: Words, at: np.ndarray, hashes: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Marks the windows whose words also stand in an earlier window.

    ``at`` has the first word of each window, in order of appearance in the
    corpus; windows with the same ``place`` are copies of one and the same.
    Windows of equal hash are compared byte by byte.
    """
    marked = np.zeros(len(at), bool)
    if not len(at):
        return marked
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    other = place[order] != place[leader]
    later, leader = order[other], leader[other]
    text, begin, end = words.data.tobytes(), words.starts[at], words.ends[at + size - 1]
    same = [text[a:b] == text[c:d] for a, b, c, d in zip(
        begin[later].tolist(), end[later].tolist(), begin[leader].tolist(), end[leader].tolist())]
    marked[later[np.array(same, bool)]] = True
    for clash in np.unique(leader[~np.array(same, bool)]) if not all(same) else ():
        # Different windows with one hash: told apart by their bytes.
        seen = {}
        for i in order[ranked == hashes[clash]]:
            marked[i] = seen.setdefault(text[begin[i]:end[i]], place[i]) != place[i]
    return marked


def _stretches(*keys: np.ndarray) -> np.ndarray:
    """Bounds of the stretches over which all keys stay equal."""
    change = np.zeros(max(0, len(keys[0]) - 1), bool)
    for key in keys:
        change |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(keys[0])]]) if len(keys[0]) else np.zeros(1, np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _pack(size: int, buckets: int, overfull: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=6)
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("doc_id", "ascending"), ("text_key", "ascending")]).combine_chunks()
            ids, keys = table["doc_id"].combine_chunks(), table["text_key"].to_numpy()
            for row, end, words in pieces(table["text"], limit=PIECE_BYTES):
                words = _single_spaced(words)
                at, text = _window_starts(words, size)
                if not len(at):
                    continue
                hashes = words.hashes()
                lowest = _minimisers(hashes, size, buckets, overfull)[at]
                nth = at - words.first[text]
                # Copies of one row have one place.
                document = np.cumsum(np.concatenate([[0], _differs(ids[row:end], keys[row:end])]))
                place = document[text] << 32 | nth
                repeated = _later_repeats(words, at, _run_hashes(hashes, size)[at], place, size)
                bounds = _stretches(text, at - np.arange(len(at)), repeated, np.where(repeated, np.uint64(0), lowest))
                first, windows = bounds[:-1], np.diff(bounds)
                bucket = np.where(repeated[first], -1, (lowest[first] % np.uint64(buckets)).astype(np.int64))
                order = np.argsort(bucket, kind="stable")
                first, windows, bucket = first[order], windows[order], bucket[order]
                data = memoryview(words.data)
                begin = words.starts[at[first]].tolist()
                stop = words.ends[at[first + windows - 1] + size - 1].tolist()
                groups = _stretches(bucket)
                texts = [None if bucket[a] < 0 else packer.compress(b"\n".join(data[i:j] for i, j in zip(begin[a:b], stop[a:b])))
                         for a, b in zip(groups[:-1].tolist(), groups[1:].tolist())]
                rows = text[first] + row
                to = bucket[groups[:-1]]
                # Repeats found here need no bucket of their own; any will do.
                to = np.where(to < 0, int(hashes[0] % np.uint64(buckets)), to)
                taken = ids.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([
                    pa.array(to, pa.int64()), pa.ListArray.from_arrays(pa.array(groups, pa.int32()), taken),
                    _lists(keys[rows], groups, pa.int64()), _lists(nth[first], groups, pa.int32()),
                    _lists(windows, groups, pa.int32()), pa.array(texts, pa.binary()),
                ], names=["bucket", "doc_id", "text_key", "start", "windows", "text"])

    return pack


def _differs(ids: pa.Array, keys: np.ndarray) -> np.ndarray:
    """Where a row is of another document than the row before."""
    known, value = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
    return (known[1:] != known[:-1]) | (value[1:] != value[:-1]) | (keys[1:] != keys[:-1])


def _find(size: int):
    def find(table: pa.Table) -> pa.Table:
        columns = ["doc_id", "text_key", "start", "windows"]
        packed = table.filter(table["text"].is_valid())
        known = table.filter(table["text"].is_null())
        done = pa.table({c: pa.chunked_array([known[c].combine_chunks().flatten()]) for c in columns})
        if not packed.num_rows:
            return done
        unpacker = zstandard.ZstdDecompressor()
        texts = [text for blob in packed["text"] for text in unpacker.decompress(blob.as_py()).split(b"\n")]
        parts = pa.table({c: pa.chunked_array([packed[c].combine_chunks().flatten()]) for c in columns})
        order = parts.append_column("row", pa.array(np.arange(parts.num_rows))).sort_by(
            [("doc_id", "ascending"), ("text_key", "ascending"), ("start", "ascending")])
        parts = order.select(columns).combine_chunks()
        texts = [texts[i] for i in order["row"].to_pylist()]
        data = np.frombuffer(b"".join(texts), np.uint8)
        words = split_words(data, np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
        at, part = _window_starts(words, size)
        document = np.cumsum(np.concatenate([[0], _differs(parts["doc_id"].combine_chunks(), parts["text_key"].to_numpy())]))
        nth = at - words.first[part] + parts["start"].to_numpy()[part]
        repeated = _later_repeats(words, at, _run_hashes(words.hashes(), size)[at], document[part] << 32 | nth, size)
        part, nth = part[repeated], nth[repeated]
        bounds = _stretches(part, nth - np.arange(len(nth)))
        first = bounds[:-1]
        return pa.concat_tables([done, pa.table({
            "doc_id": parts["doc_id"].take(pa.array(part[first])), "text_key": parts["text_key"].take(pa.array(part[first])),
            "start": pa.array(nth[first], pa.int32()), "windows": pa.array(np.diff(bounds), pa.int32())})])

    return find


def _cut(size: int, passed: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in pieces(batch.column(passed)):
                part = batch.slice(row, end - row)
                runs = part.column(passed + 1)
                covered = np.zeros(len(words.starts) + 1, np.int32)
                owner = np.repeat(np.arange(len(part)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                flat = runs.flatten()
                begin = words.first[owner] + flat.field("start").to_numpy(zero_copy_only=False)
                np.add.at(covered, begin, 1)
                np.add.at(covered, begin + flat.field("windows").to_numpy(zero_copy_only=False) + size - 1, -1)
                gone = np.cumsum(covered[:-1]) > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:passed], _without(part.column(passed), words, gone, removed),
                     pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())],
                    names=[str(i) for i in range(passed + 3)])

    return cut


def _without(texts: pa.Array, words: Words, gone: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The texts without the words in ``gone`` and the white space after each."""
    if not removed.any():
        return texts
    out = texts.to_pylist()
    for i in np.flatnonzero(removed).tolist():
        a, b, whole = words.first[i], words.first[i + 1], out[i].encode()
        base = words.starts[a] - (len(whole) - len(whole.lstrip(b" \t\n\v\f\r")))
        bounds = np.append(words.starts[a:b] - base, len(whole))
        runs = _stretches(gone[a:b])
        out[i] = b"".join(whole[bounds[x]:bounds[y]] for x, y in zip(runs[:-1], runs[1:]) if not gone[a + x]).decode()
    return pa.array(out, texts.type)


def _overfull(docs: DataFrame, window: int, buckets: int) -> np.ndarray:
    """The buckets that hold ``OVERFULL`` times the mean or more, so at most one in ``OVERFULL``."""
    weights = store(docs.select("text").mapInArrow(_weigh(window, buckets), "bucket long, windows long").groupBy("bucket").agg(
        F.sum("windows").alias("windows")), "passage-buckets")
    windows = weights.agg(F.sum("windows")).first()[0] or 0
    found = weights.where(F.col("windows") * buckets >= OVERFULL * windows).select("bucket").toPandas()["bucket"]
    return np.sort(found.to_numpy(np.int64))


def remove_repeated_passages(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Takes out every passage of ``window`` or more words that also starts earlier.

    ``docs`` has ``doc_id`` (long) and ``text``.  Words are runs without ASCII
    white space, compared unchanged.  A word goes if it lies in a window of
    that many consecutive words whose words also stand in a window that starts
    earlier: in a document of smaller doc_id, or before it in the same one.
    Windows are judged on the input as it is.

    Returns the columns of ``docs`` with the shortened ``text``, n_words and
    n_removed; columns of ``docs`` with these names are replaced.  What stays
    keeps its white space.  A null text stays null and has no words.  Rows
    that share a doc_id and text are one document and get one result; rows
    with one doc_id and different texts are told apart in an arbitrary but
    fixed order, and a null doc_id comes last.
    """
    if window < GROUP_WORDS:
        raise ValueError(f"window must be at least {GROUP_WORDS} words")
    keyed = docs.select(F.col("doc_id").cast("long"), text_key("text").alias("text_key"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, size // BUCKET_BYTES)
    packed = keyed.mapInArrow(_pack(window, buckets, _overfull(docs, window, buckets)), PACKED)
    repeats = packed.groupBy("bucket").applyInArrow(_find(window), REPEATS)
    repeats = repeats.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "windows")).alias("runs"))
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select(*[docs[c].alias(f"c{i}") for i, c in enumerate(kept)],
                       F.col("doc_id").cast("long").alias("id"), text_key("text").alias("key"), "text")
    joined = rows.join(repeats, F.col("id").eqNullSafe(repeats["doc_id"]) & (F.col("key") == repeats["text_key"]), "left")
    joined = joined.select(*[f"c{i}" for i in range(len(kept))], "text", "runs")
    types = [docs.schema[c].dataType.simpleString() for c in kept] + ["string", "bigint", "bigint"]
    schema = ", ".join(f"`{i}` {t}" for i, t in enumerate(types))
    return joined.mapInArrow(_cut(window, len(kept)), schema).toDF(*kept, "text", "n_words", "n_removed").select(
        *docs.columns, *[c for c in ("n_words", "n_removed") if c not in docs.columns])
