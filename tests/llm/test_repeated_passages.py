"""Removed words against a comparison of all windows in order."""

import random

import numpy as np
import pyarrow as pa

from wordsurge.llm.repeated_passages import OVERFULL, _minimisers, _weigh, remove_repeated_passages
from wordsurge.llm.words import pieces


def expected(rows, size):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i:i + size])
            if run in seen:
                gone.update(range(i, i + size))
            seen.add(run)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def made_up_rows():
    """Invented texts that share passages in several layouts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["é", "longer-than-eight-bytes"]
    passages = [rng.choices(words, k=n) for n in (19, 20, 21, 60, 300)]
    rows = []
    for i in range(80):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages) if rng.random() < 0.5 else rng.choices(words, k=rng.randint(0, 80))
        rows.append(rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\n", " \t "]) for w in text))
    rows += [None, "", " \n ", "solo " * 200, rows[3], rows[3]]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return list(zip(order, rows))


def test_matches_window_by_window(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], "doc_id long, text string, source string, n_words int").repartition(3)
    found = remove_repeated_passages(docs, window=20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in found} == expected(rows, 20)
    assert all(r.source == "kept" for r in found) and len(found) == len(rows)
    texts = dict(rows)
    assert all(r.text == texts[r.doc_id] for r in found if not r.n_removed)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"x{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text + " end")], "doc_id long, text string")
    found = remove_repeated_passages(docs, window=20).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in found) == [(0, 30, ""), (1, 0, text), (1, 0, text), (2, 30, "end")]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_frequent_word_group_does_not_fill_a_bucket():
    """Invented texts in which every third word group is the same."""
    rng = random.Random(3)
    texts = [" ".join(w for _ in range(200) for w in ("all", "rights", "reserved", *(f"w{rng.randrange(5000)}" for _ in range(6)))) for _ in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    buckets = 500
    weights = np.zeros(buckets, np.int64)
    for part in _weigh(20, buckets)(iter([batch])):
        np.add.at(weights, part["bucket"].to_numpy(), part["windows"].to_numpy())
    overfull = np.flatnonzero(weights >= OVERFULL * weights.mean())
    assert weights.sum() == 40 * (1800 - 19) and len(overfull)
    (_, _, words), = pieces(batch["text"])
    spread = np.bincount((_minimisers(words.hashes(), 20, buckets, overfull) % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    assert spread.max() < 0.5 * weights.max() and spread.max() < 2 * OVERFULL * spread.mean()


def test_overfull_buckets_lose_no_repeat(spark, monkeypatch):
    """With every bucket overfull, windows are dealt by all their words."""
    rows = made_up_rows()
    monkeypatch.setattr("wordsurge.llm.repeated_passages.BUCKET_BYTES", 2000)
    for share in (0, 1, 4):
        monkeypatch.setattr("wordsurge.llm.repeated_passages.OVERFULL", share)
        found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), window=20).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in found} == expected(rows, 20)
