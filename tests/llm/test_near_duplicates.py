"""Near-duplicate groups against a comparison of all pairs."""

import random

from wordsurge.llm.near_duplicates import near_duplicates


def groups(rows, size, percent):
    """component by row index, from every pair of full shingle sets."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return [(rows[i][0], len(sets[i]), least[root(i)]) for i in range(len(rows))]


def made_up_rows():
    """Invented texts: edited copies, chains of edits, short, blank and null ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([4, 30, 200, 400]))
        for _ in range(rng.choice([1, 3, 25])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(copy) // 60))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
            if rng.random() < 0.3:
                words = copy
    rows += [None, "", " \t\n", "one", "ONE", "one two", "One  two", "é one", "É one", "a b c", "a b c"]
    rng.shuffle(rows)
    return [(i * 7 % 1009, text) for i, text in enumerate(rows)]


def test_matches_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n long")
    for size, percent in ((3, 85), (5, 80)):
        found = near_duplicates(docs, shingle_words=size, percent=percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(groups(rows, size, percent))
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, "q r s t u v"), (None, "a b c d e f"), (None, None)],
                                 "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (1, 1, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
