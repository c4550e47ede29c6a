"""Rising-pattern matching against a direct reading of its definition."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from wordsurge.operators import patterns as P

# Counts per case, with expected (first, increasing) pairs and
# (first, increasing, end) triples as zero-based positions.
CASES = [
    ("basic", [16, 21, 22], [(0, 1), (1, 2)], [(0, 1, 2)]),
    ("15 does not start", [15, 21, 22], [(1, 2)], []),
    ("20 does not advance", [16, 20, 22], [(0, 2), (1, 2)], []),
    ("equal is not rising", [16, 21, 21], [(0, 1), (1, 2)], []),
    ("rows are skipped", [16, 12, 21, 18, 22], [(0, 2), (2, 4), (3, 4)], [(0, 2, 4)]),
    ("overlap", [16, 21, 22, 23], [(0, 1), (1, 2), (2, 3)], [(0, 1, 2), (1, 2, 3)]),
    ("shared ending", [16, 17, 21, 22], [(0, 2), (1, 2), (2, 3)], [(0, 2, 3), (1, 2, 3)]),
    ("second below first", [40, 21, 22], [(0, 1), (1, 2)], [(0, 1, 2)]),
    ("no backtracking", [16, 50, 21, 22], [(0, 1), (1, 2), (2, 3)], [(1, 2, 3)]),
]


def brute(counts, first=15, second=20):
    pairs, triples = [], []
    for i, c in enumerate(counts):
        if c <= first:
            continue
        inc = next((j for j in range(i + 1, len(counts)) if counts[j] > second), None)
        if inc is None:
            continue
        pairs.append((i, inc))
        end = next((k for k in range(inc + 1, len(counts)) if counts[k] > counts[inc]), None)
        if end is not None:
            triples.append((i, inc, end))
    return pairs, triples


def run_matcher(counts):
    m = P.RisingMatcher()
    pairs, matches = [], []
    for i, c in enumerate(counts):
        m.step(i, c, pairs, matches)
    return ([(a, c) for a, _, c, _ in pairs], [(a, c, e) for a, _, c, _, e, _ in matches])


def test_cases_by_definition():
    for name, counts, want_pairs, want_triples in CASES:
        assert brute(counts) == (want_pairs, want_triples), name


def test_matcher_cases():
    for name, counts, want_pairs, want_triples in CASES:
        pairs, triples = run_matcher(counts)
        assert sorted(pairs) == want_pairs, name
        assert sorted(triples) == want_triples, name


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40), max_size=40))
def test_matcher_equals_definition(counts):
    pairs, triples = run_matcher(counts)
    want_pairs, want_triples = brute(counts)
    assert sorted(pairs) == want_pairs
    assert sorted(triples) == want_triples


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=11, max_value=40), max_size=30), st.integers(1, 5))
def test_state_round_trip_is_cut_independent(counts, cut):
    """Feeding in chunks through serialized state gives the same matches."""
    whole = run_matcher(counts)[1]
    m = P.RisingMatcher()
    got = []
    for start in range(0, len(counts), cut):
        m = P.RisingMatcher.from_json(m.to_json(), P.FIRST_ABOVE, P.INCREASING_ABOVE)
        for i in range(start, min(start + cut, len(counts))):
            m.step(i, counts[i], [], got)
    assert sorted((a, c, e) for a, _, c, _, e, _ in got) == sorted(whole)


def test_spark_match_rising(spark):
    base = datetime.datetime(2024, 1, 1)
    rows = []
    for name, counts, _, _ in CASES:
        for i, c in enumerate(counts):
            rows.append((name, base + datetime.timedelta(seconds=10 * i), c))
    df = spark.createDataFrame(rows, "word string, window_start timestamp, count long")
    got = {}
    for r in P.match_rising(df).collect():
        got.setdefault(r.word, []).append(
            tuple(int((t - base).total_seconds() // 10) for t in (r.first_start, r.increasing_start, r.end_start)))
    for name, _, _, want in CASES:
        assert sorted(got.get(name, [])) == want, name
    pairs = {}
    for r in P.match_followed_by(df).collect():
        pairs.setdefault(r.word, []).append(
            tuple(int((t - base).total_seconds() // 10) for t in (r.first_start, r.increasing_start)))
    for name, _, want, _ in CASES:
        assert sorted(pairs.get(name, [])) == want, name


def test_within_filters_late_ends(spark):
    base = datetime.datetime(2024, 1, 1)
    # 16, 21, then the higher count 80 seconds later: completes, but not within 60 s.
    rows = [("w", base, 16), ("w", base + datetime.timedelta(seconds=10), 21),
            ("w", base + datetime.timedelta(seconds=80), 22)]
    df = spark.createDataFrame(rows, "word string, window_start timestamp, count long")
    assert P.match_rising(df).count() == 1
    assert P.match_rising(df, within_seconds=60).count() == 0


def test_format_alerts(spark):
    base = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(" w ", base, 16, base, 21, base, 22)],
        "word string, first_start timestamp, first_count long, increasing_start timestamp, "
        "increasing_count long, end_start timestamp, end_count long")
    (row,) = P.format_alerts(df).collect()
    assert row.value == "the word {first=[( w ,16)], increasing=[( w ,21)], End=[( w ,22)]}"
