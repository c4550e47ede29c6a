"""Feed parsing and hygiene against plain-Python references."""

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from tests import reference as R
from wordsurge.plans import feed
from wordsurge.sources.feed import PARSED_COLUMNS, parse_lines

# Made-up feed lines for the test, covering irregular shapes.
LINES = [
    '{"text":"a","user":{"lang":"en","location":null}}',
    '{"text":null,"user":{"lang":"en","text":"u","location":"X"}}',
    '{"user":{"lang":"en","text":"u","location":"X"}}',
    '{"text":"a","lang":"en","user":{"lang":"EN"}}',
    '{"delete":{}}',
    '{"limit":{"track":3}}',
    '{"text":"a","user":{"lang":"en"}}',
    '{bad',
    '',
    '  {"id": 7, "text": "x", "text": "y"}\r',
    '{"id":"7","text":{"a":1},"user":{"id":3,"lang":"en","text":null}}',
    '{"a":1} trailing',
    '[1,2]',
    '{"coordinates":{"coordinates":[1,2.5]},"created_at":"Mon Mar 04 07:15:02 +0100 2024"}',
    '{"coordinates":{"coordinates":[1,2,3]},"created_at":"2024-03-04T06:08:09Z"}',
    '{"text":"caf\\u00e9"}',
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, i % 3, datetime.datetime(2024, 1, 1), v) for i, v in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id long, feed_partition int, arrival_ts timestamp, value string")
    return {r.line_id: r.asDict() for r in parse_lines(df).collect()}


def test_parse_matches_reference(parsed):
    for i, line in enumerate(LINES):
        want = R.parse(line)
        got = parsed[i]
        for key, value in want.items():
            assert got[key] == value, (line, key, got[key], value)


def test_chosen_text_rules(spark):
    from wordsurge.operators.feed_quality import choose_text

    rows = [(i, v) for i, v in enumerate(LINES)]
    df = parse_lines(spark.createDataFrame(rows, "line_id long, value string"))
    got = {r.line_id: (r.t, r.l) for r in df.select(
        "line_id", choose_text(df, "text").alias("t"), choose_text(df, "location").alias("l")).collect()}
    for i, line in enumerate(LINES):
        p = R.parse(line)
        if p["kind"] == "message":
            assert got[i] == (R.chosen_text(p), R.chosen_text(p, "location")), line


@pytest.fixture(scope="module")
def feed_rows(sf01):
    import pyarrow.parquet as pq

    return pq.read_table(f"{sf01}/feed_lines.parquet").to_pylist()


def _utc(t):
    return t.astimezone(datetime.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def test_parse_messages_on_feed(spark, sf01, feed_rows):
    got = {r.line_id: r.asDict() for r in feed.parse_messages(spark, sf01).collect()}
    assert len(got) == len(feed_rows)
    for row in feed_rows:
        want = R.parse(row["value"])
        for key in PARSED_COLUMNS:
            if key in want:
                assert got[row["line_id"]][key] == want[key], (row["line_id"], key)


def test_extract_words_feed(spark, sf01, feed_rows):
    want = collections.Counter()
    for row in feed_rows:
        p = R.parse(row["value"])
        if p["kind"] == "message" and p["user_lang"] == "en":
            for pos, w in enumerate(R.exact_words(R.chosen_text(p))):
                want[(row["line_id"], pos, w)] += 1
    got = collections.Counter(
        (r.line_id, r.pos, r.word) for r in feed.extract_words_feed(spark, sf01).collect())
    assert got == want


def test_dedupe_and_lateness(spark, sf01, feed_rows):
    first = {}
    for row in feed_rows:
        p = R.parse(row["value"])
        if p["kind"] == "message" and p["id"] is not None:
            key = (_utc(row["arrival_ts"]), row["line_id"])
            if p["id"] not in first or key < first[p["id"]][0]:
                first[p["id"]] = (key, p)
    got = {r.id: (r.arrival_ts, r.line_id) for r in feed.dedupe_feed_messages(spark, sf01).collect()}
    assert got == {k: v[0] for k, v in first.items()}

    want_late = {}
    for mid, ((arrival, line_id), p) in first.items():
        if p["ts"] is None:
            want_late[mid] = (line_id, "untimed")
        elif p["ts"] < arrival - datetime.timedelta(hours=3):
            want_late[mid] = (line_id, "late")
    got_late = {r.id: (r.line_id, r.reason) for r in feed.late_or_untimed_messages(spark, sf01).collect()}
    assert got_late == want_late


def test_audit_and_quarantine(spark, sf01, feed_rows):
    ordered = sorted(feed_rows, key=lambda r: (_utc(r["arrival_ts"]), r["line_id"]))
    seen = set()
    want = collections.Counter()
    bad = set()
    for row in ordered:
        p = R.parse(row["value"])
        status = "corrupt" if p["corrupt_record"] is not None else p["kind"]
        if status == "corrupt":
            bad.add(row["line_id"])
        dup = row["value"] in seen
        seen.add(row["value"])
        want[(row["feed_partition"], status, "lines")] += 1
        want[(row["feed_partition"], status, "duplicates")] += int(dup)
    got = collections.Counter()
    for r in feed.feed_line_audit(spark, sf01).collect():
        got[(r.feed_partition, r.status, "lines")] += r.lines
        got[(r.feed_partition, r.status, "duplicates")] += r.duplicates
    assert +got == +want
    assert {r.line_id for r in feed.quarantine_bad_lines(spark, sf01).collect()} == bad


def test_select_text_field(spark, sf01, feed_rows):
    want = {}
    for row in feed_rows:
        p = R.parse(row["value"])
        if p["kind"] == "message":
            want[row["line_id"]] = R.chosen_text(p)
    got = {r.line_id: r.text for r in feed.select_text_field(spark, sf01).collect()}
    assert got == want


def test_parse_never_fails_on_odd(spark, odd):
    df = feed.parse_messages(spark, odd)
    assert df.count() == spark.read.parquet(f"{odd}/feed_lines.parquet").count()
    assert df.where(F.col("corrupt_record").isNotNull() & F.col("kind").isNotNull()).count() == 0


def test_on_error_modes(spark):
    from pyspark.errors import PySparkException

    from wordsurge.sources.feed import parse_messages

    df = spark.createDataFrame([(1, '{"id":1}'), (2, "{bad")], "line_id long, value string")
    assert parse_messages(df).count() == 2
    assert [r.line_id for r in parse_messages(df, "drop").collect()] == [1]
    with pytest.raises(PySparkException):
        parse_messages(df, "fail").collect()
