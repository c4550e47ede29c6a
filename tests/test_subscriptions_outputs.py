"""Subscription matching and output formats on hand-built rows."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from wordsurge.operators import filters as Fl
from wordsurge.operators import outputs as O
from wordsurge.operators.subscriptions import index_subscriptions, subscription_matches

MSG_SCHEMA = "post_id long, text string, author_id long, in_reply_to_user_id long, lon double, lat double"

# (post_id, text, author, reply_to, lon, lat, kept by the example subscription)
MESSAGES = [
    (1, "#Spark!", 1, None, None, None, True),
    (2, "sparkle", 1, None, None, None, False),
    (3, "data is big", 1, None, None, None, True),
    (4, "big", 1, None, None, None, False),
    (5, None, 1, None, 20.0, 60.0, True),
    (6, None, 1, None, 60.0, 20.0, False),
    (7, None, 7, None, None, None, True),
    (8, None, 1, 7, None, None, True),
    (9, "spark", 7, None, 10.0, 50.0, True),
    (10, None, 1, None, None, None, False),
]
BOX = (0.0, 40.0, 20.0, 60.0)


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame([m[:6] for m in MESSAGES], MSG_SCHEMA)


def test_filter_subscription(spark, messages):
    terms = spark.createDataFrame([("spark",), ("big data",), ("",), ("!!",)], "term string")
    got = [r.post_id for r in Fl.filter_subscription(messages, terms, [BOX], [7]).collect()]
    assert sorted(got) == [m[0] for m in MESSAGES if m[6]]


def test_no_part_is_an_error(messages):
    with pytest.raises(ValueError):
        Fl.filter_subscription(messages)


def test_wrapping_box(spark):
    df = spark.createDataFrame([(1, 175.0, 0.0), (2, -175.0, 0.0), (3, 0.0, 0.0), (4, 180.0, 10.0)],
                               "post_id long, lon double, lat double")
    got = sorted(r.post_id for r in Fl.filter_bounding_boxes(df, [(170.0, -50.0, -170.0, 10.0)]).collect())
    assert got == [1, 2, 4]


def test_subscription_table(spark, messages):
    subs = spark.createDataFrame(
        [(1, ["spark", "big data"], [(0.0, 40.0, 20.0, 60.0)], [7]),
         (2, None, None, None),
         (3, [], [(170.0, -50.0, -170.0, 10.0)], []),
         (4, ["#BIG", "big"], None, [12345])],
        "sub_id long, terms array<string>, boxes array<struct<west:double,south:double,east:double,north:double>>, "
        "user_ids array<long>")
    got = sorted((r.sub_id, r.post_id) for r in subscription_matches(messages, index_subscriptions(subs)).collect())
    want = sorted([(1, m[0]) for m in MESSAGES if m[6]] + [(4, 3), (4, 4)])
    assert got == want


def test_encode_count_records(spark):
    end = datetime.datetime(2024, 1, 1, 0, 0, 10)
    df = spark.createDataFrame([(end - datetime.timedelta(seconds=10), end, "spark", 11),
                                (end, end, " é\"x ", 12)],
                               "window_start timestamp, window_end timestamp, word string, count long")
    got = [r.value for r in O.encode_count_records(df).orderBy("count").collect()]
    assert got[0] == '{"word":"spark","count":11,"time":1704067210000}'
    assert got[1] == '{"word":" é\\"x ","count":12,"time":1704067210000}'


def test_kafka_frames(spark):
    table = spark.createDataFrame([("spark", 11), (None, 3)], "word string, count long")
    frame = O.kafka_json_rows_frame(table.repartition(3), "trend-table", 4)
    rows = frame.collect()
    assert {r.value for r in rows} == {'{"word":"spark","count":11}', '{"word":null,"count":3}'}
    assert all(0 <= r.partition < 4 for r in rows)
    with pytest.raises(ValueError):
        O.kafka_json_rows_frame(table, None)
    strings = O.kafka_string_frame(table.select(F.col("word").alias("value")), "t")
    assert strings.columns == ["topic", "value"]


def test_csv_keeps_spaces(spark):
    table = spark.createDataFrame([("spark", 11), ("   ", 12), (" a ", 13), ("b,c", 14)],
                                  "word string, count long")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    O.sink_csv(table, path)
    back = O.read_csv(spark, path, "word STRING, count BIGINT")
    assert sorted(back.collect()) == sorted(table.collect())
    lines = {r.value for r in spark.read.text(path).collect()}
    assert "spark,11" in lines and "   ,12" in lines


def test_text_sink_round_trip(spark):
    lines = spark.createDataFrame([(" the word x ",), ("y",), ("y",)], "value string")
    path = tempfile.mkdtemp(prefix="text-") + "/out"
    O.sink_text(lines, path)
    assert sorted(r.value for r in O.read_text(spark, path).collect()) == [" the word x ", "y", "y"]


def test_chart_feed(spark):
    df = spark.createDataFrame([("a", 11), ("a", 40), ("b", 9), ("c", 20)], "word string, count long")
    got = {r.word: (r["count"], r.height) for r in O.chart_feed(df).collect()}
    assert got == {"a": (40, 1.0), "b": (9, 9 / 40), "c": (20, 0.5)}


def _runs(text):
    import re

    return set(re.findall(r"[^\W]+", (text or "").replace("İ", "i̇").lower())) if text else set()


def test_term_matching_against_sets(spark):
    """Whole-word term matching equals a set-inclusion model on generated texts."""
    import random

    rng = random.Random(7)
    vocab = ["kite", "Kite", "big", "data", "big_data", "x2", "café", "kites", "#kite", "a"]
    texts = [(i, " ".join(rng.choice(vocab) + rng.choice(["", "!", ",", " "]) for _ in range(rng.randint(0, 6))))
             for i in range(300)]
    terms = ["kite", "big data", "#Kite!", "x2", "café a", "", "!!"]
    msgs = spark.createDataFrame(texts, "post_id long, text string")
    got = {r.post_id for r in Fl.track_term_ids(msgs, spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    want = {i for i, t in texts if any(_runs(term) and _runs(term) <= _runs(t) for term in terms)}
    assert got == want


def test_kafka_writer_needs_servers_and_checkpoint(spark):
    frame = O.kafka_string_frame(spark.createDataFrame([("x",)], "value string"), "t")
    with pytest.raises(ValueError):
        O.write_kafka(frame, "")
    stream = spark.readStream.format("rate").load().selectExpr("'t' AS topic", "CAST(value AS STRING) AS value")
    with pytest.raises(ValueError):
        O.write_kafka(stream, "localhost:9092")
