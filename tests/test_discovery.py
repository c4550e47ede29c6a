"""Topics, suggested terms, influential authors and the profile of the feed's fields."""

import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tests.test_restarts import NOON
from wordsurge.operators.graphs import influence, linked_groups
from wordsurge.plans import archive, discovery, discovery_sql, streams
from wordsurge.sources.feed import parse_lines


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["trend_topics_job", "suggest_track_terms_job"])
def test_job_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same(getattr(discovery, name)(spark, data), duck(data), getattr(discovery_sql, name.upper()), digits=4)


def test_groups_of_chains_and_lone_items(spark):
    # A chain, numbered so that its best item is at one end, and two items of a group "b" with the same names.
    chain = [("a", f"n{i:02}", -i) for i in range(30)]
    items = spark.createDataFrame([*chain, ("a", "alone", 5), ("b", "n01", 0), ("b", "n02", 0)], "part string, item string, rank int")
    links = spark.createDataFrame([("a", f"n{i:02}", f"n{i + 1:02}") for i in range(29)] + [("b", "n02", "n01")], "part string, item string, other string")
    found = {(r.part, r.item): r.group for r in linked_groups(items, links, ["part"], "item", F.col("rank")).collect()}
    assert found == {**{("a", item): "n29" for _, item, _ in chain}, ("a", "alone"): "alone", ("b", "n01"): "n01", ("b", "n02"): "n01"}
    assert linked_groups(items.limit(0), links.limit(0), ["part"], "item", F.col("rank")).count() == 0


def exact_influence(pairs, follow=0.85):
    """The scores as the solution of one linear system."""
    nodes = sorted({node for pair in pairs for node in pair})
    at, n = {node: i for i, node in enumerate(nodes)}, len(nodes)
    out, step = Counter(source for source, _ in pairs), np.zeros((n, n))
    for source, target in pairs:
        step[at[target], at[source]] = 1 / out[source]
    step[:, [at[node] for node in nodes if not out[node]]] = 1 / n
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - follow * step, np.full(n, (1 - follow) / n))))


def assert_influence(rows, pairs):
    want, answered = exact_influence(pairs), Counter(target for _, target in pairs)
    assert {r[0] for r in rows} == set(want) and len(rows) == len(want)
    assert all(abs(r.score - want[r[0]]) <= 1e-3 * want[r[0]] and r[2] == answered[r[0]] for r in rows)


def test_influence(spark):
    draw = random.Random(5)
    # A ring, which walks never leave, a hub, and random links.
    pairs = {(i, (i + 1) % 12) for i in range(12)} | {(i, 99) for i in range(20, 60)} | {
        (a, b) for a, b in ((draw.randrange(20, 80), draw.randrange(80)) for _ in range(150)) if a != b}
    assert_influence(influence(spark.createDataFrame(sorted(pairs), "source long, target long")).collect(), pairs)
    assert influence(spark.createDataFrame([], "source long, target long")).count() == 0


def test_influence_broadcasts_nothing(spark):
    # No table may be broadcast here, however small: a large graph doesn't fit the driver.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        pairs = {(1, 2), (2, 3), (3, 1), (4, 1)}
        assert_influence(influence(spark.createDataFrame(sorted(pairs), "source long, target long")).collect(), pairs)
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_author_influence(spark, request, folder):
    data = request.getfixturevalue(folder)
    pairs = duck(data).sql("""
        SELECT DISTINCT m.a, m.r FROM (SELECT arg_min({'a': author.id, 'r': in_reply_to_user_id}, ingested_at) AS m
        FROM posts GROUP BY post_id) WHERE m.a <> m.r""").fetchall()
    rows = discovery.author_influence_job(spark, data).collect()
    if folder == "sf01":
        assert_influence(rows, pairs)
    assert abs(sum(r.score for r in rows) - 1) < 1e-3


def profile(lines):
    """Fields of (kind, arrival, line) rows, by a plain recursive walk."""
    def walk(value, path):
        if path:
            name = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
            yield path, name
        for key, item in value.items() if isinstance(value, dict) else ():
            yield from walk(item, f"{path}.{key}" if path else key)
        for item in value if isinstance(value, list) else ():
            yield from walk(item, path + "[]")

    seen = {}
    for kind, arrival, line in lines:
        for field in set(walk(json.loads(line), "")):
            seen.setdefault((kind, *field), []).append(arrival)
    return {(*field, len(times), min(times), max(times)) for field, times in seen.items()}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_feed_fields(spark, request, folder):
    data = request.getfixturevalue(folder)
    lines = parse_lines(spark.read.parquet(f"{data}/feed_lines.parquet")).where("kind is not null")
    got = [tuple(r) for r in streams.feed_schema_job(spark, data).collect()]
    assert len(got) == len(set(got)) and set(got) == profile(map(tuple, lines.select("kind", "arrival_ts", "value").collect()))


def test_context_words_of_more_messages_take_more_tasks(spark, tmp_path, monkeypatch):
    # In each of 20 windows, eleven messages made up for the test use "kite" and a word of that window.
    monkeypatch.setattr(archive, "WORDS_PER_TASK", 20, raising=False)
    own = [chr(97 + i) * 3 for i in range(20)]
    posts = [(20 * n + i, f"Mon Mar 04 07:{i:02}:00 +0000 2024", f"the kite {word}", ("en", 1, None), NOON)
             for i, word in enumerate(own) for n in range(11)]
    spark.createDataFrame(posts, "post_id long, created_at string, text string, author struct<lang string, id long, text string>, "
                          "ingested_at timestamp").write.parquet(f"{tmp_path}/posts.parquet")
    spark.createDataFrame([("stop", 1, "the")], "list_name string, line_no int, line string").write.parquet(f"{tmp_path}/word_lists.parquet")
    found = archive.trend_context_words(spark, str(tmp_path))
    rows = [(r.window_start.minute, r.word, r["rank"], r.context_word, r.messages) for r in found.collect()]
    assert sorted(rows) == sorted(row for i, word in enumerate(own) for row in ((i, "kite", 1, word, 11), (i, word, 1, "kite", 11)))
    assert found.rdd.getNumPartitions() > 20


def test_words_of_one_busy_window_are_paired_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(archive, "WORDS_PER_TASK", 20)
    words = spark.createDataFrame([(NOON, n, word) for n in range(100) for word in ("kite", "wind")], "window_start timestamp, id long, word string")
    counts = archive.words_together(words).where("word = 'kite' and context_word = 'wind'").collect()
    assert sum(r.messages for r in counts) == 100
    assert len(counts) > 5 and max(r.messages for r in counts) < 50


def test_context_words_of_a_busy_window(spark, tmp_path, monkeypatch):
    # Made-up messages of one window: "kite" is used 11 times in 10 of them, "wind" 10 times, "alone" 11 times on its own.
    texts = ["kite wind kite"] + ["kite wind"] * 8 + ["kite wind the sea", None] + ["alone"] * 11
    posts = [(n, "Mon Mar 04 07:00:00 +0000 2024", text, ("en", 1, None), NOON) for n, text in enumerate(texts)]
    spark.createDataFrame(posts + posts[:3], "post_id long, created_at string, text string, author struct<lang string, id long, text string>, "
                          "ingested_at timestamp").write.parquet(f"{tmp_path}/posts.parquet")
    spark.createDataFrame([("stop", 1, "the")], "list_name string, line_no int, line string").write.parquet(f"{tmp_path}/word_lists.parquet")
    for words_per_task in (4, 100_000):
        monkeypatch.setattr(archive, "WORDS_PER_TASK", words_per_task)
        found = archive.trend_context_words(spark, str(tmp_path)).drop("window_start").collect()
        assert sorted(map(tuple, found)) == [("kite", 1, "wind", 10), ("kite", 2, "sea", 1)]


def test_words_are_shuffled_once_to_be_paired(spark):
    words = spark.createDataFrame([(NOON, n, word) for n in range(20) for word in ("kite", "wind")], "window_start timestamp, id long, word string")
    together = archive.words_together(words)
    together.collect()
    plan = together._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # One shuffle deals the words by window, the other adds up the pairs.
    assert plan.count("- Exchange") == 2
