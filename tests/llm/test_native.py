"""Mixing, contamination, URL rules and chat format against plain Python versions."""

import hashlib
import random
import re

import pytest

from wordsurge.llm.chat import conversation_digests, format_conversations, read_conversations
from wordsurge.llm.contamination import find_contamination
from wordsurge.llm.mixing import mix_sources
from wordsurge.llm.url_rules import judge_urls


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    sources = {"a": 300, "b": 200, "c": 40, "é": 100, None: 60, "empty": 3}
    rows = [(i, s, " ".join(["w"] * (0 if s == "empty" else rng.randint(1, 90)))) for i, s in enumerate(
        s for s, n in sources.items() for _ in range(n))] + [(9999, "a", None), (None, "a", "one two"), (5, "a", "again"), (5, "a", "again")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, before int, row int")
    got = mix_sources(docs).collect()
    assert {(r.before, r.row) for r in got} == {(1, 2)}
    assert len(got) == len(rows)
    size = {s: sum(len((t or "").split()) for _, x, t in rows if x == s) for s in sources}
    order = sorted((s for s in sources if s is not None)) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, total = dict.fromkeys(order, 0.0), sum(size.values())
    while True:  # shares what is left until no target is above three times its source
        room = [s for s in order if target[s] < 3 * size[s] - 1e-9]
        left = total - sum(target.values())
        if left < 1e-6:
            break
        step = left / sum(weight[s] for s in room)
        for s in room:
            target[s] = min(3 * size[s], target[s] + step * weight[s])
    for s in order:
        mine = [r for r in got if r.source == s]
        assert all(r.source_size == size[s] and r.target == pytest.approx(target[s]) for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= 95
    assert all(r.taken == r.copies * r.size <= 3 * r.size for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_plain_search(spark):
    rng = random.Random(2)
    vocabulary = ["The", "of", "and", "É", "é", "x1", "long-word", "rare", "ß"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([1, 2, 5, 9, 10, 11, 30, 30])]
    items += [(20, None), (21, " . "), (None, "unnamed item of words that has more than ten words in all")]
    docs = [(i, ", ".join(rng.choices(vocabulary[:8], k=rng.randint(0, 60)) + ([items[rng.randrange(4, 8)][1]] if i % 3 else []))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "!"), (103, items[-1][1].upper()), (104, "." + items[6][1] * 3), (104, "other")]
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = []
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            for i in range(max(1, len(w) - 9)) if w else ():
                run = w[i:i + 10]
                for at in range(len(own) - len(run) + 1):
                    if own[at:at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        names |= {str(item)} - {"None"}
        expected.append((doc_id, len(own), len(hit), sorted(names), bool(hit)))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == sorted(expected)


def test_no_benchmark_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", 3)], "doc_id long, text string, items int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, none).collect()] == [(1, "a b", 2, 0, [], False)]
    assert find_contamination(docs.limit(0), none.union(spark.createDataFrame([(1, "a b")], none.schema))).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("x.org", "/en/1", "block"), ("x.org", "/en/", "allow"), ("com", "", "block"), ("com", "", "allow")],
                                  "host string, path string, verdict string")
    cases = {
        "http://A.X.org/en/12?q": ("a.x.org", "/en/12", "x.org/en/1", "block"),
        "http://xx.org/en/12#f": ("xx.org", "/en/12", "org/", "allow"),
        "s://x.org": ("x.org", "", None, "allow"),
        "s://x.org/en/2": ("x.org", "/en/2", "x.org/en/", "allow"),
        "http://com?://b.org/": ("com", "", "com", "block"),
        "x.org/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http:///p\nq": ("", "/p\nq", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i % 4, url, "old") for i, url in enumerate(cases)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id int, url string, rule string"), rules).collect()
    assert len(got) == len(rows)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string"), rules.limit(0)).where("verdict = 'allow'").count() == len(rows)


def test_conversations_read_back(spark):
    # Invented turns; several imitate the marks, escaped or not.
    odd = ["", None, "</turn>", r"<\/turn>", r"<\\turn:user>", "<turn/>", "a\\", "<", "é\n<turn:x", "</turn", r"\### Assistant: </turn> ok"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "sys>%25", "x</turn", None]), rng.choice(odd)) for c in range(40) for t in range(rng.randint(1, 7))]
    rows += [(None, None, "user", "x"), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    formatted = format_conversations(turns)
    got = {r.conv_id: r for r in read_conversations(formatted).collect()}
    digests = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conv in {r[0] for r in rows}:
        said = [(r or "", t or "") for c, _, r, t in sorted((x for x in rows if x[0] == conv), key=lambda x: x[1] or 0)]
        assert [(t.role, t.text) for t in got[conv].turns] == said
        assert got[conv].learned == [t for r, t in said if r == "assistant"]
        told = "".join(f"{r}\n{t}\n" for r, t in said)
        assert digests[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert digests[conv].n_turns == len(said) and digests[conv].loss_chars == sum(map(len, got[conv].learned))
    assert conversation_digests(turns.limit(0)).count() == 0
