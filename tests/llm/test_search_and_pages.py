"""Vector search against all pairs, and page texts of small invented sites."""

import random

from pyspark.sql import functions as F

from wordsurge.llm import vector_search
from wordsurge.llm.page_text import extract_text
from wordsurge.llm.vector_search import quantized, top_inner_products


def test_search_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = random.Random(6)
    rows = [(i, [rng.choice([-3, 0, 1, 2]) * (1 + i % 5) for _ in range(10)]) for i in range(300)]
    rows += [(i, [1, 2, 3]) for i in range(400, 410)] + [(500, None), (None, [1] * 10), (600, []), (3, rows[3][1]), (700, [2**40] * 2), (701, [-(2**20) + 1, 3])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in top_inner_products(vectors, vectors.where("vec_id % 20 = 0 or vec_id = 701"), k=6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query, vector in rows:
        if query is None or vector is None or (query % 20 and query != 701):
            continue
        near = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in rows
                      if i is not None and i != query and other is not None and len(other) == len(vector))[:6]
        assert got.get(query, []) == [(i, -s) for s, i in near]
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_quantized(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(quantized(F.col("v"), 64).alias("q")).collect()
    assert [r.q for r in got] == [[32, -1], None, None, None, None, []]


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/x>y">menu</a></li></ul></nav><!-- <p>no</p> --><div class="top-ad">buy</div>
<%s><h1>Head &amp; %d</h1><p>One <b>bold</b>,
 two<br>three<p>4 &lt; 5 &copy &am<form>mail</form>
<div id="comments"><p>first!</p></div></%s><aside>side</aside><footer>foot</footer></body></html>"""


def test_page_texts(spark):
    expected = "Head & %d\nOne bold, two three\n4 < 5 © &am"
    rows = [(i, f"http://a.org/{i}", PAGE % (tag, i, tag.split()[0])) for i, tag in enumerate(["article"] * 4 + ['div class="story"'] * 3)]
    rows = [(i, url if i < 4 else url.replace("a.org", "b.org"), page) for i, url, page in rows]
    cut = '<html><nav>m</nav><article><p>left open <i>x</i> <a href="'
    rows += [(10, None, None), (11, "x", ""), (12, "http://c.org", "plain\n text"), (13, "http://a.org", cut), (14, "http://a.org", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert {i: got[i] for i in range(7)} == {i: expected % i for i in range(7)}
    assert [got[i] for i in (10, 11, 12, 13, 14)] == ["", "", "plain text", "left open x", ""]
    assert extract_text(pages.limit(0)).count() == 0


def test_wrappers_named_after_menus_keep_their_text(spark):
    page = """<body class="menu-open"><main id="main-with-search"><div class="page has-sidebar no-comments"><p>kept</p>
<div class="right-sidebar">gone</div><div class="comments has-replies">gone</div></div></main></body>"""
    pages = spark.createDataFrame([(1, "http://a.org", page)], "page_id long, url string, html string")
    assert extract_text(pages).first().text == "kept"


def texts(spark, pages):
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def story(i, n=3):
    return [f"Part {k} of story {i} tells what {'abcdefgh'[i]} did on day {k}." for k in range(n)]


def test_articles_in_elements_that_differ_between_pages(spark):
    numbered = [f'<body><div class="top"><h1>Title {i}</h1></div><div id="post-{i}" class="entry">{"".join(f"<p>{p}" for p in story(i))}</div>' for i in range(5)]
    assert texts(spark, numbered) == ["\n".join([f"Title {i}", *story(i)]) for i in range(5)]
    several = [f'<body><h1>Title {i}</h1>{"".join(f"<div class=text>{p}</div>" for p in story(i, i + 1))}' for i in range(5)]
    assert texts(spark, several) == ["\n".join([f"Title {i}", *story(i, i + 1)]) for i in range(5)]


def test_names_alone_make_no_clutter(spark):
    pages = [f'<article class="post category-social tag-ads"><h1>Title {i}</h1><h2 id="search-results">Found {i}</h2><p>{story(i)[0]}</p>'
             + f'<section id="related-work">Others {i}</section>' * (i == 2) + f'<div class="ad">Buy {i}</div></article>' for i in range(5)]
    assert texts(spark, pages) == ["\n".join([f"Title {i}", f"Found {i}", story(i)[0], *["Others 2"] * (i == 2)]) for i in range(5)]


def test_repeated_text_goes_and_teasers_do_not_replace_the_story(spark):
    pages = [f'<div class="story"><h1>Title {i}</h1><p class="ad">Buy now<ul><li>Sale</ul>{"".join(f"<p>{p}" for p in story(i, 6))}</div>'
             f'<div class="box">We moved</div><article>More {i}</article><article>Else {i}</article>' for i in range(5)]
    assert texts(spark, pages) == ["\n".join([f"Title {i}", *story(i, 6)]) for i in range(5)]


def test_comments_on_one_page_go(spark):
    pages = [f'<article><h1>Title {i}</h1><p>{"</p><p>".join(story(i % 8))}</p></article>' + '<div class="comments">First!</div>' * (i == 3) for i in range(12)]
    assert texts(spark, pages) == ["\n".join([f"Title {i}", *story(i % 8)]) for i in range(12)]


def test_repeated_subheadings_stay(spark):
    pages = [f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><p>{story(i)[0]}</p><h2>Method</h2><p>{story(i)[1]}</p></article>" for i in range(6)]
    assert texts(spark, pages) == ["\n".join([f"Dish {i}", "Ingredients", story(i)[0], "Method", story(i)[1]]) for i in range(6)]


def test_long_notice_beside_short_article_goes(spark):
    notice = "<p>".join(f"Rule {k} of this site is the same for everybody who reads it." for k in range(9))
    pages = [f'<div class="terms">{notice}</div><article><h1>Title {i}</h1><p>{story(i)[0]}</p></article>' for i in range(6)]
    assert texts(spark, pages) == [f"Title {i}\n{story(i)[0]}" for i in range(6)]
    copies = [f"<body><h1>Same</h1><p>{story(1)[0]}</p><p>{story(1)[1]}</p>"] * 5
    assert texts(spark, copies) == ["\n".join(["Same", *story(1)[:2]])] * 5


def test_title_in_the_header_of_an_article(spark):
    pages = [f'<header>Site</header><article><header class="entry-header"><h1>Title {i}</h1></header><p>{story(i)[0]}</p></article>' for i in range(5)]
    assert texts(spark, pages) == [f"Title {i}\n{story(i)[0]}" for i in range(5)]
