"""Word extraction rules on hand-written texts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordsurge.functions import text as T

# Input text and its exact-mode words (escapes mark characters that look alike).
EXACT = [
    ("test23123...", ["test        "]),
    ("Spark, #Spark SPARK", ["spark ", " spark", "spark"]),
    ("don't", ["don t"]),
    ("123", ["   "]),
    ("http://t.co/Ab1", ["http   t co ab "]),
    ("a\tb\nc\fd", ["a", "b", "c", "d"]),
    ("a\x0bb \x0b", ["ab"]),
    ("a\u00a0b", ["a b"]),
    ("Café", ["café"]),
    ("cafe\u0301", ["cafe "]),
    ("hi\U0001F600", ["hi  "]),
    ("\U0001D400x", ["  x"]),
    ("", []),
    ("   ", []),
    ("\u0130x", ["i x"]),
    ("\u039f\u0394\u039f\u03a3", ["\u03bf\u03b4\u03bf\u03c2"]),
    ("the~whatwe", ["the whatwe"]),
    ("whatwe", ["whatwe"]),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EXACT)], "i int, t string")


def test_exact_words(texts):
    got = {r.i: r.w for r in texts.select("i", T.exact_words(F.col("t")).alias("w")).collect()}
    for i, (text, want) in enumerate(EXACT):
        assert got[i] == want, repr(text)


def test_null_text_gives_no_words(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(F.explode(T.exact_words(F.col("t")))).count() == 0


def test_mask_non_letters(spark):
    df = spark.createDataFrame([("ab~cd",), ("abcd",), ("x\U0001F600y",), (None,)], "t string")
    got = [r.m for r in df.select(T.mask_non_letters(F.col("t")).alias("m")).collect()]
    assert got == ["ab cd", "abcd", "x  y", None]


def test_clean_words(spark):
    df = spark.createDataFrame([("Spark, #Spark SPARK null 42 don't",)], "t string")
    (row,) = df.select(T.clean_words(F.col("t")).alias("w")).collect()
    assert row.w == ["spark", "spark", "spark", "don", "t"]


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([(" a b\tc \x0bd ",)], "t string")
    (row,) = df.select(T.whitespace_tokens(F.col("t")).alias("w")).collect()
    assert row.w == ["a b", "c", "\x0bd"]


def test_term_runs(spark):
    df = spark.createDataFrame([("#Kite! kites big_data 2x",)], "t string")
    (row,) = df.select(T.term_runs(F.col("t")).alias("w")).collect()
    assert row.w == ["kite", "kites", "big_data", "2x"]


# Characters for generated texts: every separator kind, no-break and other
# spaces, vertical tab, letters of several scripts with their case pairs,
# digits, punctuation, combining marks, and characters outside the BMP.
ALPHABET = (" \t\n\r\f\x0b\u00a0\u2003" "aZkIT\u00e9\u00c9\u00df" "\u03a3\u03c3\u0391\u0430\u0416"
            "\u0130\u0131\u05d0\u4e2d" "09.,#@!'-_" "\u0301\u0308" "\U0001F600\U0001D400")


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=50, max_size=50))
def test_exact_words_match_step_model(spark, texts):
    from tests.reference import exact_words as model

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", T.exact_words(F.col("t")).alias("w")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == model(text), repr(text)
