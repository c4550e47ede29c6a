"""Quality and language classifiers on documents that they have not seen."""

import random

from pyspark.sql import functions as F

from wordsurge.llm.languages import fit_languages, predict_languages
from wordsurge.llm.quality import fit_quality, score_quality
from wordsurge.sources.tables import read_table

HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 1"


def test_quality_of_unseen_documents(spark, sf01):
    docs, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    model = fit_quality(docs, labels.where(f"not {HELD_OUT}"))
    seen = score_quality(docs, model).join(labels.where(f"{HELD_OUT} and quality is not null"), "doc_id").select(
        "quality", (F.col("quality_score") >= 0.5).cast("int").alias("predicted")).collect()
    assert len(seen) > 50 and sum(r.quality == r.predicted for r in seen) >= 0.95 * len(seen)


def test_quality_of_odd_rows(spark):
    rows = [(1, "good words here", 15), (2, None, None), (3, "", 0), (4, " \n\t", -5), (None, "x" * 3_000_000, 7), (1, "good words here", 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int").withColumn("quality_score", F.lit("old"))
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (99, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = fit_quality(docs, known)
        found = score_quality(docs, model).collect()
        assert len(found) == len(rows) and all(0 <= r.quality_score <= 1 for r in found)
        assert score_quality(docs.limit(0), model).count() == 0
    assert {r.quality_score for r in found} == {0.5}


def test_language_of_unseen_texts(spark):
    rng = random.Random(8)
    # Invented languages: words made of each one's own syllables.
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "lo"], "cc": ["ψα", "ρο", "μι"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))

    rows = [(lang, text(lang, rng.randint(5, 60))) for lang in syllables for _ in range(60)]
    copies = [("aa", rows[0][1])] * 400
    docs = spark.createDataFrame(rows + copies + [("aa", None), ("bb", "12 !"), (None, "ka lo")], "lang string, text string")
    model = fit_languages(docs, per_language=40, landmarks=10)
    assert model.languages == sorted(syllables)
    new = [(lang, text(lang, 30)) for lang in syllables for _ in range(30)] + [("und", None), ("und", ""), ("und", "42 ..."), ("aa", text("aa", 200_000))]
    asked = spark.createDataFrame(new, "lang string, text string").withColumn("lang_pred", F.lit(1))
    found = predict_languages(asked, model).collect()
    assert len(found) == len(new) and all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in found)
    assert predict_languages(asked.limit(0), model).count() == 0
    nothing = fit_languages(docs.limit(0))
    assert {(r.lang_pred, r.lang_score) for r in predict_languages(asked, nothing).collect()} == {("und", 0.0)}


def test_copies_do_not_crowd_out_a_language(spark):
    # Invented languages; nearly all rows of the first are copies of one text or hold no letter.
    words = {"aa": "ka lo mi tu", "bb": "sch ein ung wer"}
    rows = [(lang, f"{text} {text[:2] * (i % 7 + 1)} {i}") for lang, text in words.items() for i in range(30)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    many = spark.range(60_000).selectExpr("'aa' lang", "if(id % 2 = 0, 'ka lo', cast(id as string)) text")
    few, all_ = fit_languages(docs.union(many.limit(1)), per_language=20, landmarks=10), fit_languages(docs.union(many), per_language=20, landmarks=10)
    assert all_.languages == few.languages == ["aa", "bb"]
    assert abs(all_.weights - few.weights).max() < 1e-5
