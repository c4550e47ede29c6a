"""The document operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and covers whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsurge.llm.contamination import find_contamination
from wordsurge.llm.languages import fit_languages, predict_languages
from wordsurge.llm.mixing import mix_sources
from wordsurge.llm.near_duplicates import near_duplicates
from wordsurge.llm.page_text import extract_text
from wordsurge.llm.quality import fit_quality, score_quality
from wordsurge.llm.repeated_passages import remove_repeated_passages
from wordsurge.llm.sharding import number_in_shards
from wordsurge.llm.url_rules import judge_urls
from wordsurge.llm.vector_search import quantized, top_inner_products
from wordsurge.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies by three-word shingles at 85% similarity, one row per document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because a passage of 20 words stands earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """A fixed split of documents into ``folds`` parts by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, data_dir, "labels").where(_fold(3) != 1)
    score = F.col("quality_score")
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document's text; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(_fold(4) != 2))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix with sources weighted 1, 2, 3 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, weights=(1, 2, 3), most=3).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"), window=10).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)[["page_id", "host", "path", "rule", "verdict"]]


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings of highest inner product for every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized(F.col("embedding"), 64).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document among 24 shards, and its shard once there are 25.

    A document's size is what it takes in a file of length-prefixed texts: its bytes and 8 more.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return number_in_shards(rows, shards=24).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
