"""From raw documents to a training mix, one stage after another.

Each stage takes (spark, docs, sf_dir) and returns what it keeps of ``docs``;
its result is written and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsurge.llm.contamination import find_contamination
from wordsurge.llm.mixing import mix_sources
from wordsurge.llm.near_duplicates import near_duplicates
from wordsurge.llm.quality import fit_quality, score_quality
from wordsurge.llm.repeated_passages import remove_repeated_passages
from wordsurge.llm.tables import store, text_key
from wordsurge.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "component_id", "n_shingles")
    # Texts that repeat a doc_id are documents of their own; one stays for each group.
    chosen = kept.groupBy("component_id", F.when(F.col("n_shingles") == 0, F.col("_key")).alias("blank")).agg(
        F.min(F.struct("_id", "_key")).alias("one")).select("one.*")
    rows = docs.withColumn("_text", text_key("text"))
    found = rows.join(chosen, rows["doc_id"].eqNullSafe(chosen["_id"]) & (rows["_text"] == chosen["_key"]))
    return found.dropDuplicates(["_id", "_key"]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that stand earlier; documents left empty go."""
    found = remove_repeated_passages(docs, window=50).where("n_removed = 0 or n_removed < n_words")
    return found.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item.

    Shorter items, such as "Yes", also stand in clean documents and drop none.
    """
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark"), window=10, shortest=10).where("not contaminated").select(*docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made of the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
