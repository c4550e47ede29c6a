"""The pipeline's stages on a small table, each on what the one before kept."""

import corpus_pipeline
from wordsurge.sources.tables import read_table


def test_stages_keep_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = corpus_pipeline.store(stage(spark, docs, sf001), "stage")
        assert result.schema == docs.schema
        assert result.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
        docs = result
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > left[0] // 2
    mix = corpus_pipeline.training_mix(spark, docs, sf001)
    assert mix.columns == [*docs.columns, "copy"] and mix.count() > 0


def test_stages_take_odd_rows_and_empty_tables(spark, odd):
    docs = read_table(spark, odd, "documents")
    missing = docs.limit(1).selectExpr("cast(null as bigint) doc_id", "cast(null as string) text", "cast(null as string) lang", "cast(null as string) source", "cast(null as bigint) n_chars")
    odd_rows = docs.limit(60).union(docs.limit(5)).union(missing)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_rows, odd).count() > 0
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    ten = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "Yes"), (2, "42"), (3, ten)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "yes, 42 of them"), (2, f"so {ten} it is"), (3, ten[:-4])], "doc_id long, text string")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
