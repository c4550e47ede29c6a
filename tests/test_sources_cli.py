"""Word-list loading and the command-line job runner."""

import os
import tempfile

from wordsurge.__main__ import jobs, main
from wordsurge.plans import streams
from wordsurge.sources.word_lists import read_text_word_list, source_word_list
from wordsurge.streaming import program
from wordsurge.streaming.jobs import JobPaths


def test_text_word_list(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="words-"), "stop.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a\nword\n\nThe\nthe\nof \nword")
    got = sorted(r.word for r in read_text_word_list(spark, path).collect())
    assert got == ["The", "a", "of ", "the", "word"]


def test_word_list_table(spark):
    lines = spark.createDataFrame(
        [("stop", 1, "the"), ("stop", 2, ""), ("stop", 3, "the"), ("stop", 4, "of "), ("track", 1, "Kite")],
        "list_name string, line_no int, line string")
    got = sorted((r.list_name, r.word) for r in source_word_list(lines).collect())
    assert got == [("stop", "of "), ("stop", "the"), ("track", "Kite")]


def test_cli_runs_a_job(spark, sf001):
    assert "trending_words" in jobs() and "trend_stream_job" in jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "trending")
    assert main(["trending_words", sf001, out]) == 0
    assert spark.read.parquet(out).columns == ["window_start", "window_end", "word", "count"]


def test_live_program_stops_and_resumes(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    data, root = str(tmp_path / "data"), str(tmp_path / "live")
    spark.read.parquet(f"{sf001}/word_lists.parquet").write.parquet(f"{data}/word_lists.parquet")
    for part in ("line_id % 2 = 0", "line_id % 2 = 1"):
        lines.where(part).write.mode("append").parquet(f"{data}/feed_lines.parquet")
        assert main(["live", data, root, "--once"]) == 0
    got = program.outputs(spark, JobPaths(root))
    want = streams.location_totals_job(spark, sf001).selectExpr("to_json(struct(word, count)) value")
    assert sorted(got.where("output = 'location'").select("value").collect()) == sorted(want.collect())
    assert got.where("output = 'seen'").count() == streams.word_seen_job(spark, sf001).count()
