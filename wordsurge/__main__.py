"""Command line: run one job over a data folder and write its result.

    python -m wordsurge trending_words /data/messages /out/trending
    python -m wordsurge --list

The result is written as Parquet (``--format`` csv or json for others),
replacing an earlier run at the output path.

    python -m wordsurge live /data/messages /shared/live

starts the live program on the folder's feed and runs it until it is stopped
(``--once``: until it has read what has landed).  The same command resumes it.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from wordsurge.plans import archive, discovery, feed, streams
from wordsurge.streaming import program
from wordsurge.streaming.jobs import JobPaths

MODULES = (archive, discovery, feed, streams)


HELPERS = {"stop_words", "tracked_terms", "feed_path"}


def jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and name not in HELPERS and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
                if needed == ["spark", "data_dir"]:
                    found.setdefault(name, fn)
    return found


def live(args: argparse.Namespace) -> None:
    """Starts or resumes the live program under the folder ``args.out``."""
    spark = SparkSession.builder.appName("wordsurge-live").getOrCreate()
    feed, stop = streams.feed_path(args.data_dir), streams.stop_words(spark, args.data_dir)
    options = {"follow": streams.tracked_terms(spark, args.data_dir) if args.track else None, "servers": args.servers}
    if args.once:
        program.run_to_end(spark, feed, stop, JobPaths(args.out), **options)
        return
    queries = program.start(spark, feed, stop, JobPaths(args.out), args.trigger, **options)
    try:
        # A stream that fails ends the command; its error is raised here.
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordsurge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. trending_words")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("out", nargs="?", help="output path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--trigger", default="10 seconds", help="live: how often to look for new lines")
    parser.add_argument("--once", action="store_true", help="live: stop after what has landed")
    parser.add_argument("--track", action="store_true", help="live: follow only messages that mention a tracked term")
    parser.add_argument("--servers", help="live: Kafka servers for the records, instead of a text folder")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*available, "live"])))
        return 0
    if args.job == "live" and args.data_dir and args.out:
        live(args)
        return 0
    if args.job not in available or not args.data_dir or not args.out:
        parser.error("give a known job, a data folder and an output path")
    spark = SparkSession.builder.appName(f"wordsurge-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
            .option("ignoreTrailingWhiteSpace", "false").csv(args.out)
    elif args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
