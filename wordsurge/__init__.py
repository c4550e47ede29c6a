"""wordsurge: trending-term analytics over short JSON messages, built on Spark.

The package turns message archives (Parquet) and raw message feeds (JSON
lines, batch or Structured Streaming) into word occurrences, windowed counts,
trending words, rising-word alerts and the tables and records that feed
dashboards.  Everything is a DataFrame transformation; jobs compose them.
"""

__version__ = "0.1.0"
