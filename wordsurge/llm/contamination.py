"""Benchmark passages in documents.

A document contains a window of a benchmark item only if it contains each of
the window's shingles, so looking for the rarest one is enough to find every
candidate (the prefix filter for a containment of 100%).  The documents are read
twice: to count the shingles of all items, and to join each window's rarest one.
Its place in the document fixes where the window would start and end; what fits
is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.tables import store, text_key
from wordsurge.llm.url_rules import lower_ascii
from wordsurge.operators.joins import broadcast_if_small

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3


def _split(text: Column) -> Column:
    """Lower-cased words; an empty string may stand at either end."""
    return F.split(lower_ascii(text), BETWEEN_WORDS)


def _shingle(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(F.lit(size), *[F.get(words, at + k) for k in range(size)])


def item_windows(items: DataFrame, window: int, shortest: int = 1) -> DataFrame:
    """(item, words) for every run of ``window`` words of an item, or the whole item if it is shorter.

    Items of fewer than ``shortest`` words have none.
    """
    words = F.filter(_split(F.col("text")), lambda w: w != "")
    cut = items.select(F.col("item_id").cast("string").alias("item"), words.alias("all")).where(F.size("all") >= max(shortest, 1))
    size = F.least(F.size("all"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("all") - size + 1)
    return cut.select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, size))).alias("words")).distinct()


def find_contamination(docs: DataFrame, items: DataFrame, *, window: int = 10, shortest: int = 1) -> DataFrame:
    """``docs`` with n_words, n_hit, items and contaminated.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  A word is
    hit if it lies in an occurrence of a window: ``window`` consecutive words
    of an item, or all of a shorter item's.  Items of fewer than ``shortest``
    words are not looked for.  ``items`` lists, sorted as
    strings, the ids of items with an occurring window; contaminated means
    that any word is hit.  Null and wordless texts have no words and contain
    nothing; a null item_id counts for hits but is not listed.  Columns of
    ``docs`` with the added names are replaced.
    """
    windows = store(item_windows(items, window, shortest), "benchmark-windows")
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    sizes = [r[0] for r in windows.select(size).distinct().collect()]
    parts = []
    for k in sorted(sizes):
        inside = F.sequence(F.lit(0), F.size("words") - k)
        parts.append(windows.where(size == k).select("item", "words", F.posexplode(F.transform(
            inside, lambda i: _shingle("words", i, k))).alias("at", "shingle")))
    added = ["n_words", "n_hit", "items", "contaminated"]
    kept = [c for c in docs.columns if c not in added]
    if parts:
        shingles = parts[0]
        for part in parts[1:]:
            shingles = shingles.union(part)
        hits = store(_hits(_places(docs, sorted(sizes), window), shingles), "benchmark-hits")
    else:
        hits = docs.sparkSession.createDataFrame([], "_id long, _key long, n_hit long, items array<string>")
    plain = F.split("text", BETWEEN_WORDS)
    n_words = F.size(plain) - (F.get(plain, F.lit(0)) == "").cast("int") - (
        (F.size(plain) > 1) & (F.element_at(plain, -1) == "")).cast("int")
    rows = docs.select(*kept, F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words"), text_key("text").alias("_text"))
    hits = broadcast_if_small(hits)
    found = F.coalesce("n_hit", F.lit(0))
    return rows.join(hits, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left").select(
        *kept, "n_words", found.cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), (found > 0).alias("contaminated"))


def _places(docs: DataFrame, sizes: list[int], window: int) -> DataFrame:
    """The shingles at every place of the documents, with the words around it."""
    words = docs.where(F.length("text") > 0).select(
        F.col("doc_id").cast("long").alias("_id"), text_key("text").alias("_key"), F.explode(F.array(_split(F.col("text")))).alias("all"))
    # Hashing after the explode keeps it in generated code, which a lambda over the array would leave.
    each = words.select("_id", "_key", "all", F.posexplode("all").alias("place", "word"))
    hashes = [_shingle("all", F.col("place"), k) for k in sizes]
    first = F.greatest(F.col("place") - window + 1, F.lit(0))
    # Only the words around a place go with it into the join, never the whole text.
    return each.select(
        "_id", "_key", (hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))).alias("shingle"),
        "place", first.alias("first"), F.slice("all", first + 1, 2 * window - 1).alias("near"))


def _hits(places: DataFrame, shingles: DataFrame) -> DataFrame:
    """Hit words and items of each document that contains a window."""
    wanted = broadcast_if_small(shingles.select("shingle").distinct())
    counts = places.select("shingle").join(wanted, "shingle").groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = store(shingles.join(counts, "shingle", "left").groupBy("item", "words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("rare")).where("rare.n > 0").select(
        "item", "words", "rare.at", "rare.shingle"), "benchmark-rarest")
    start = F.col("place") - F.col("at")
    size = F.size("words")
    fits = (start >= F.col("first")) & (start - F.col("first") + size <= F.size("near"))
    found = places.join(broadcast_if_small(rarest), "shingle").where(fits).where(
        F.slice("near", start - F.col("first") + 1, size) == F.col("words"))
    spans = found.groupBy("_id", "_key").agg(
        F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + size).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"))
    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))
    covered = F.aggregate("spans", none, lambda done, span: F.struct(
        (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("words"),
        F.greatest(done["upto"], span["end"]).alias("upto")), lambda done: done["words"])
    return spans.select("_id", "_key", covered.cast("long").alias("n_hit"), "items")
