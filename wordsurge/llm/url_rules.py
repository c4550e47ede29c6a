"""Allow and block rules for URLs, looked up by hash.

A rule names a host, which includes its subdomains, and the start of a path.
Each URL is expanded into the host endings and path beginnings that a rule
could have; these meet the rules by a short prefix of their digest, and the
full digest confirms.  The longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.llm.tables import store
from wordsurge.operators.joins import broadcast_if_small

PREFIX_DIGITS = 8


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return lower_ascii(host), path


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict for its ``url``.

    ``rules`` has host, path and verdict (allow or block).  A rule fits URLs of
    its host and all subdomains whose path starts with the rule's.  The
    longest fitting rule wins, and block wins between equal ones; ``rule`` is
    its host and path.  Without a fitting rule, ``rule`` is null and
    ``default`` holds.  Columns of ``pages`` with the added names are replaced.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    # A rule of n labels can only fit the last n labels of a host, and one whose
    # path has m characters the first m of a path: other pieces need no lookup.
    shapes = [r.asDict() for r in rules.select(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()]
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_parts(F.col("url"))
    parts = pages.select(*kept, F.explode(F.array(F.struct(host.alias("host"), path.alias("path")))).alias("_at")).select(
        *kept, "_at.host", "_at.path")
    longest = max([s["length"] for s in shapes], default=0)
    # URLs that agree as far as any rule looks are judged once.
    start = F.substring("path", 1, longest)
    places = parts.select("host", start.alias("start")).distinct()
    names = F.split("host", r"\.")
    tried = [F.when((F.size(names) >= s["labels"]) & (F.length("start") >= s["length"]), F.concat(
        F.substring_index("host", ".", -s["labels"]), F.lit("\n"), F.substring("start", 1, s["length"]))) for s in shapes]
    tried = F.array_compact(F.array(*tried)) if tried else F.array().cast("array<string>")
    looked_up = places.select("host", "start", F.explode(F.array_distinct(tried)).alias("piece")).select(
        "host", "start", F.sha2("piece", 256).alias("digest"))
    digest = F.sha2(F.concat("host", F.lit("\n"), "path"), 256)
    known = rules.select(digest.alias("rule_digest"), F.concat("host", "path").alias("rule"), "verdict")
    known = broadcast_if_small(known.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS)))
    fits = looked_up.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).join(known, "prefix").where("digest = rule_digest")
    best = fits.groupBy("host", "start").agg(F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule")).alias("best"))
    best = best.select(F.col("host").alias("_host"), F.col("start").alias("_start"), "best.rule", "best.verdict")
    # One host may hold most pages; while few places match a rule, pages need not be dealt by host.
    best = broadcast_if_small(store(best, "judged-urls"))
    return parts.join(best, (F.col("host") == F.col("_host")) & (start == F.col("_start")), "left").select(
        *kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
