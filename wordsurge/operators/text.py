"""Text preparation: tokens, masking, word occurrences and stop words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.functions import text as T
from wordsurge.operators.joins import broadcast_if_small


def explode_tokens(df: DataFrame, column: str = "text", keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per whitespace-separated token: ``keep`` columns, ``pos``, ``token``.

    Tokens split only on space, tab, LF, CR and FF; repeats are kept and a
    null or all-blank text gives no rows.
    """
    return df.select(
        *keep,
        F.posexplode(T.whitespace_tokens(F.col(column))).alias("pos", "token"),
    )


def mask_non_letters(df: DataFrame, column: str = "text", out: str = "masked") -> DataFrame:
    """Adds ``out``: ``column`` with each non-letter UTF-16 unit turned into a space."""
    return df.withColumn(out, T.mask_non_letters(F.col(column)))


def explode_words(df: DataFrame, source: Column, keep: list[str | Column], mode: str = "exact") -> DataFrame:
    """One row per word of ``source``: ``keep`` columns, ``pos`` and ``word``.

    Words are normalized inside the generator, so each token passes the
    regular expressions once; normalizing after the explode would let the
    optimizer copy the expressions into every pushed-down filter.
    """
    return df.select(*keep, F.posexplode(T.words(source, mode)).alias("pos", "word"))


def extract_words(messages: DataFrame, mode: str = "exact") -> DataFrame:
    """Word occurrences of archive messages: ``id, ts, pos, word``.

    ``messages`` carries ``post_id``, ``ts``, ``text`` and ``author_text``.
    The source is ``text``, or the author's profile text when ``text`` is
    null; with neither there are no words.
    """
    source = F.coalesce(F.col("text"), F.col("author_text"))
    return explode_words(
        messages, source, [F.col("post_id").alias("id"), "ts"], mode
    ).select("id", "ts", "pos", "word")


def remove_stop_words(words: DataFrame, stop: DataFrame) -> DataFrame:
    """Drops words equal, byte for byte, to an entry of ``stop`` (column ``word``).

    An anti join against the list, broadcast after a size check; it works the
    same for a streaming ``words`` and a static list.
    """
    stop = broadcast_if_small(stop.select("word").distinct())
    return words.join(stop, on="word", how="left_anti").select(*words.columns)
