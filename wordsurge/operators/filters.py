"""Message and count filters: language, subscriptions, thresholds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsurge.functions.text import term_runs
from wordsurge.operators.joins import broadcast_if_small

Box = tuple[float, float, float, float]  # west, south, east, north


def filter_language(messages: DataFrame, lang: str = "en", column: str = "author.lang") -> DataFrame:
    """Keeps messages whose author's language equals ``lang`` exactly.

    'EN' and 'en-gb' do not match 'en'; a null author or language drops the
    row.  The message's own guessed language is not consulted.
    """
    return messages.where(F.col(column) == F.lit(lang))


def point_in_box(lon: Column, lat: Column, box: Box) -> Column:
    """True when (lon, lat) lies in ``box``, edges included.

    A box with west > east wraps across longitude 180.
    """
    west, south, east, north = box
    in_lat = lat.between(F.lit(south), F.lit(north))
    if west <= east:
        in_lon = lon.between(F.lit(west), F.lit(east))
    else:
        in_lon = (lon >= F.lit(west)) | (lon <= F.lit(east))
    return in_lat & in_lon


def box_predicate(lon: Column, lat: Column, boxes: Iterable[Box]) -> Column | None:
    preds = [point_in_box(lon, lat, b) for b in boxes]
    if not preds:
        return None
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out & lon.isNotNull() & lat.isNotNull()


def user_predicate(ids: Iterable[int], author: Column, reply_to: Column) -> Column | None:
    ids = list(ids)
    if not ids:
        return None
    return author.isin(ids) | reply_to.isin(ids)


def point_columns(coordinates: Column) -> tuple[Column, Column]:
    """(lon, lat) of a [lon, lat] list, null unless it holds exactly two numbers."""
    ok = (F.size(coordinates) == 2) & coordinates[0].isNotNull() & coordinates[1].isNotNull()
    return F.when(ok, coordinates[0]), F.when(ok, coordinates[1])


def filter_bounding_boxes(messages: DataFrame, boxes: Sequence[Box], lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Keeps messages whose point lies in any of ``boxes``."""
    pred = box_predicate(F.col(lon), F.col(lat), boxes)
    if pred is None:
        raise ValueError("no boxes given")
    return messages.where(pred)


def filter_followed_users(messages: DataFrame, ids: Sequence[int], author: str = "author_id",
                          reply_to: str = "in_reply_to_user_id") -> DataFrame:
    """Keeps messages written by, or replying to, any of ``ids``; nulls never match."""
    pred = user_predicate(ids, F.col(author), F.col(reply_to))
    if pred is None:
        raise ValueError("no user ids given")
    return messages.where(pred)


def term_table(terms: DataFrame, term_col: str = "term", keys: Sequence[str] = ()) -> DataFrame:
    """Tracked terms cut into runs: ``keys``, ``term``, ``run``, ``n_runs``.

    A term matches a text when all of its runs occur among the text's runs;
    terms without runs are dropped because they can never match.
    """
    distinct_terms = terms.select(*keys, F.col(term_col).alias("term")).distinct()
    with_runs = distinct_terms.select(*keys, "term", F.array_distinct(term_runs(F.col("term"))).alias("runs"))
    with_runs = with_runs.where(F.size("runs") > 0)
    return with_runs.select(*keys, "term", F.size("runs").alias("n_runs"),
                            F.explode("runs").alias("run"))


def term_matches(messages: DataFrame, terms: DataFrame, id_col: str, text_col: str = "text",
                 keys: Sequence[str] = (), carry: Sequence[str] = (), runs_ready: bool = False) -> DataFrame:
    """(``keys``, term, ``id_col``, ``carry``) for each message that contains a term.

    ``messages`` holds one row per ``id_col``; with ``runs_ready``,
    ``text_col`` already holds each message's distinct runs.

    Each message's distinct runs are joined to the term runs on equality (the
    term side is broadcast after a size check), and a (message, term) pair
    matches when the number of joined runs equals the term's run count; runs
    are distinct on both sides, so a count suffices.  Only matching runs are
    shuffled, keyed by message.  ``carry`` columns depend on the message only
    and ride along instead of being joined back.
    """
    text_runs = F.col(text_col) if runs_ready else F.array_distinct(term_runs(F.col(text_col)))
    # explode_outer: a plain explode lets the optimizer infer a "non-empty"
    # filter below the generator, which would evaluate the run regex twice.
    # The empty rows it keeps have a null run, which the join drops.
    runs = messages.select(F.col(id_col), *carry, F.explode_outer(text_runs).alias("run"))
    joined = runs.join(broadcast_if_small(terms), on="run", how="inner")
    return (
        joined.groupBy(*keys, "term", id_col, *carry, "n_runs")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") == F.col("n_runs"))
        .select(*keys, "term", id_col, *carry)
    )


def track_term_ids(messages: DataFrame, terms: DataFrame, id_col: str = "post_id",
                   text_col: str = "text") -> DataFrame:
    """Distinct ids of messages whose text mentions any term as whole words."""
    return term_matches(messages, term_table(terms), id_col, text_col).select(id_col).distinct()


def filter_track_terms(messages: DataFrame, terms: DataFrame, id_col: str = "post_id",
                       text_col: str = "text") -> DataFrame:
    """Keeps messages whose text mentions any term as whole words, ignoring case.

    ``terms`` has a ``term`` column.  'kite' matches '#Kite!' but not 'kites';
    a term of several words needs all of them, in any order.
    """
    return messages.join(track_term_ids(messages, terms, id_col, text_col), on=id_col, how="left_semi")


# A stand-in word run that no text produces (runs hold only letters, digits
# and underscore): messages that meet the box or user test carry it, and a
# stand-in term made of it matches them, so one join answers all three parts.
_PREDICATE_RUN = "\u0000"
_PREDICATE_TERM = "\u0000predicate"


def subscription_ids(messages: DataFrame, terms: DataFrame | None = None,
                     boxes: Sequence[Box] | None = None, ids: Sequence[int] | None = None,
                     id_col: str = "post_id", text_col: str = "text", lon: str = "lon",
                     lat: str = "lat", author: str = "author_id",
                     reply_to: str = "in_reply_to_user_id") -> DataFrame:
    """Distinct ids of messages matching the terms, boxes or user ids of one subscription.

    A part that is None or empty adds nothing; giving no part at all is an
    error.  The messages are read once: the box and user tests mark a
    message with a stand-in run, the terms gain a stand-in term of that run,
    and one equi-join on runs finds every match.
    """
    if terms is None and not boxes and not ids:
        raise ValueError("a subscription needs terms, boxes or user ids")
    preds = [p for p in (box_predicate(F.col(lon), F.col(lat), boxes or []),
                         user_predicate(ids or [], F.col(author), F.col(reply_to))) if p is not None]
    spark = messages.sparkSession
    none = F.array().cast("array<string>")
    runs = F.coalesce(F.array_distinct(term_runs(F.col(text_col))), none) if terms is not None else none
    table = term_table(terms) if terms is not None else None
    if preds:
        pred = preds[0]
        for p in preds[1:]:
            pred = pred | p
        runs = F.when(F.coalesce(pred, F.lit(False)),
                      F.concat(F.array(F.lit(_PREDICATE_RUN)), runs)).otherwise(runs)
        marker = spark.range(1).select(F.lit(_PREDICATE_TERM).alias("term"), F.lit(1).alias("n_runs"),
                                       F.lit(_PREDICATE_RUN).alias("run"))
        table = marker if table is None else table.unionByName(marker)
    marked = messages.select(F.col(id_col), runs.alias("_runs"))
    return term_matches(marked, table, id_col, "_runs", runs_ready=True).select(id_col).distinct()


def filter_subscription(messages: DataFrame, terms: DataFrame | None = None,
                        boxes: Sequence[Box] | None = None, ids: Sequence[int] | None = None,
                        id_col: str = "post_id", **columns: str) -> DataFrame:
    """Messages matching one subscription's terms, boxes or user ids, once each."""
    matched = subscription_ids(messages, terms, boxes, ids, id_col, **columns)
    return messages.join(matched, on=id_col, how="left_semi")


def filter_count_above(counts: DataFrame, n: int) -> DataFrame:
    """Keeps rows with ``count > n``, strictly."""
    return counts.where(F.col("count") > F.lit(n))


def table_where(table: DataFrame, predicate: str) -> DataFrame:
    """Filters a table with a SQL predicate given as text, e.g. 'count > 25'."""
    return table.where(F.expr(predicate))
