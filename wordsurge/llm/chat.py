"""Conversations as training text.

A conversation's turns become one string in which every turn is marked:

    <turn:user>question</turn><turn:assistant>answer</turn>

Neighbouring turns of one role share a block, with ``<turn/>`` between them.
Texts stay as they are unless they hold something that looks like such a mark;
it then gets a backslash after the ``<``, which reading back takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A mark, possibly escaped already: every level of escaping adds one backslash.
_MARK = r"<(\\*)(/?turn[:/>])"
_ESCAPED = r"<\\(\\*)(/?turn[:/>])"

ROLE_CODES = (("%", "%25"), ("<", "%3C"), (">", "%3E"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _MARK, r"<\\$1$2")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1$2")


def _role_name(role: Column) -> Column:
    """Role names in a mark: ``%``, ``<`` and ``>`` are written as %25, %3C and %3E."""
    for plain, coded in ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def format_conversations(turns: DataFrame, *, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted and segments.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number,
    null first, and by role and text where numbers repeat.  A null text or
    role is an empty one.  ``segments`` cuts ``formatted`` into pieces with a
    flag: a model learns from the pieces where ``learns`` is true, which are
    exactly the texts of role ``learn``.  A null conv_id is a conversation too.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), _escaped(F.coalesce("text", F.lit(""))).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("turns", i - 1)["role"])
        after = F.get("turns", i + 1)["role"]
        lead = F.when(before.eqNullSafe(turn["role"]), F.lit("<turn/>")).otherwise(
            F.concat(F.lit("<turn:"), _role_name(turn["role"]), F.lit(">")))
        close = F.when(after.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.lit("</turn>"))
        return F.array(*[F.struct(text.alias("text"), learns.alias("learns")) for text, learns in (
            (lead, F.lit(False)), (turn["text"], turn["role"] == learn), (close, F.lit(False)))])

    segments = F.filter(F.flatten(F.transform("turns", pieces)), lambda s: s["learns"] | (s["text"] != ""))
    return talks.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns (role, text) and the learned texts, read back from formatted conversations."""
    blocks = F.filter(F.split("formatted", "</turn>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        end = F.locate(">", block)
        role = F.substring(block, F.lit(7), end - 7)
        for plain, coded in reversed(ROLE_CODES):
            role = F.replace(role, F.lit(coded), F.lit(plain))
        return F.transform(F.split(F.substring(block, end + 1, F.length(block)), "<turn/>"),
                           lambda text: F.struct(role.alias("role"), _plain(text).alias("text")))

    learned = F.transform(F.filter("segments", lambda s: s["learns"]), lambda s: _plain(s["text"]))
    return formatted.select("conv_id", "formatted", F.flatten(F.transform(blocks, turns)).alias("turns"), learned.alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (all learned text) and
    formatted_chars.
    """
    read = read_conversations(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.array_join("learned", "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
