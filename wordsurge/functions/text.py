"""Text expressions: tokenizing, masking and word extraction as Spark columns.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.

Exact mode reproduces the classic streaming word splitter byte for byte:

1. split on space, tab, LF, CR and FF only (a no-break space does not split);
2. delete the remaining white space (``\\s`` in Java regex, so vertical tab);
3. lower-case with the JVM's locale-free full Unicode mapping;
4. replace every non-letter UTF-16 code unit by one space, so a character
   outside the Basic Multilingual Plane becomes two spaces;
5. drop only tokens that end up empty.  Nothing is trimmed.

Clean mode takes maximal runs of letters from the lower-cased text and drops
the literal word ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of java.util.StringTokenizer: space, tab, LF, CR, FF.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]"
TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
# Characters outside the Basic Multilingual Plane: two UTF-16 units each.
SUPPLEMENTARY = "[\\x{10000}-\\x{10FFFF}]"
# Stand-in for a masked character while the text is still being split.  It
# is a private-use character: if it occurs in the input it is a non-letter
# and would be masked anyway, so the substitution is exact.
_MASK = "\ue000"


def whitespace_tokens(text: Column) -> Column:
    """Array of the maximal runs of non-separator characters, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def mask_non_letters(text: Column) -> Column:
    """Each non-letter UTF-16 code unit becomes one space; case unchanged."""
    no_astral = F.regexp_replace(text, SUPPLEMENTARY, "  ")
    return F.regexp_replace(no_astral, "\\P{L}", " ")


def exact_words(text: Column) -> Column:
    """Array of exact-mode words of ``text`` (see the module docstring).

    The per-message regular expressions run once on the whole text; masked
    characters are held as a private-use stand-in so that they do not split,
    and are turned into spaces per token afterwards.  Deleting the vertical
    tab and lower-casing before the split gives the same words as doing it
    per token, because neither step creates or removes a separator.
    """
    prepared = F.lower(F.regexp_replace(text, "\\x0B", ""))
    prepared = F.regexp_replace(prepared, SUPPLEMENTARY, _MASK + _MASK)
    prepared = F.regexp_replace(prepared, "[^\\p{L} \\t\\n\\r\\f]", _MASK)
    tokens = F.filter(F.split(prepared, TOKEN_SEPARATORS + "+"), lambda t: t != "")
    return F.transform(tokens, lambda t: F.translate(t, _MASK, " "))


def clean_words(text: Column) -> Column:
    """Array of clean-mode words: letter runs of the lower-cased text, no 'null'."""
    runs = F.regexp_extract_all(F.lower(text), F.lit("\\p{L}+"), 0)
    return F.filter(runs, lambda w: w != "null")


def words(text: Column, mode: str = "exact") -> Column:
    """Words of ``text`` in ``mode`` ('exact' or 'clean')."""
    if mode == "exact":
        return exact_words(text)
    if mode == "clean":
        return clean_words(text)
    raise ValueError(f"unknown word mode {mode!r}; use 'exact' or 'clean'")


def term_runs(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and underscore.

    Used for subscription term matching: '#Kite!' has the run 'kite'.
    """
    return F.regexp_extract_all(F.lower(text), F.lit("[\\p{L}\\p{N}_]+"), 0)
