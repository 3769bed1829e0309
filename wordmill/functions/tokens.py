"""Column expressions that split text into whitespace-separated tokens.

A token is a maximal run of characters other than the five delimiters below.
Case, punctuation and Unicode form are kept, and characters such as vertical
tab, no-break space, ideographic space, the byte-order mark and U+FFFD are
ordinary token characters.  Everything here is a built-in Spark expression, so
it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token delimiters: space, tab, line feed, carriage return and form feed.
DELIMITERS = " \t\n\r\f"

# Java regular expression for one token: a maximal run of non-delimiters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tokens(text: Column | str) -> Column:
    """The tokens of ``text`` in order, as ``array<string>``.

    Null text gives null, which ``explode`` turns into no rows; text that is
    empty or only delimiters gives an empty array.
    """
    return F.regexp_extract_all(_as_column(text), F.lit(TOKEN_PATTERN), 0)


def strip_delimiters(text: Column | str) -> Column:
    """``text`` with every delimiter removed (the concatenation of its tokens)."""
    return F.regexp_replace(_as_column(text), r"[ \t\n\r\f]+", "")
