"""Row-level token operators: one output row per token occurrence.

All of them are a ``Generate`` (explode) over the built-in tokenizer, so they
stay in the JVM, pipeline with the scan and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.tokens import tokens


def tokenize(
    lines: DataFrame,
    text_col: str = "line",
    keep: Sequence[str] = (),
    word_col: str = "word",
    pos_col: str | None = "pos",
) -> DataFrame:
    """One row per token occurrence of ``text_col``, repeats kept.

    ``keep`` names input columns carried onto every token row (for example the
    file and offset of the line).  With ``pos_col`` set, each row also gets the
    token's 0-based position among the tokens of its line.  Null, empty and
    delimiter-only text give no rows (``explode``, not ``explode_outer``).
    """
    carried = [F.col(c) for c in keep]
    if pos_col is None:
        return lines.select(*carried, F.explode(tokens(text_col)).alias(word_col))
    return lines.select(*carried, F.posexplode(tokens(text_col)).alias(pos_col, word_col))


def token_pairs(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(word, one)`` for every token occurrence, ``one`` being the 32-bit 1."""
    return tokenize(lines, text_col, pos_col=None).select("word", F.lit(1).cast("int").alias("one"))
