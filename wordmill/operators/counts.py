"""Aggregations by key: word counts, sums, merges and de-duplication.

Each is a single ``groupBy`` that Catalyst plans as a partial (map-side)
aggregate, one hash exchange on the key and a final aggregate.  The partial
step is what keeps a hot key cheap: however many rows hold ``the``, each
task sends one partial row for it across the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.tokens import tokenize


def word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(word, cnt)``: how often each distinct token occurs in ``text_col``.

    Tokens compare by exact code points; ``cnt`` is 64-bit.  The counts sum to
    the number of token occurrences and do not depend on partitioning.
    """
    return (
        tokenize(lines, text_col, pos_col=None)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def distinct_tokens(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(word)``: every distinct token once (the keys of :func:`word_count`)."""
    return tokenize(lines, text_col, pos_col=None).distinct()


def sum_by_key(
    rows: DataFrame,
    key_col: str = "key",
    value_col: str = "value",
    total_col: str = "total",
) -> DataFrame:
    """``(key, total)``: the 64-bit sum of ``value_col`` per non-null key.

    Values are widened to 64 bits before adding, so sums never wrap at 2^31.
    Null keys are left out; null values add nothing, and a key whose values
    are all null totals 0.
    """
    return (
        rows.where(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.coalesce(F.sum(F.col(value_col).cast("bigint")), F.lit(0).cast("bigint")).alias(total_col))
    )


def sum_by_key_once(
    rows: DataFrame,
    id_col: str,
    key_col: str = "key",
    value_col: str = "value",
    total_col: str = "total",
) -> DataFrame:
    """:func:`sum_by_key` with each record counted once, however often it was delivered.

    Rows sharing ``id_col`` are deliveries of one record (a retried emit);
    one of them is kept.  The copies are collapsed by a shuffle on the record
    id, which spreads evenly even when one key holds most records; the sum
    then aggregates partially in every task before it shuffles by key.
    """
    return sum_by_key(rows.dropDuplicates([id_col]), key_col, value_col, total_col)


def merge_counts(*tables: DataFrame, key_col: str = "word", count_col: str = "cnt") -> DataFrame:
    """Merge partial count tables by adding counts per key (a missing count is 0).

    Merging is associative and commutative, and merging with an empty table
    changes nothing, so partial counts of any split of the input merge to the
    counts of the whole.
    """
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    stacked = reduce(
        DataFrame.unionByName,
        [t.select(F.col(key_col), F.col(count_col).cast("bigint").alias(count_col)) for t in tables],
    )
    return stacked.groupBy(key_col).agg(F.sum(count_col).alias(count_col))


def dedup_lines(lines: DataFrame, text_col: str = "line", count_col: str = "cnt") -> DataFrame:
    """``(line, cnt)``: each distinct non-null line once, with its multiplicity.

    Lines are equal only when their code points are equal; blanks, case and
    byte-order marks all matter and the empty line is a line like any other.
    """
    return (
        lines.where(F.col(text_col).isNotNull())
        .groupBy(text_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def distinct_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Each distinct non-null value of ``text_col`` once."""
    return lines.select(text_col).where(F.col(text_col).isNotNull()).distinct()


def dedup_then_word_count(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Word counts over the distinct lines: every distinct line counts once."""
    return word_count(distinct_lines(lines, text_col), text_col)


def sorted_by_key(counts: DataFrame, key_col: str = "word") -> DataFrame:
    """Rows globally ordered by the unsigned UTF-8 bytes of ``key_col``.

    Spark's default string ordering compares UTF-8 bytes as unsigned values,
    so ``'10' < '9' < 'B' < 'a' < 'é' <`` CJK ``<`` fullwidth ``<`` emoji.
    The sort is a range exchange plus per-partition sorts, so it scales.
    """
    return counts.orderBy(F.col(key_col).asc())
