"""Token and count operators: fixed edge cases, laws and DuckDB oracles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wordmill.operators import counts
from wordmill.operators.tokens import token_pairs, tokenize
from wordmill.plans import queries

from oracle import assert_same_rows

# Made-up lines for the tests, including a byte-order mark and replacement
# characters standing in for damaged text.
TOKEN_CASES = [
    (["b a b", "a c a"], [("a", 3), ("b", 2), ("c", 1)]),
    (["  a\tb\fc\rd\na  "], [("a", 2), ("b", 1), ("c", 1), ("d", 1)]),
    (["a\x0bb a\xa0b a　b"], [("a\x0bb", 1), ("a\xa0b", 1), ("a　b", 1)]),
    (["", " \t ", None], []),
    (["The the the, the"], [("The", 1), ("the", 2), ("the,", 1)]),
    (["\xe9 é"], [("é", 1), ("\xe9", 1)]),
    (["a B 9 10 \U0001f600 ～"], [("10", 1), ("9", 1), ("B", 1), ("a", 1), ("～", 1), ("\U0001f600", 1)]),
    (["    x = 1;//注释", "\tx = 2;"], [("1;//注释", 1), ("2;", 1), ("=", 2), ("x", 2)]),
    (["\ufeffhead \ufffd tail\ufffd"], [("tail\ufffd", 1), ("\ufeffhead", 1), ("\ufffd", 1)]),
]


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


@pytest.mark.parametrize("values,expected", TOKEN_CASES)
def test_word_count_cases_in_byte_order(spark, values, expected):
    got = counts.sorted_by_key(counts.word_count(lines_df(spark, values))).collect()
    assert [(r.word, r.cnt) for r in got] == expected


def test_tokenize_positions_and_law(spark):
    rows = [(1, 0, "  a\tbb \x0bc  "), (1, 9, None), (2, 0, ""), (2, 1, "x x")]
    df = spark.createDataFrame(rows, "file_id bigint, byte_offset bigint, line string")
    got = sorted(tuple(r) for r in tokenize(df, keep=("file_id", "byte_offset")).collect())
    assert got == [(1, 0, 0, "a"), (1, 0, 1, "bb"), (1, 0, 2, "\x0bc"), (2, 1, 0, "x"), (2, 1, 1, "x")]
    schema = tokenize(df, keep=("file_id", "byte_offset")).schema.simpleString()
    assert schema == "struct<file_id:bigint,byte_offset:bigint,pos:int,word:string>"


def test_token_pairs_unit_weight(spark):
    df = token_pairs(lines_df(spark, ["a b", "a", None]))
    assert df.schema.simpleString() == "struct<word:string,one:int>"
    assert sorted(tuple(r) for r in df.collect()) == [("a", 1), ("a", 1), ("b", 1)]


def test_sum_by_key_widens_and_keeps_blanks(spark):
    rows = [("k", 2147483647), ("k", 1), (" k", 5), (None, 3), ("n", None), ("k", None)]
    df = spark.createDataFrame(rows, "key string, value int")
    got = sorted(tuple(r) for r in counts.sum_by_key(df).collect())
    assert got == [(" k", 5), ("k", 2147483648), ("n", 0)]


def test_merge_counts_laws(spark):
    a = spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt bigint")
    b = spark.createDataFrame([("a", 3)], "word string, cnt bigint")
    empty = spark.createDataFrame([], "word string, cnt bigint")
    ab = sorted(tuple(r) for r in counts.merge_counts(a, b).collect())
    ba = sorted(tuple(r) for r in counts.merge_counts(b, a).collect())
    assert ab == ba == [("a", 5), ("b", 1)]
    assert sorted(tuple(r) for r in counts.merge_counts(a, empty).collect()) == [("a", 2), ("b", 1)]


def test_repeats(spark):
    df = lines_df(spark, ["a b", "a b", "b a", None, "", ""])
    assert sorted(r.word for r in counts.distinct_tokens(df).collect()) == ["a", "b"]
    assert sorted(tuple(r) for r in counts.dedup_lines(df).collect()) == [("", 2), ("a b", 2), ("b a", 1)]
    assert sorted(tuple(r) for r in counts.dedup_then_word_count(df).collect()) == [("a", 2), ("b", 2)]


def test_word_count_plan_is_partial_aggregate_without_python(spark, sf001):
    plan = queries.word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "text_lines.parquet")).select("line")
    one = counts.word_count(lines.coalesce(1))
    many = counts.word_count(lines.repartition(13))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    total = lines.select(F.size(F.regexp_extract_all("line", F.lit(r"[^ \t\n\r\f]+"), 0)).alias("n"))
    n_tokens = total.where("n > 0").agg(F.sum("n")).first()[0]
    assert one.agg(F.sum("cnt")).first()[0] == n_tokens


REPORTS = [
    ("word_count", queries.word_count, queries.WORD_COUNT_SQL),
    ("tokenize", queries.tokenize_lines, queries.TOKENIZE_SQL),
    ("token_pairs", queries.token_pairs_of_lines, queries.TOKEN_PAIRS_SQL),
    ("distinct_tokens", queries.distinct_tokens, queries.DISTINCT_TOKENS_SQL),
    ("dedup_lines", queries.dedup_lines, queries.DEDUP_LINES_SQL),
    ("dedup_then_word_count", queries.dedup_then_word_count, queries.DEDUP_THEN_WORD_COUNT_SQL),
    ("sum_by_key", queries.sum_by_key, queries.SUM_BY_KEY_SQL),
    ("tally_sum_exactly_once", queries.tally_sum_exactly_once, queries.TALLY_SUM_EXACTLY_ONCE_SQL),
]


@pytest.mark.parametrize("name,report,sql", REPORTS, ids=[r[0] for r in REPORTS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, scale, name, report, sql):
    tables = os.path.join(data_root, scale)
    assert_same_rows(report(spark, tables), sql, tables)


def test_sorted_counts_order_matches_sql(spark, sf001):
    assert_same_rows(queries.sorted_counts(spark, sf001), queries.SORTED_COUNTS_SQL, sf001, ordered=True)


def test_sum_by_key_once_drops_redelivered_records(spark):
    rows = [(1, "a", 5), (1, "a", 5), (2, "a", None), (3, "b", 2147483647), (4, "b", 1), (4, "b", 1), (5, None, 9)]
    df = spark.createDataFrame(rows, "emit_id bigint, key string, value int")
    got = sorted(tuple(r) for r in counts.sum_by_key_once(df, "emit_id").collect())
    assert got == [("a", 5), ("b", 2147483648)]
