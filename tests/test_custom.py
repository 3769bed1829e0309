"""User-function operators agree with their built-in equivalents."""

from __future__ import annotations

import operator
import os

import numpy as np
import pytest

from wordmill.operators import counts, custom
from wordmill.operators.tokens import tokenize
from wordmill.plans import queries

from oracle import assert_same_rows


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_flat_map_equals_tokenize(spark):
    rows = [(1, "a b  a"), (1, "a b  a"), (2, None), (3, ""), (4, "\tx\x0by é")]
    df = spark.createDataFrame(rows, "file_id bigint, line string")
    mapped = custom.flat_map(df, queries.tokens_of_row, "file_id bigint, word string", ["file_id", "line"])
    assert _multiset(mapped) == _multiset(tokenize(df, keep=("file_id",), pos_col=None))


def test_flat_map_passes_nulls_and_ints(spark):
    df = spark.createDataFrame([(None, "a"), (7, None), (8, "b c")], "n bigint, line string")

    def echo(n, line):
        yield (repr(n), repr(line))
        if line is not None:
            for word in line.split(" "):
                yield (repr(n), word)

    got = custom.flat_map(df, echo, "n string, word string", ["n", "line"])
    assert _multiset(got) == sorted([
        ("None", "'a'"), ("None", "a"), ("7", "None"), ("8", "'b c'"), ("8", "b"), ("8", "c")])


def test_reduce_groups_streams_a_hot_key(spark):
    rows = [("hot", 1)] * 3000 + [("k%d" % i, i) for i in range(2000)] + [("n", None), (None, 5)]
    df = spark.createDataFrame(rows, "key string, value int").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = custom.reduce_groups(df, "key", "value", queries.sum_of_values, "key string, total bigint")
        assert _multiset(got) == _multiset(counts.sum_by_key(df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("fn", [np.add, operator.add], ids=["ufunc", "python"])
@pytest.mark.parametrize("parts,max_keys", [(1, 200_000), (7, 2)])
def test_combine_by_key_independent_of_layout(spark, fn, parts, max_keys):
    rows = [("the", 2147483647)] * 50 + [("a", 1), ("a", None), ("b", -4), (None, 3), (" a", 2), ("z", None)]
    df = spark.createDataFrame(rows, "key string, value int").repartition(parts)
    got = custom.combine_by_key(df, "key", "value", fn, "bigint", max_keys_in_memory=max_keys)
    assert _multiset(got) == [(" a", 2), ("a", 1), ("b", -4), ("the", 50 * 2147483647)]


def test_combine_with_max_is_not_a_sum(spark):
    df = spark.createDataFrame([("a", 3), ("a", 9), ("b", 1)], "key string, value int").repartition(3)
    assert _multiset(custom.combine_by_key(df, "key", "value", max, "bigint")) == [("a", 9), ("b", 1)]


def test_reduce_groups_zero_or_many_rows_and_nan_keys(spark):
    rows = [(float("nan"), 1), (float("nan"), 2), (1.5, 7), (2.5, 1), (2.5, 1), (None, 4)]
    df = spark.createDataFrame(rows, "key double, value int").repartition(3)

    def spread_out(key, batches):
        values = [v for b in batches for v in b.tolist()]
        if key == 1.5:
            return
        for v in sorted(values):
            yield ("nan" if key != key else str(key)), int(v)

    got = custom.reduce_groups(df, "key", "value", spread_out, "label string, value bigint")
    assert _multiset(got) == [("2.5", 1), ("2.5", 1), ("nan", 1), ("nan", 2)]


@pytest.mark.parametrize("fn", [np.add, operator.add], ids=["ufunc", "python"])
def test_combine_keys_across_small_batches(spark, fn):
    rows = [("k%03d" % (i % 150), i) for i in range(3000)] + [("hot", 1)] * 2000
    df = spark.createDataFrame(rows, "key string, value int").repartition(9)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = custom.combine_by_key(df, "key", "value", fn, "bigint", max_keys_in_memory=16)
        assert _multiset(got) == _multiset(counts.sum_by_key(df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_signed_zero_keys_are_one_group(spark):
    rows = [(-0.0, 1), (0.0, 2)] * 20 + [(1.0, 5)]
    df = spark.createDataFrame(rows, "key double, value int").repartition(7)
    combined = sorted((r.key, r.total) for r in custom.combine_by_key(df, "key", "value", np.add, "bigint").collect())
    assert combined == [(0.0, 60), (1.0, 5)]
    reduced = custom.reduce_groups(df, "key", "value", queries.sum_of_values, "key double, total bigint")
    assert sorted((r.key, r.total) for r in reduced.collect()) == [(0.0, 60), (1.0, 5)]


def test_combine_nan_keys_fold_together(spark):
    rows = [(float("nan"), 1), (float("nan"), 2), (0.5, 4)]
    df = spark.createDataFrame(rows, "key double, value int").repartition(3)
    got = custom.combine_by_key(df, "key", "value", np.add, "bigint").collect()
    assert sorted(((str(r.key), r.total) for r in got)) == [("0.5", 4), ("nan", 3)]


CUSTOM = [
    ("custom_flat_map", queries.custom_flat_map, queries.CUSTOM_FLAT_MAP_SQL),
    ("custom_reduce", queries.custom_reduce, queries.CUSTOM_REDUCE_SQL),
    ("custom_combine", queries.custom_combine, queries.CUSTOM_COMBINE_SQL),
]


@pytest.mark.parametrize("name,report,sql", CUSTOM, ids=[c[0] for c in CUSTOM])
def test_custom_report_matches_sql(spark, data_root, name, report, sql):
    tables = os.path.join(data_root, "odd")
    assert_same_rows(report(spark, tables), sql, tables)
