"""The word index, counts per input path, and text that begins with a byte-order mark."""

from __future__ import annotations

import pytest
from wordmill.operators.word_index import NEAR_BYTES, look_up, word_index, write_word_index
from wordmill.session import INPUT_PARTITIONS, spread
from wordmill.sinks.fs import OutputExistsError
from wordmill.sinks.kvtext import read_kv_text, write_kv_text
from wordmill.streaming.word_count import start_word_count_stream


def test_index_counts_copies_once_and_looks_up_one_word(spark, scratch):
    lines = spark.createDataFrame(
        [(1, 0, "a b a"), (1, 0, "a b a"), (1, 6, "b"), (2, 4, "a"), (2, 0, None), (3, 0, " ")],
        "file_id long, byte_offset long, line string")
    index = write_word_index(lines, scratch, 2)
    rows = {tuple(r) for r in spark.read.parquet(index).collect()}
    assert rows == {("a", 1, 2, 0, 2), ("a", 2, 1, 4, 2), ("b", 1, 2, 0, 1)}
    found = look_up(spark, index, "b")
    assert [tuple(r) for r in found.collect()] == [("b", 1, 2, 0, 1)]
    assert "EqualTo(word,b)" in found._jdf.queryExecution().toString()
    with pytest.raises(OutputExistsError):
        write_word_index(lines, scratch)


def test_index_shuffles_the_text_and_its_counts_once_each(spark):
    # A made-up large file: its word lies in several stretches, which are counted apart first.
    lines = spark.createDataFrame(
        [(1, NEAR_BYTES * n, "far") for n in (3, 1, 2)] + [(1, NEAR_BYTES, "far"), (2, 5, "far near")],
        "file_id long, byte_offset long, line string")
    index = word_index(lines)
    assert {tuple(r) for r in index.collect()} == {("far", 1, 3, NEAR_BYTES, 2), ("far", 2, 1, 5, 2), ("near", 2, 1, 5, 1)}
    assert index._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 2


@pytest.mark.parametrize("num_files", [1, 3])
def test_keys_that_start_with_a_byte_order_mark_survive(spark, scratch, num_files):
    rows = {("\ufeffhead", 1), ("\ufeff", 2), ("\ufeff\ufeffx", 3), ("\uffeelast", 4)}
    write_kv_text(spark.createDataFrame(list(rows), "word string, cnt long"), scratch, num_files=num_files)
    assert {tuple(r) for r in read_kv_text(spark, scratch).collect()} == rows


def test_input_is_dealt_out_only_when_asked(spark):
    rows = spark.range(10).coalesce(1)
    assert spread(rows) is rows
    spark.conf.set(INPUT_PARTITIONS, "3")
    try:
        assert spread(rows).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(INPUT_PARTITIONS)


def test_totals_of_another_stream_are_refused(spark, scratch):
    spark.createDataFrame([("a b a",)], "line string").write.parquet(f"{scratch}/in")

    def start(checkpoint):
        lines = spark.readStream.schema("line string").parquet(f"{scratch}/in")
        return start_word_count_stream(lines, f"{scratch}/{checkpoint}", f"{scratch}/totals", trigger={"availableNow": True})

    for _ in range(2):
        start("one").awaitTermination(120)
    with pytest.raises(ValueError, match="another query"):
        start("two")
