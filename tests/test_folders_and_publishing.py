"""Folders with odd names, exact integers, and publishing when something is in the way."""

from __future__ import annotations

import pandas as pd
import pytest

from wordmill.operators.custom import flat_map, reduce_groups
from wordmill.plans.jobs import merge_count_files_job, remove_repeat_job, word_count_job
from wordmill.sinks import fs
from wordmill.streaming.word_count import read_line_stream, totals_table


@pytest.fixture()
def folder(tmp_path):
    """Two plainly readable files and one in a subfolder that looks like a partition."""
    (tmp_path / "in put" / "day=1").mkdir(parents=True)
    (tmp_path / "in put" / "a.txt").write_text("a\n")
    (tmp_path / "in put" / "ü 50%+.txt").write_text("b\n")
    (tmp_path / "in put" / "day=1" / "c.txt").write_text("c\n")
    return str(tmp_path / "in put")


def test_large_integers_stay_exact_beside_nulls(spark):
    big = 2 ** 53 + 1
    rows = spark.createDataFrame([("k", big), ("k", None), ("k", -big)], "key string, value long")
    assert {r.v for r in flat_map(rows, lambda v: [(v,)], "v long", ["value"]).collect()} == {big, None, -big}

    def largest(key, batches):
        values = pd.concat(list(batches))
        return [(key, int(values.max()), len(values))]

    assert [tuple(r) for r in reduce_groups(rows, "key", "value", largest, "key string, v long, n long").collect()] == [("k", big, 3)]


def test_rename_and_create_leave_what_is_there(spark, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "data").write_text(name)
    assert not fs.rename(spark, str(tmp_path / "second"), str(tmp_path / "first"))
    assert [p.name for p in (tmp_path / "first").iterdir()] == ["data"]
    assert fs.create_new(spark, str(tmp_path / "marker"), "one") and not fs.create_new(spark, str(tmp_path / "marker"), "two")
    assert fs.read_small_text(spark, str(tmp_path / "marker")) == "one"


def test_replayed_micro_batch_runs_but_publishes_nothing(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)
    sink = totals_table(str(tmp_path / "totals")).publish
    sink(spark.createDataFrame([("a", 1)], "word string, cnt long"), 0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    replay = spark.createDataFrame([("a", 9)], "word string, cnt long").mapInPandas(counted, "word string, cnt long")
    sink(replay, 0)
    assert seen.value == 1
    assert [r.cnt for r in spark.read.parquet(str(tmp_path / "totals")).collect()] == [1]


def test_merge_lists_words_that_text_cannot_hold(spark, tmp_path):
    runs = spark.createDataFrame([(1, "SUCCEEDED")], "run_id long, status string")
    parts = spark.createDataFrame(
        [(1, "part-0", 0, "a\rb\t2"), (1, "part-0", 1, "c\t3")], "run_id long, part_name string, line_no long, line string")
    out = merge_count_files_job(runs, parts, str(tmp_path / "merged"))
    assert [r.value for r in spark.read.text(f"{out}/counts").collect()] == ["c\t3"]
    assert [(r.word, r.cnt) for r in spark.read.parquet(f"{out}/unwritten").collect()] == [("a\rb", 2)]
