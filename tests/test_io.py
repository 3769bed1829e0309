"""Text reader and key/value sink: byte-level cases and round trips."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wordmill.operators import counts
from wordmill.plans import jobs, queries
from wordmill.sinks import fs
from wordmill.sinks.kvtext import is_committed, read_kv_text, write_kv_text

from oracle import assert_same_rows


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def _part_files(out):
    return sorted(p for p in glob.glob(os.path.join(_local(out), "part-*")))


def test_sink_bytes_no_quoting_and_success(spark, scratch):
    lines = spark.createDataFrame([('say "hi" a,b say',)], "line string")
    write_kv_text(counts.word_count(lines), scratch)
    parts = _part_files(scratch)
    assert len(parts) == 1
    assert open(parts[0], "rb").read() == b'"hi"\t1\na,b\t1\nsay\t2\n'
    assert os.path.exists(os.path.join(_local(scratch), "_SUCCESS"))
    assert is_committed(spark, scratch)


def test_sink_empty_input(spark, scratch):
    empty = spark.createDataFrame([], "word string, cnt bigint")
    write_kv_text(empty, scratch)
    assert os.path.exists(os.path.join(_local(scratch), "_SUCCESS"))
    assert read_kv_text(spark, scratch).count() == 0


def test_sink_refuses_existing_folder_and_leaves_it(spark, scratch):
    first = spark.createDataFrame([("a", 1)], "word string, cnt bigint")
    write_kv_text(first, scratch)
    before = {p: open(p, "rb").read() for p in glob.glob(os.path.join(_local(scratch), "*"))}
    with pytest.raises(fs.OutputExistsError, match="PATH_ALREADY_EXISTS"):
        write_kv_text(spark.createDataFrame([("b", 2)], "word string, cnt bigint"), scratch)
    after = {p: open(p, "rb").read() for p in glob.glob(os.path.join(_local(scratch), "*"))}
    assert before == after


@pytest.mark.parametrize("bad", [None, "a\nb", "a\rb"])
def test_sink_rejects_unwritable_keys(spark, scratch, bad):
    df = spark.createDataFrame([("ok", 1), (bad, 2)], "word string, cnt bigint")
    with pytest.raises(Exception):
        write_kv_text(df, scratch)
    assert not fs.exists(spark, scratch)


def test_sink_several_files_ascend_across_names(spark, scratch, sf001):
    wc = queries.word_count(spark, sf001)
    write_kv_text(wc, scratch, num_files=4)
    parts = _part_files(scratch)
    assert len(parts) == 4
    keys = []
    for p in parts:
        for raw in open(p, "rb").read().split(b"\n")[:-1]:
            keys.append(raw.rsplit(b"\t", 1)[0])
    assert keys == sorted(keys) and len(keys) == len(set(keys))


def test_roundtrip_keeps_odd_keys(spark, scratch):
    keys = ['"q"', "a,b", "back\\slash", "�", "é", "tab\tinside", " sep", "注释", "\U0001f600"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "word string, cnt bigint")
    write_kv_text(df, scratch, num_files=3)
    back = sorted(tuple(r) for r in read_kv_text(spark, scratch).collect())
    assert back == sorted((k, i) for i, k in enumerate(keys))


def test_tally_sum_job_single_sorted_file(spark, scratch, sf001):
    tallies = spark.read.parquet(os.path.join(sf001, "tallies.parquet"))
    jobs.tally_sum_job(tallies, scratch)
    parts = _part_files(scratch)
    assert len(parts) == 1
    keys = [raw.rsplit(b"\t", 1)[0] for raw in open(parts[0], "rb").read().split(b"\n")[:-1]]
    assert keys == sorted(keys)


JOB_REPORTS = [
    ("word_count_sharded_job", queries.word_count_sharded_job, queries.WORD_COUNT_SHARDED_JOB_SQL),
    ("tally_sum_job", queries.tally_sum_job, queries.TALLY_SUM_JOB_SQL),
    ("kv_sink_roundtrip", queries.kv_sink_roundtrip, queries.KV_SINK_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,report,sql", JOB_REPORTS, ids=[r[0] for r in JOB_REPORTS])
def test_job_report_matches_sql(spark, data_root, name, report, sql):
    tables = os.path.join(data_root, "odd")
    assert_same_rows(report(spark, tables), sql, tables)
