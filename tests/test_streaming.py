"""Running and incremental word totals: restarts never count a row twice."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from wordmill.sinks import fs
from wordmill.streaming.word_count import count_landed_files, read_line_stream, start_word_count_stream, totals_table

TOKEN = re.compile(r"[^ \t\n\r\f]+")

# Small invented lines with the odd cases: blanks, a null, a repeated line,
# separators inside tokens and tokens that differ only in Unicode form.
LINES = [
    "the cat  sat",
    "the\tcat\fran",
    None,
    "",
    "   ",
    "the cat  sat",
    "a\xa0b a\x0bb é \xe9",
    "﻿head tail�",
    "x = 1;//注释",
]


def brute_force(lines) -> dict[str, int]:
    c = Counter()
    for line in lines:
        if line is not None:
            c.update(TOKEN.findall(line))
    return dict(c)


def as_dict(df) -> dict[str, int]:
    return {r["word"]: r["cnt"] for r in df.collect()}


def land_files(spark, folder, groups):
    """Write each group of lines as its own Parquet file in ``folder``."""
    for i, group in enumerate(groups):
        df = spark.createDataFrame([(i, v) for v in group], "file_id bigint, line string")
        df.coalesce(1).write.mode("append").parquet(folder)


ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@pytest.fixture(params=["default", "rocksdb"])
def state_store(request, spark):
    conf = ROCKSDB if request.param == "rocksdb" else {}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield request.param
    for key in conf:
        spark.conf.unset(key)


def test_stream_totals_survive_restart(spark, scratch, state_store):
    landing, checkpoint, totals = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/totals"
    groups = [LINES[:3], LINES[3:6], LINES[6:], LINES[:2]]
    land_files(spark, landing, groups[:3])

    def run():
        source = read_line_stream(spark, landing, "parquet", max_files_per_trigger=1)
        return start_word_count_stream(source, checkpoint, totals, trigger={"availableNow": True})

    first = run()
    first.processAllAvailable()
    first.stop()
    assert as_dict(totals_table(totals).read(spark)) == brute_force(LINES)

    # A file lands after the stop; the restart counts only that file.
    land_files(spark, landing, groups[3:])
    run().awaitTermination()
    assert as_dict(totals_table(totals).read(spark)) == brute_force(LINES + LINES[:2])
    assert totals_table(totals).read(spark).schema.simpleString() == "struct<word:string,cnt:bigint>"


def test_changelog_sink_skips_replayed_batch(spark, scratch):
    sink = totals_table(f"{scratch}/totals").publish
    first = spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt bigint")
    replay = spark.createDataFrame([("a", 99)], "word string, cnt bigint")
    later = spark.createDataFrame([("a", 3)], "word string, cnt bigint")
    sink(first, 0)
    sink(replay, 0)
    sink(later, 1)
    assert as_dict(totals_table(f"{scratch}/totals").read(spark)) == {"a": 3, "b": 1}


def test_changelog_ignores_a_crashed_attempt(spark, scratch):
    totals = f"{scratch}/totals"
    sink = totals_table(totals).publish
    sink(spark.createDataFrame([("a", 1)], "word string, cnt bigint"), 0)
    # A micro-batch that died while writing leaves only its hidden attempt folder.
    spark.createDataFrame([("a", 99)], "word string, cnt bigint").write.parquet(f"{totals}/_attempt-1-dead")
    assert as_dict(totals_table(totals).read(spark)) == {"a": 1}
    # Its replay publishes normally.
    sink(spark.createDataFrame([("a", 2)], "word string, cnt bigint"), 1)
    assert as_dict(totals_table(totals).read(spark)) == {"a": 2}


def test_snapshot_bounds_what_totals_read(spark, scratch):
    totals = f"{scratch}/totals"
    sink = totals_table(totals).publish
    assert totals_table(totals).compact(spark) is None
    sink(spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt bigint"), 0)
    sink(spark.createDataFrame([("a", 3)], "word string, cnt bigint"), 1)
    assert totals_table(totals).compact(spark) == 1
    assert totals_table(totals).compact(spark) == 1
    sink(spark.createDataFrame([("b", 4), ("c", 1)], "word string, cnt bigint"), 2)
    assert as_dict(totals_table(totals).read(spark)) == {"a": 3, "b": 4, "c": 1}
    assert as_dict(totals_table(totals).read(spark, upto=1)) == {"a": 3, "b": 1}
    assert as_dict(totals_table(totals).read(spark, upto=0)) == {"a": 2, "b": 1}
    # The snapshot alone carries batches 0 and 1: reading it with batch 2 is enough.
    snapshot = spark.read.parquet(f"{totals}/_snapshots/upto=1")
    assert as_dict(snapshot) == {"a": 3, "b": 1}


def test_text_stream_reads_lines(spark, scratch):
    folder = f"{scratch}/text"
    fs.mkdirs(spark, folder)
    fs.create_new(spark, f"{folder}/one.txt", "the cat\nthe dog\n")
    got = []
    query = (
        read_line_stream(spark, folder)
        .writeStream.trigger(availableNow=True)
        .option("checkpointLocation", f"{scratch}/ckpt")
        .foreachBatch(lambda df, _: got.extend(r["line"] for r in df.collect()))
        .start()
    )
    query.awaitTermination()
    assert sorted(got) == ["the cat", "the dog"]


def test_each_call_counts_only_newly_landed_files(spark, scratch):
    folders = f"{scratch}/in", f"{scratch}/ckpt", f"{scratch}/totals"
    seen = []
    for group in (LINES[:3], LINES[3:6], LINES[6:]):
        land_files(spark, folders[0], [group])
        seen += group
        assert as_dict(count_landed_files(spark, *folders, "parquet")) == brute_force(seen)
    # Nothing new has landed.
    assert as_dict(count_landed_files(spark, *folders, "parquet")) == brute_force(seen)
