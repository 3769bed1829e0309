"""Reports over streams of tallies whose rows are read in an order that keeps changing the answer."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from wordmill.streaming import tallies as T
from wordmill.streaming.word_count import read_line_stream

START = datetime(2026, 3, 1, 10, 30)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


@pytest.fixture()
def streams(spark, scratch):
    """Lets rows land and runs a stream over them; each call is one micro-batch."""
    tallies = spark.createDataFrame([], "emit_id long, task_attempt string, key string, value int, emitted_at timestamp")
    arrivals = spark.createDataFrame([], "emit_id long, arrived_at timestamp")
    schemas = {"tallies": tallies.schema, "arrivals": arrivals.schema}
    for name, empty in (("tallies", tallies), ("arrivals", arrivals)):
        empty.write.parquet(f"{scratch}/{name}")

    def run(table, changes, **rows):
        for name, landed in rows.items():
            spark.createDataFrame(landed, schemas[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        sources = [read_line_stream(spark, f"{scratch}/{name}", "parquet") for name in schemas]
        table.start(changes(*sources), f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
        return table

    return run


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_hourly_totals_move_when_an_earlier_arrival_is_read(spark, scratch, streams):
    table, hour = T.hourly_totals_table(f"{scratch}/table"), datetime(2026, 3, 1, 10)

    def run(**landed):
        return rows(streams(table, T.hourly_changes, **landed).read(spark))

    first = [(1, "a", "k", 5, at(0)), (2, "a", "k", None, at(0)), (3, "a", None, 9, at(0))]
    assert run(tallies=first, arrivals=[(3, at(0)), (9, at(0))]) == []
    # 24 hours after the end of the hour is still in time; a second later is not.
    assert run(arrivals=[(1, at(24.5) + timedelta(seconds=1)), (2, at(24.5))]) == [("k", hour, 0, 1, 5)]
    # A copy of the tally and a later arrival change nothing, an earlier one does.
    assert run(tallies=first[:1], arrivals=[(1, at(90))]) == [("k", hour, 0, 1, 5)]
    assert run(arrivals=[(1, at(1))]) == [("k", hour, 5, 0, 0)]
    assert run(tallies=[(9, "b", "k", 2, at(0.1))]) == [("k", hour, 7, 0, 0)]


def test_unconfirmed_tallies_are_listed_until_an_arrival_in_time_is_read(spark, scratch, streams):
    table = T.matched_tallies_table(f"{scratch}/table")

    def run(**landed):
        return [r.emit_id for r in T.unconfirmed_tallies(spark, streams(table, T.matched_tallies, **landed)).collect()]

    assert run(tallies=[(1, "a", None, None, at(0)), (2, "a", "k", 1, at(1))], arrivals=[(1, at(-1)), (1, at(24.1))]) == [1]
    assert sorted(run(arrivals=[(7, at(26))])) == [1, 2]
    assert run(arrivals=[(1, at(24)), (2, at(25.1))]) == [2]


def test_a_tally_read_later_ends_or_splits_a_silence(spark, scratch, streams):
    table = T.activity_table(f"{scratch}/table")

    def run(*landed):
        changed = streams(table, lambda tallies, _: T.activity(tallies), tallies=[(i, who, None, None, at(h)) for i, (who, h) in enumerate(landed)])
        return rows(T.silences(spark, changed))

    assert run(("a", 0), ("a", 100), ("b", 90)) == [("a", at(0), at(100))]
    assert run(("a", 50), ("b", 110)) == [("a", at(0), at(50)), ("a", at(50), at(100))]
    # Exactly a day apart is no silence; 26 hours are.
    assert run(("a", 24), ("a", 76), ("c", 60)) == [("a", at(24), at(50)), ("a", at(50), at(76)), ("c", at(60), None)]
