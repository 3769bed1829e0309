"""Reports kept current while tallies and the log of their arrivals are read as streams.

The streams may be read in any order and in batches of any size.  What a row
read later can still change is therefore kept in Spark's state store, not
dropped behind a watermark: one small row per tally, or the spans of activity
of a task attempt.  Results go to a
:class:`~wordmill.streaming.changes.ChangeTable`, which survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordmill.streaming.changes import ChangeTable

HOUR = 3_600_000_000  # microseconds


def hourly_totals_table(folder: str) -> ChangeTable:
    """Totals per key and UTC hour: ``total`` of the tallies in time, and the late ones apart."""
    return ChangeTable(folder, "key string, hour timestamp, total bigint, late_tallies bigint, late_total bigint",
                       keys=("key", "hour"), sums=True)


def hourly_changes(tallies: DataFrame, arrivals: DataFrame, late_hours: int = 24) -> DataFrame:
    """What each micro-batch adds to :func:`hourly_totals_table`.

    A tally counts once it and its arrival are both read, in the hour it was
    emitted in.  It is late when it arrived over ``late_hours`` after the end
    of that hour.  If an earlier arrival of a late tally turns up, the tally
    moves from the late ones to the total.  Rows with equal ``emit_id`` are
    copies.  Tallies without a key or an arrival do not count.
    """
    now = F.current_timestamp()  # the same for all rows of a micro-batch, also when it is replayed
    emitted = F.unix_micros("emitted_at")
    rows = tallies.where("key is not null").select(
        "emit_id", F.struct("key", F.coalesce("value", F.lit(0)).cast("long").alias("value"),
                            (emitted - F.pmod(emitted, F.lit(HOUR))).alias("hour")).alias("tally"),
        F.struct(now.alias("read"), F.lit(None).cast("long").alias("arrived")).alias("row")
    ).unionByName(arrivals.select("emit_id", F.struct(now.alias("read"), F.unix_micros("arrived_at").alias("arrived")).alias("row")),
                  allowMissingColumns=True)
    state = rows.groupBy("emit_id").agg(F.max("tally").alias("tally"), F.collect_set("row").alias("rows"))

    def late(rows: Column) -> Column:
        """Whether the tally is late going by these rows; null while it or its arrival is missing."""
        arrived = F.array_min(F.transform(rows, lambda row: row.arrived))
        known = F.exists(rows, lambda row: row.arrived.isNull())
        return F.when(known, arrived > F.col("tally.hour") + (1 + late_hours) * HOUR)

    judged = state.where("tally is not null").select(
        "tally.*", late(F.filter("rows", lambda row: row.read != now)).alias("before"), late(F.col("rows")).alias("after"))
    changed = judged.where(F.col("after").isNotNull() & ~F.col("after").eqNullSafe(F.col("before")))

    def change(is_late: bool, value: Column) -> Column:
        """What enters the late or the timely tallies, less what leaves them."""
        return F.when(F.col("after") == is_late, value).otherwise(0) - F.when(F.col("before") == is_late, value).otherwise(0)

    return changed.select(
        "key", F.timestamp_micros("hour").alias("hour"), change(False, F.col("value")).alias("total"),
        change(True, F.lit(1)).cast("long").alias("late_tallies"), change(True, F.col("value")).alias("late_total"))


def matched_tallies_table(folder: str) -> ChangeTable:
    """Every tally read, whether its arrival was logged in time, and the latest time its rows name."""
    return ChangeTable(folder, "emit_id bigint, task_attempt string, key string, value int, emitted_at timestamp, "
                       "confirmed boolean, latest timestamp", keys=("emit_id",))


def matched_tallies(tallies: DataFrame, arrivals: DataFrame, within_hours: int = 24) -> DataFrame:
    """The tallies and arrivals of each micro-batch, matched with all rows read before.

    A tally is confirmed by an arrival from its emission to ``within_hours``
    later.
    """
    tally = F.struct("task_attempt", "key", "value", "emitted_at")
    rows = tallies.select("emit_id", tally.alias("tally"), F.lit(None).cast("timestamp").alias("arrived_at")).unionByName(
        arrivals.select("emit_id", "arrived_at"), allowMissingColumns=True)
    matched = rows.groupBy("emit_id").agg(F.max("tally").alias("tally"), F.collect_set("arrived_at").alias("arrivals"))
    emitted = F.unix_micros("tally.emitted_at")
    in_time = F.exists("arrivals", lambda at: (F.unix_micros(at) - emitted).between(0, within_hours * HOUR))
    return matched.select("emit_id", "tally.*", F.coalesce(in_time, F.lit(False)).alias("confirmed"),
                          F.greatest("tally.emitted_at", F.array_max("arrivals")).alias("latest"))


def unconfirmed_tallies(spark: SparkSession, table: ChangeTable, within_hours: int = 24) -> DataFrame:
    """Tallies in :func:`matched_tallies_table` whose time for an arrival is over without one.

    Time is the latest that any row read so far names.
    """
    rows = table.read(spark)
    now = rows.agg(F.max(F.unix_micros("latest"))).first()[0] or 0
    return rows.where(~F.col("confirmed") & (now - F.unix_micros("emitted_at") > within_hours * HOUR)).drop("confirmed", "latest")


def activity_table(folder: str) -> ChangeTable:
    """The spans in which each task attempt was active, in order, as microseconds."""
    return ChangeTable(folder, "task_attempt string, spans array<struct<first:bigint,last:bigint>>", keys=("task_attempt",))


def activity(tallies: DataFrame, silent_hours: int = 24) -> DataFrame:
    """The spans of activity of the task attempts in each micro-batch.

    Emissions up to ``silent_hours`` apart belong to one span.  An attempt
    keeps two numbers a span in the state, however many tallies it emits.
    """
    apart = silent_hours * HOUR

    def join(attempt: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # A span's ends stand for all emissions in it: none of these is missed.
        first, last = (np.array(ends, np.int64) for ends in (state.get if state.exists else ([], [])))
        for rows in batches:
            at = np.unique(rows["at"].to_numpy())
            first, last = np.concatenate([first, at]), np.concatenate([last, at])
            order = np.argsort(first)
            first, last = first[order], np.maximum.accumulate(last[order])
            breaks = first[1:] - last[:-1] > apart
            first, last = first[np.r_[True, breaks]], last[np.r_[breaks, True]]
        spans = first.tolist(), last.tolist()
        state.update(spans)
        yield pd.DataFrame({"task_attempt": attempt, "first": [spans[0]], "last": [spans[1]]})

    joined = tallies.select("task_attempt", F.unix_micros("emitted_at").alias("at")).groupBy("task_attempt").applyInPandasWithState(
        join, "task_attempt string, first array<bigint>, last array<bigint>", "first array<bigint>, last array<bigint>",
        "update", GroupStateTimeout.NoTimeout)
    return joined.select("task_attempt", F.arrays_zip("first", "last").alias("spans"))


def silences(spark: SparkSession, table: ChangeTable, silent_hours: int = 24) -> DataFrame:
    """Alerts from :func:`activity_table`: ``task_attempt``, ``silent_since`` and ``resumed_at``.

    ``resumed_at`` is null while the attempt is silent.  Time is the latest
    emission of any attempt.
    """
    rows = table.read(spark)
    now = rows.agg(F.max(F.element_at("spans", -1)["last"])).first()[0] or 0
    after = F.get(F.col("spans"), F.col("at") + 1)["first"]
    gaps = rows.select("task_attempt", "spans", F.posexplode("spans").alias("at", "span")).select(
        "task_attempt", F.timestamp_micros("span.last").alias("silent_since"), F.timestamp_micros(after).alias("resumed_at"))
    return gaps.where(F.col("resumed_at").isNotNull() | (now - F.unix_micros("silent_since") > silent_hours * HOUR))
