"""What lay in an output folder at a given time, from the log of commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY = 86_400_000_000  # microseconds


def last_known(events: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """``events`` with ``value`` replaced by its last non-null value so far, among rows with equal ``keys``.

    ``order`` begins with a time in microseconds.  Rows are ordered within
    their day only; what earlier days leave is carried over.  So a key with
    many events is shared out among as many tasks as it has days.
    """
    events = events.withColumn("day", F.floor(F.col(order[0]) / DAY))
    set_ = events.where(F.col(value).isNotNull())
    days = events.select(*keys, "day").distinct().join(
        set_.groupBy(*keys, "day").agg(F.max_by(value, F.struct(*order)).alias("left")), [*keys, "day"], "left")
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "day", F.last("left", ignorenulls=True).over(earlier).alias("carried"))
    today = Window.partitionBy(*keys, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.coalesce(F.last(value, ignorenulls=True).over(today), F.col("carried"))
    return events.join(carried, [*keys, "day"]).withColumn(value, known).drop("day", "carried")


def found_at_start(commits: DataFrame) -> DataFrame:
    """The part files that each run found in its output folder when it started, and who wrote them.

    ``commits`` has ``run_id``, ``output_dir``, ``started_at``,
    ``committed_at`` (null if the run never committed), ``cleared`` (the commit
    emptied the folder first) and ``parts``.  Returns ``run_id``,
    ``part_name``, ``written_by`` and ``written_at``.
    """
    # Each commit that empties a folder begins a new period, named by its run.
    done = commits.where("committed_at is not null").select(
        "run_id", "output_dir", F.unix_micros("committed_at").alias("time"), F.lit(0).alias("starts"), "committed_at",
        F.array_distinct(F.array_compact(F.coalesce("parts", F.array().cast("array<string>")))).alias("parts"),
        F.when(F.col("cleared"), F.col("run_id").cast("string")).alias("period"))
    started = commits.select("run_id", "output_dir", F.unix_micros("started_at").alias("time"), F.lit(1).alias("starts"))
    order = ["time", "starts", "run_id"]  # a commit at a run's very start counts
    events = last_known(done.unionByName(started, allowMissingColumns=True), ["output_dir"], order, "period").withColumn(
        "period", F.coalesce("period", F.lit("")))
    written = events.where("starts = 0").select(
        *order, "output_dir", "period", F.explode("parts").alias("part_name"), F.struct("run_id", "committed_at").alias("writer"))
    # A run can only find parts that were written in its period.
    names = written.select("output_dir", "period", "part_name").distinct()
    asked = events.where("starts = 1").select(*order, "output_dir", "period").join(names, ["output_dir", "period"])
    found = last_known(written.unionByName(asked, allowMissingColumns=True), ["output_dir", "period", "part_name"], order, "writer")
    return found.where("starts = 1 and writer is not null").select(
        "run_id", "part_name", F.col("writer.run_id").alias("written_by"), F.col("writer.committed_at").alias("written_at"))
