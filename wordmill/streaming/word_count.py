"""Running word counts over an unbounded stream of lines.

The stream is a stateful Structured Streaming aggregation: each micro-batch
tokenizes its new lines, adds their counts to the per-word totals kept in the
state store, and emits the words whose totals changed (``update`` mode).
Progress (source offsets) and state are checkpointed, so a stopped query
restarts where it left off.  The updates go to a
:class:`~wordmill.streaming.changes.ChangeTable`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.operators import counts
from wordmill.sinks import fs
from wordmill.sources.text import directly_in
from wordmill.streaming.changes import ChangeTable


def totals_table(totals_dir: str) -> ChangeTable:
    """The table of running totals in ``totals_dir``: ``(word, cnt)``."""
    return ChangeTable(totals_dir, "word string, cnt bigint", keys=("word",))


def read_line_stream(
    spark: SparkSession,
    folder: str,
    fmt: str = "text",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The files landing in ``folder`` as a stream of rows.

    ``fmt="text"`` yields one ``line`` per line of each new file; any other
    format (for example ``"parquet"``) yields the files' rows, with the schema
    taken from the files already there.  ``max_files_per_trigger`` bounds the
    work of one micro-batch so a backlog is worked off in steps.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        folders, _ = fs.matched(spark, folder)
        if not folders:
            return reader.text(folder).withColumnRenamed("value", "line")
        lines = reader.option("recursiveFileLookup", "true").text(folder)
        return lines.where(directly_in(folders)).select(F.col("value").alias("line"))
    schema = spark.read.format(fmt).load(folder).schema
    return reader.schema(schema).format(fmt).load(folder)


def start_word_count_stream(
    lines: DataFrame,
    checkpoint_dir: str,
    totals_dir: str,
    text_col: str = "line",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the running word count of the streaming DataFrame ``lines``.

    See :meth:`ChangeTable.start` for the trigger and for restarts.
    """
    totals = counts.word_count(lines.select(text_col), text_col)
    return totals_table(totals_dir).start(totals, checkpoint_dir, trigger, query_name)


def count_landed_files(
    spark: SparkSession, folder: str, checkpoint_dir: str, totals_dir: str, fmt: str = "text", text_col: str = "line",
) -> DataFrame:
    """Add the files that landed in ``folder`` since the last call to the stored totals, and return these.

    For jobs that a scheduler starts now and then, instead of a stream that
    keeps running.  The checkpoint records which files are counted, so a call
    repeated after a stop, or without new files, counts nothing twice.
    """
    lines = read_line_stream(spark, folder, fmt)
    start_word_count_stream(lines, checkpoint_dir, totals_dir, text_col, {"availableNow": True}).awaitTermination()
    totals = totals_table(totals_dir)
    totals.compact(spark)
    return totals.read(spark)
