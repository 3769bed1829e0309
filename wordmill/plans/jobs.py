"""File-to-file jobs: read input, count or sum by key, write sorted key/value files.

These are the batch jobs a scheduler runs.  Each reads its inputs, builds one
DataFrame plan (scan, tokenize, partial aggregate, hash exchange, final
aggregate, range exchange, sort, write) and publishes the output folder
atomically through :func:`~wordmill.sinks.kvtext.write_kv_text`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators import audit, counts
from wordmill.sinks import fs
from wordmill.sinks.kvtext import write_kv_text
from wordmill.sources.text import read_text_lines


def word_count_job(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output_dir: str,
    num_files: int = 1,
) -> str:
    """Count every whitespace-separated token of the text files under ``input_paths``.

    Writes ``word<TAB>cnt`` lines ascending by the word's UTF-8 bytes into
    ``num_files`` part files of the new folder ``output_dir``, with a
    ``_SUCCESS`` marker, and returns that folder.  Inputs may be files,
    folders and globs; ``.gz`` files are decompressed; names starting with
    ``_`` or ``.`` are skipped.  An existing ``output_dir`` is refused.
    """
    lines = read_text_lines(spark, input_paths, with_path=False)
    return write_kv_text(counts.word_count(lines), output_dir, "word", "cnt", num_files)


def remove_repeat_job(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output_dir: str,
    num_files: int = 1,
) -> str:
    """The second counting job; despite its name it is the same word count.

    Only keys are de-duplicated: repeated lines and tokens all count, and each
    token appears once in the output with its number of occurrences.
    """
    return word_count_job(spark, input_paths, output_dir, num_files)


def word_count_sharded_job(lines: DataFrame, output_dir: str, num_files: int, text_col: str = "line") -> str:
    """Word count of a lines table written as ``num_files`` range-partitioned files.

    Read in file-name order the lines ascend strictly by word, so each word is
    in exactly one file.
    """
    return write_kv_text(counts.word_count(lines.select(text_col), text_col), output_dir, "word", "cnt", num_files)


def tally_sum_job(
    tallies: DataFrame,
    output_dir: str,
    key_col: str = "key",
    value_col: str = "value",
    num_files: int = 1,
) -> str:
    """Reduce stored map outputs: 64-bit sums per key as sorted ``key<TAB>total`` lines."""
    totals = counts.sum_by_key(tallies.select(key_col, value_col), key_col, value_col, "total")
    return write_kv_text(totals, output_dir, key_col, "total", num_files)


def merge_count_files_job(runs: DataFrame, parts: DataFrame, output_dir: str, num_files: int = 1) -> str:
    """Merge earlier runs' committed outputs into ``output_dir``.

    ``output_dir/counts`` receives the merged ``word<TAB>cnt`` lines in
    ``num_files`` files, sorted by the word's UTF-8 bytes;
    ``output_dir/merged`` (Parquet) the same rows with ``runs``, the number of
    runs holding each word, which the text format has no room for; and
    ``output_dir/quarantine`` (Parquet) the invalid lines with run, part, line
    number and reason.  Runs that did not succeed and parts under
    ``_temporary`` are ignored.

    The part lines are de-duplicated and classified once, into a hidden
    folder of the output; every result is derived from it, so the costly
    shuffle over all part lines runs once and a lost executor does not send
    a later step back to the raw lines.  That folder is removed at the end.

    Everything is built in a hidden folder beside the output and appears with
    one rename, so a failed merge can simply be run again.  A word that holds
    a line break cannot be a text line; it is in ``merged``, and listed in
    ``output_dir/unwritten`` (Parquet, only if there are any) instead of
    ``counts``.
    """
    spark = runs.sparkSession
    output_dir = output_dir.rstrip("/")
    if fs.exists(spark, output_dir):
        raise fs.OutputExistsError(output_dir)
    parent, name = fs.parent_and_name(output_dir)
    attempt = f"{parent}/_{name}.attempt-{uuid.uuid4().hex}"
    classified_dir = f"{attempt}/_classified"
    classified = audit.classify_part_lines(audit.committed_parts(runs, parts))
    classified.write.mode("errorifexists").parquet(classified_dir)
    lines = spark.read.parquet(classified_dir)
    audit.merge_classified(lines).write.mode("errorifexists").parquet(f"{attempt}/merged")
    merged = spark.read.parquet(f"{attempt}/merged")
    broken = F.col("word").rlike("[\r\n]")
    write_kv_text(merged.where(~broken), f"{attempt}/counts", "word", "cnt", num_files)
    unwritten = merged.where(broken).withColumn("reason", F.lit("line break in word"))
    if not unwritten.isEmpty():
        unwritten.write.parquet(f"{attempt}/unwritten")
    audit.quarantine_classified(lines).write.mode("errorifexists").parquet(f"{attempt}/quarantine")
    fs.remove_own_folder(spark, classified_dir)
    if not fs.rename(spark, attempt, output_dir):
        raise fs.OutputExistsError(output_dir)
    return output_dir
