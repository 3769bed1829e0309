"""An inverted index of lines: which files hold a word, how often, and where first.

The index is stored sorted by word, so looking one up reads only the stretch of
a file whose value range can hold it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.operators.tokens import tokenize
from wordmill.session import text_partitions
from wordmill.sinks import fs

NEAR_BYTES = 1 << 20


def word_index(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``(word, file_id, cnt, first_offset, files)`` of ``lines`` (``file_id``, ``byte_offset``, ``line``), in that order.

    Rows that share file and offset are copies of one line and count once.
    ``files`` is the number of files that hold the word.

    The text is shuffled once and its counts once.  Neighbouring lines meet in
    one task, so most repeats of a word are counted before the second shuffle.
    There all rows of a word meet in one task: at most one for each stretch of
    ``NEAR_BYTES`` of a file.
    """
    stretch = F.floor(F.col("byte_offset") / NEAR_BYTES)
    near = lines.where("line is not null").select("file_id", stretch.alias("stretch"), "byte_offset", "line")
    partitions = text_partitions(lines)
    once = near.repartition(partitions, "file_id", "stretch").dropDuplicates(["file_id", "stretch", "byte_offset"])
    counted = tokenize(once, keep=("file_id", "stretch", "byte_offset"), pos_col=None).groupBy("file_id", "stretch", "word").agg(
        F.count("*").alias("cnt"), F.min("byte_offset").alias("first_offset"))
    # One sort serves all three windows and the stored order; a hash table of all words would fill the memory.
    in_file = Window.partitionBy("word", "file_id").orderBy("first_offset")
    whole_file = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = counted.select("word", "file_id", "cnt", "first_offset").repartitionByRange(num_partitions or partitions, "word").select(
        "word", "file_id", F.sum("cnt").over(whole_file).alias("cnt"), "first_offset", F.row_number().over(in_file).alias("n"))
    return places.where("n = 1").drop("n").withColumn("files", F.count("*").over(Window.partitionBy("word"))).sortWithinPartitions(
        "word", "file_id")


def write_word_index(lines: DataFrame, index_dir: str, num_files: int | None = None) -> str:
    """Index ``lines`` into the new folder ``index_dir``, which appears complete or not at all.

    ``num_files`` defaults to the session's number of shuffle partitions, or
    more for much text.  An existing folder is refused.
    """
    spark = lines.sparkSession
    if fs.exists(spark, index_dir):
        raise fs.OutputExistsError(index_dir)
    parent, name = fs.parent_and_name(index_dir)
    attempt = f"{parent}/_{name}.attempt-{uuid.uuid4().hex}"
    word_index(lines, num_files).write.parquet(attempt)
    if not fs.rename(spark, attempt, index_dir):
        raise fs.OutputExistsError(index_dir)
    return index_dir


def look_up(spark: SparkSession, index_dir: str, word: str) -> DataFrame:
    """The index rows of one word."""
    return spark.read.parquet(index_dir).where(F.col("word") == word)
