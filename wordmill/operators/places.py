"""A stored index that finds phrases, or any string, without reading all lines again.

The index keeps the lines in many shelves, and for every word, or every piece
of three characters, the shelves that hold it.  A search reads only the shelves
that hold all parts of the searched text, and looks for the text itself there.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.tokens import DELIMITERS, TOKEN_PATTERN, tokens
from wordmill.session import text_partitions
from wordmill.sinks import fs

PIECE = 3  # characters
NEAR_BYTES = 1 << 18
SHELVES_PER_PARTITION = 4  # of the session's shuffle partitions; much text gets more


def _write(lines: DataFrame, parts: Column, index_dir: str, num_shelves: int | None) -> str:
    """Store ``lines`` in shelves, and which of these hold each of ``parts``, an array."""
    spark = lines.sparkSession
    if fs.exists(spark, index_dir):
        raise fs.OutputExistsError(index_dir)
    parent, name = fs.parent_and_name(index_dir)
    attempt = f"{parent}/_{name}.attempt-{uuid.uuid4().hex}"
    shelves = num_shelves or max(SHELVES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")), text_partitions(lines))
    # Copies of a line meet on one shelf, and so do neighbouring lines, which share rare words.
    shelf = F.pmod(F.xxhash64("file_id", F.floor(F.col("byte_offset") / NEAR_BYTES)), F.lit(shelves)).cast("int")
    once = lines.where("line is not null").select(shelf.alias("shelf"), "file_id", "byte_offset", "line").repartition(
        shelves, "shelf").dropDuplicates(["shelf", "file_id", "byte_offset"])
    once.write.partitionBy("shelf").parquet(f"{attempt}/lines")
    stored = spark.read.schema(once.schema).parquet(f"{attempt}/lines")
    held = stored.select("shelf", F.explode(F.array_distinct(parts)).alias("part")).distinct()
    held.repartitionByRange("part", "shelf").sortWithinPartitions("part", "shelf").write.parquet(f"{attempt}/parts")
    if not fs.rename(spark, attempt, index_dir):
        raise fs.OutputExistsError(index_dir)
    return index_dir


def write_phrase_index(lines: DataFrame, index_dir: str, num_shelves: int | None = None) -> str:
    """Index the words of ``lines`` (``file_id``, ``byte_offset``, ``line``) in the new folder ``index_dir``.

    Rows that share file and offset are copies of one line and count once.
    The folder appears complete or not at all, and an existing one is refused.
    More shelves make searches for rare text read less.
    """
    return _write(lines, tokens("line"), index_dir, num_shelves)


def write_substring_index(lines: DataFrame, index_dir: str, num_shelves: int | None = None) -> str:
    """Index the characters of ``lines`` as :func:`write_phrase_index` does the words.

    A piece is a character with the two after it, or fewer at the line's end.
    """
    pieces = F.regexp_extract_all("line", F.lit("(?s)(?=(.{1,%d}))." % PIECE), F.lit(1))
    return _write(lines, pieces, index_dir, num_shelves)


def _lines_to_read(spark: SparkSession, index_dir: str, wanted: dict[str, list[str]], name: str, begins: bool = False) -> DataFrame:
    """The lines of all shelves that hold every part of a wanted text, with that text as ``name``.

    ``wanted`` maps each text to its different parts.  With ``begins``, a text
    shorter than a piece is found at the beginning of pieces.
    """
    index = spark.read.schema("shelf int, part string").parquet(f"{index_dir}/parts")
    shelves = index.where("false").select(F.lit("").alias(name), "shelf")
    for text, parts in wanted.items():
        if begins and len(text) < PIECE:
            holding = index.where(F.col("part").startswith(text)).select("shelf").distinct()
        else:
            holding = index.where(F.col("part").isin(parts)).groupBy("shelf").agg(F.count("*").alias("n")).where(F.col("n") == len(parts))
        shelves = shelves.unionAll(holding.select(F.lit(text).alias(name), "shelf"))
    lines = spark.read.schema("file_id long, byte_offset long, line string, shelf int").parquet(f"{index_dir}/lines")
    return lines.join(F.broadcast(shelves), "shelf")


def _by_text(name: str, values: dict[str, Column]) -> Column:
    """The value that belongs to the text in column ``name``."""
    chosen = F.lit(None)
    for text, value in values.items():
        chosen = F.when(F.col(name) == text, value).otherwise(chosen)
    return chosen


def find_phrases(spark: SparkSession, index_dir: str, phrases: Sequence[str]) -> DataFrame:
    """Lines that hold a phrase word for word, from :func:`write_phrase_index`.

    ``phrase``, ``file_id``, ``byte_offset``, ``hits`` (overlapping ones
    included) and ``first_token``, counted from 0.  Blanks between words don't
    matter; a phrase without words is found nowhere.
    """
    asked = {phrase: re.findall(TOKEN_PATTERN, phrase) for phrase in dict.fromkeys(phrases)}
    asked = {phrase: words for phrase, words in asked.items() if words}
    lines = _lines_to_read(spark, index_dir, {phrase: sorted(set(words)) for phrase, words in asked.items()}, "phrase")
    # Most lines are ruled out before they are cut into words.
    likely = _by_text("phrase", {p: F.lit(f"[{DELIMITERS}]+".join(map(re.escape, words))) for p, words in asked.items()})
    asked_words = _by_text("phrase", {p: F.array(*map(F.lit, words)) for p, words in asked.items()}).cast("array<string>")

    def starts(words: Column) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.slice(words, i, F.size(asked_words)) == asked_words)

    # Each line is cut into words once, as the only element of an array.
    found = lines.where(F.regexp_like("line", likely.cast("string"))).select(
        "phrase", "file_id", "byte_offset", F.explode(F.transform(F.array(tokens("line")), starts)).alias("starts"))
    return found.where(F.size("starts") > 0).select(
        "phrase", "file_id", "byte_offset", F.size("starts").cast("long").alias("hits"), (F.col("starts")[0] - 1).alias("first_token"))


def find_substrings(spark: SparkSession, index_dir: str, strings: Sequence[str]) -> DataFrame:
    """Lines that hold a string, also inside words, from :func:`write_substring_index`.

    ``search``, ``file_id``, ``byte_offset``, ``hits`` (overlapping ones
    included) and ``first_pos``, counted in characters from 0.
    """
    strings = list(dict.fromkeys(strings))
    if "" in strings:
        raise ValueError("an empty string cannot be searched")
    pieces = {string: sorted({string[at:at + PIECE] for at in range(max(len(string) - PIECE, 0) + 1)}) for string in strings}
    lines = _lines_to_read(spark, index_dir, pieces, "search", begins=True)
    # Matches of no length at every place where the string begins, so that overlapping ones count.
    begins = _by_text("search", {string: F.lit(f"(?={re.escape(string)})") for string in strings}).cast("string")
    return lines.where(F.contains("line", "search")).select(
        "search", "file_id", "byte_offset", F.regexp_count("line", begins).cast("long").alias("hits"),
        (F.position("search", "line") - 1).cast("long").alias("first_pos"))
