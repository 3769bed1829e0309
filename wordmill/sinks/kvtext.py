"""Key/value text output: ``key<TAB>value<LF>`` lines in sorted part files.

The writer is *write-once* and *atomic*:

* it refuses an output folder that already exists (``PATH_ALREADY_EXISTS``);
* Spark tasks write into a hidden sibling folder (its name starts with ``_``
  so readers of the parent skip it), and only after the job commits, with
  its ``_SUCCESS`` marker, is that folder renamed to the output name.

So the output folder appears complete or not at all.  A stopped run leaves at
most a hidden attempt folder and never a partial output; running again simply
writes a new attempt.

Lines have no header, quoting or escaping.  Keys are sorted by their unsigned
UTF-8 bytes: ``repartitionByRange`` gives each part file a contiguous key
range and ``sortWithinPartitions`` orders each file, so the lines ascend
across files in name order, and the sort runs in parallel however many files
are asked for.

Text readers take U+FEFF at the start of a file for a byte-order mark and drop
it.  A file whose first key starts with that character therefore gets a mark of
its own in front, so that the key is read back whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.kvlines import key_before_last_tab, value_after_last_tab
from wordmill.sinks import fs

BYTE_ORDER_MARK = "\ufeff"


def kv_lines(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """One ``value`` string per row: ``key<TAB>value``.

    A null key or value, or a key holding CR or LF, fails the job rather than
    writing a line that could not be read back as one record.
    """
    key = F.col(key_col)
    value = F.col(value_col)
    checked_key = (
        F.when(key.isNull(), F.raise_error(F.lit(f"null {key_col} cannot be written")))
        .when(key.rlike("[\r\n]"), F.raise_error(F.concat(F.lit(f"{key_col} holds CR or LF: "), key)))
        .otherwise(key)
    )
    checked_value = F.when(value.isNull(), F.raise_error(F.lit(f"null {value_col} cannot be written"))).otherwise(
        value.cast("string")
    )
    return df.select(F.concat(checked_key, F.lit("\t"), checked_value).alias("value"))


def write_kv_text(
    df: DataFrame,
    output_dir: str,
    key_col: str = "word",
    value_col: str = "cnt",
    num_files: int = 1,
) -> str:
    """Write ``df`` as sorted ``key<TAB>value`` files into the new folder ``output_dir``.

    Returns the output folder.  Raises :class:`~wordmill.sinks.fs.OutputExistsError`
    when the folder already exists, before any work is done.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    spark = df.sparkSession
    output_dir = output_dir.rstrip("/")
    if fs.exists(spark, output_dir):
        raise fs.OutputExistsError(output_dir)
    parent, name = fs.parent_and_name(output_dir)
    attempt = f"{parent}/_{name}.attempt-{uuid.uuid4().hex}"
    ordered = (
        df.select(key_col, value_col)
        .repartitionByRange(num_files, F.col(key_col))
        .sortWithinPartitions(F.col(key_col))
    )
    is_first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # of its file
    mark = F.when(is_first & F.col("value").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK).otherwise("")
    lines = kv_lines(ordered, key_col, value_col).select(F.concat(mark, "value").alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\n").text(attempt)
    if fs.exists(spark, output_dir) or not fs.rename(spark, attempt, output_dir):
        raise fs.OutputExistsError(output_dir)
    return output_dir


def read_kv_text(
    spark: SparkSession,
    paths: str | list[str],
    key_col: str = "word",
    value_col: str = "cnt",
) -> DataFrame:
    """Read ``key<TAB>value`` lines back: split at the last tab, value as 64-bit.

    The inverse of :func:`write_kv_text`; files whose names start with ``_`` or
    ``.`` (markers, attempts) are not read.
    """
    lines = spark.read.text(paths if isinstance(paths, list) else [paths])
    return lines.select(
        key_before_last_tab("value").alias(key_col),
        value_after_last_tab("value").try_cast("bigint").alias(value_col),
    )


def is_committed(spark: SparkSession, output_dir: str) -> bool:
    """Whether ``output_dir`` holds the ``_SUCCESS`` marker of a finished write."""
    return fs.exists(spark, f"{output_dir.rstrip('/')}/_SUCCESS")
