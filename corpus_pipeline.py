"""Prepare a document corpus for training: five filters and transforms, one after another.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is stored before the next stage reads it.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, functions as F

from wordmill.llm import language, mixing, near_duplicates, packing, secret_scan
from wordmill.llm.common import saved
from wordmill.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Set each document's language to the identified one, and drop documents without or outside ``wanted``.

    A document has no language if it has no letter.  By default all others stay.
    """
    judged = language.identify(docs, language.language_samples(docs)).where(F.col("lang_pred") != language.UNDETERMINED)
    if wanted is not None:
        judged = judged.where(F.col("lang_pred").isin(*wanted))
    return judged.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.deduplicated(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials; the documents stay, with their new length."""
    return secret_scan.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeated(mixing.mix(docs)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("secret masking", without_secrets),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
