"""Mix sources to target weights by repeating documents.

Words are summed per source, targets follow from the weights, and a source's
repetition rate is its target over its size.  Every document is emitted
``floor(rate)`` times, plus one copy with a probability equal to the fraction.

The random draw is the document's place on its source's hash line, measured in
words.  So each document's chance is the fraction, as with independent draws,
but the words taken come within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from wordmill.llm.common import WORD_PATTERN, numbered, saved

HASH_BINS = 4096  # steps of a source's hash line


def word_total(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``weight`` and ``target``.

    Weights repeat over the sources in code point order, null last.  The
    targets share ``share`` times all words by weight.  None may be over
    ``most`` times its source; the excess is shared again until none is.
    """
    ranked = numbered(sources, F.col("source").asc_nulls_last(), name="place")
    ranked = ranked.withColumn("weight", F.lit([float(w) for w in weights])[(F.col("place") % len(weights)).cast("int")])
    cap = F.col("source_size") * most
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:  # each round fills at least one more source, or ends
        above = cap <= F.col("weight") * level
        row = ranked.agg(
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(above, 1)),
        ).first()
        if row[2] == full or not row[1]:
            break
        full = row[2]
        level = (total - row[0]) / row[1]
    return ranked.withColumn("target", F.least(cap, F.col("weight") * level)).drop("place")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The id column, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of each document.

    ``row`` holds the document's own columns, for :func:`repeated`.

    ``size`` counts words.  Null sources form one source.  A document without
    words has size 0 and moves no total; so has a source without words, whose
    target is 0.  Reruns give the same copies, since the draw hashes the id.
    Rows with equal ids share their draw.  An empty table gives no rows.
    """
    point = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(HASH_BINS)).cast("int")
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_total(F.col(text_col)).alias("size"),
        F.struct(*(F.col(c) for c in docs.columns)).alias("row"),
    ).withColumn("bin", point)
    # At most HASH_BINS rows a source, whatever its number of documents.
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(
        bins.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate).cast("int")).withColumn("fraction", rate - F.floor(rate))
    # The cut on the hash line that comes nearest to the fraction of the words.
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    line = bins.withColumn("upto", upto).alias("b")
    wanted = F.col("fraction") * F.col("source_size")
    cuts = (
        line.join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
        .groupBy("t.source", "source_size", "target", "whole", "weight")
        .agg(F.min_by("bin", F.struct(F.abs(F.col("upto") - wanted), "bin")).alias("cut"),
             F.min(F.abs(F.col("upto") - wanted)).alias("off"), F.first(wanted).alias("wanted"))
        .withColumn("cut", F.when(F.col("off") < F.col("wanted"), F.col("cut")).otherwise(-1))
    )
    # Stored, so that Spark knows their size and moves them to the documents rather than the reverse.
    cuts = saved(cuts.select("source", "source_size", "target", "whole", "cut"), "source-cuts")
    return (
        sized.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select(F.col("id").alias(id_col), "d.source", "size", "source_size", "target",
                (F.col("whole") + (F.col("bin") <= F.col("cut")).cast("int")).alias("copies"), "row")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed rows themselves: each document as often as ``copies`` says."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return mixed.where("copies > 0").select("row", copies.alias("copy")).select("row.*")
