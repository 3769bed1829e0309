"""Ranked search over documents by the words of a query, from a stored index.

For every document the index keeps its text and a sketch: its terms are hashed
into cells, and each cell keeps the largest count among its terms.  Looking up
a query's terms in the sketch therefore gives an upper bound of the document's
score.  A batch of queries is bounded for many documents at once; documents are
then scored exactly in falling order of their bounds, until no bound reaches a
query's tenth best score.  Most texts are never split into terms again, and
the results are those of scoring every document.

A sketch grows with its document, so long documents keep tight bounds too.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from pyspark.sql.window import Window

from wordmill.llm.common import text_slices
from wordmill.sinks import fs

# ASCII letters and digits and all other characters from U+0080 on, as UTF-8.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
CELLS_PER_TERM = 4
MANY = 255  # a cell's largest count; it stands for any number from there on
MOST = 10 ** 6  # no term frequency weighs more
QUERIES_AT_ONCE = 256
_DOCS_AT_ONCE = 256  # documents of which a task looks up all query terms together
_TERMS_HELD = 1 << 20  # terms that a task counts before it sends them on
_NO_ID = np.iinfo(np.int64).max


def _lowered(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts).cast(pa.binary()).fill_null(b"")


def _sketch(counts: Counter) -> bytes:
    cells = np.zeros(1 << max(4, (CELLS_PER_TERM * len(counts) - 1).bit_length()), np.uint8)
    if counts:
        tf = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), MANY)
        cell = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) & (len(cells) - 1)
        rising = np.argsort(tf)  # of terms that share a cell the most frequent is written last
        cells[cell[rising]] = tf[rising]
    return cells.tobytes()


def write_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index ``docs`` (an integer id and a text) into the new folder ``folder``.

    Null and empty texts have no terms and are never found.  Other columns are
    not stored.
    """
    if fs.exists(docs.sparkSession, folder):
        raise fs.OutputExistsError(folder)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts = [Counter(TERM.findall(text.as_buffer())) for text in _lowered(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.total() for c in counts], pa.int64()), pa.array(map(_sketch, counts), pa.binary())],
                ["id", "text", "terms", "sketch"])

    def held_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["term", "docs"])

        held = Counter()
        for batch in text_slices(batches, "text"):
            for text in _lowered(batch.column("text")):
                held.update(set(TERM.findall(text.as_buffer())))
                if len(held) > _TERMS_HELD:
                    yield sent()
                    held.clear()
        yield sent()

    schema = StructType([*docs.schema.fields, StructField("terms", LongType()), StructField("sketch", BinaryType())])
    docs.mapInArrow(sketched, schema).write.parquet(f"{folder}/documents")
    docs.select("text").mapInArrow(held_by, "term binary, docs long").groupBy("term").agg(
        F.sum("docs").alias("docs")).write.parquet(f"{folder}/terms")


class _Best:
    """The best documents found so far for each of several queries."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), _NO_ID)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each query and a column for each id."""
        scores = np.concatenate([self.scores, scores], axis=1)
        ids = np.concatenate([self.ids, np.broadcast_to(ids, (len(scores), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def needed(self) -> np.ndarray:
        """The score from which on a document may still be among the best; one equal to the last may win by its id."""
        return np.maximum(self.scores[:, -1], 1)


def _impact(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much ``tf`` occurrences weigh in a document of that relative length."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def _searcher(held, total_docs: int, total_terms: int, k: int):
    """A task's search: its best ``k`` documents for every query, as ``query``, ``id`` and ``score``."""

    def bounds(sketches: pa.Array, length: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = np.frombuffer(sketches.buffers()[1], np.int32)[sketches.offset:][:len(sketches) + 1].astype(np.int64)
        cells = np.frombuffer(sketches.buffers()[2], np.uint8)
        out = np.empty((len(sketches), weights.shape[1]))
        impacts = _impact(np.arange(MANY + 1), length[:, None])
        impacts[:, MANY] = MOST
        for a in range(0, len(sketches), _DOCS_AT_ONCE):
            part = slice(a, a + _DOCS_AT_ONCE)
            start, size = starts[:-1][part, None], np.diff(starts)[part, None]
            most = cells[start + (hashes & (size - 1))]
            out[part] = np.take_along_axis(impacts[part], most.astype(np.intp), 1).astype(float) @ weights
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = held.value
        hashes = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
        best = _Best(weights.shape[1], k)
        for batch in text_slices(batches, "text"):
            length = np.array([25 + 75 * n * total_docs // total_terms for n in batch.column("terms").to_pylist()])
            ids = batch.column("id").fill_null(_NO_ID).to_numpy()
            texts = _lowered(batch.column("text"))
            bound = bounds(batch.column("sketch"), length, hashes, weights)
            while True:
                open_ = np.where(bound >= best.needed(), bound, 0)
                # The next documents of every query, in falling order of their bounds.
                first = np.argpartition(-open_, min(k, len(open_)) - 1, axis=0)[:k]
                chosen = np.unique(first[np.take_along_axis(open_, first, 0) > 0])
                if not len(chosen):
                    break
                tf = np.zeros((len(chosen), len(vocabulary)), np.int64)
                for row, doc in zip(tf, chosen):
                    for term, count in Counter(TERM.findall(texts[int(doc)].as_buffer())).items():
                        if (at := vocabulary.get(term)) is not None:
                            row[at] = count
                exact = _impact(tf, length[chosen, None]).astype(float) @ weights
                best.add(ids[chosen], exact.T.astype(np.int64))
                bound[chosen] = 0
        query, place = np.nonzero(best.scores)
        found = best.ids[query, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(found, mask=found == _NO_ID), pa.array(best.scores[query, place])], ["query", "id", "score"])

    return search


def search(spark: SparkSession, folder: str, queries: DataFrame, k: int = 10, query_id: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: its id, ``rank`` (from 1), ``doc_id`` and ``score``.

    A query's score is the sum over its terms, repeats included, of the term's
    rarity times its impact in the document.  Equal scores rank by ascending
    id, null last.  Every row of ``queries`` is a query of its own, also when
    ids repeat.  A query without terms, or whose terms occur nowhere, has no
    rows; documents may repeat if the index holds repeated rows.

    Queries are taken in blocks of 256, each of which reads the index once.
    """
    docs, terms = spark.read.parquet(f"{folder}/documents"), spark.read.parquet(f"{folder}/terms")
    total_docs, total_terms = docs.agg(F.count_if(F.col("terms") > 0), F.sum("terms")).first()
    found = queries.limit(0).select(query_id, *(F.lit(0).cast(kind).alias(name) for name, kind in (
        ("rank", "int"), ("doc_id", "long"), ("score", "long"))))
    asked = queries.select(F.col(query_id).alias("id"), F.encode(text_col, "utf-8").alias("text")).toLocalIterator()
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    while block := list(islice(asked, QUERIES_AT_ONCE)):
        counts = [Counter(TERM.findall(bytes(row.text or b"").lower())) for row in block]
        wanted = spark.createDataFrame([(term,) for term in set().union(*counts)], "term binary")
        held_by = {bytes(row.term): row.docs for row in terms.join(F.broadcast(wanted), "term").collect()}
        if not held_by:
            continue
        vocabulary = {term: at for at, term in enumerate(held_by)}
        weights = np.zeros((len(vocabulary), len(block)))
        for query, terms_asked in enumerate(counts):
            for term, times in terms_asked.items():
                if term in vocabulary:
                    rarity = math.floor(1000 * math.log((2 * total_docs + 2) / (2 * held_by[term] + 1)))
                    weights[vocabulary[term], query] = times * rarity
        held = spark.sparkContext.broadcast((vocabulary, weights))
        rows = docs.mapInArrow(_searcher(held, total_docs, total_terms, k), "query long, id long, score long")
        names = spark.createDataFrame([(at, row.id) for at, row in enumerate(block)], StructType([
            StructField("query", LongType()), StructField(query_id, queries.schema[query_id].dataType)]))
        ranked = rows.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        found = found.unionAll(ranked.join(F.broadcast(names), "query").select(query_id, "rank", F.col("id").alias("doc_id"), "score"))
    return found
