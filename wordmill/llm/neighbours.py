"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Vectors are cut in two halves, each half is quantised by a codebook of its own,
and a vector is filed under its pair of centroids.  A query visits the pairs in
order of summed distance, taken from a heap, until they hold enough vectors;
those are scored exactly.  The codebooks grow with the table, so that cells
don't.  Each vector moves once, to its cell; queries are sent to the cells and
stream past the vectors there.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

CENTROIDS = range(8, 1025)  # per half, for small to very large tables
PER_CELL = 4096  # vectors in a cell on average, once the table is large enough
VISITED = 0.75  # share of all vectors that a query's cells hold, at least; less costs recall where vectors hardly cluster
SAMPLE = 10_000  # vectors the codebooks are fitted to, about, and 40 for every centroid of larger ones
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048  # rows scored against each other at once


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        centres = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own square."""
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cut = vectors.shape[1] // 2
    return vectors[:, :cut], vectors[:, cut:]


def cells_to_visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[int]:
    """Pairs of centroids by summed distance until their vectors reach ``wanted``."""
    one, two = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, cells, held = [(first[one[0]] + second[two[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(one[i] * len(two) + two[j])
        if counts[cell]:
            cells.append(cell)
            held += counts[cell]
        if j + 1 < len(two):
            heapq.heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
    return cells


def best_of_cell(ids: np.ndarray, matrix: np.ndarray, asking: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of a cell's vectors for each query, leaving out the query's own."""
    found, asked_by, scores = [], [], []
    vectors = np.stack(asking["vector"])
    for query, vector, row in zip(asking["id"].to_numpy(), vectors, vectors @ matrix.T):
        row[ids == query] = -np.inf
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        close = np.flatnonzero((row >= least - 1e-9 * abs(least)) if least > -np.inf else row > -np.inf)
        # Summed row by row, so that equal vectors score exactly alike.
        exact = (matrix[close] * vector).sum(axis=1)
        best = np.lexsort((ids[close], -exact))[:k]
        found.append(ids[close][best])
        scores.append(exact[best])
        asked_by.append(np.full(len(best), query))
    return pd.DataFrame({"query_id": np.concatenate(asked_by), "id": np.concatenate(found), "score": np.concatenate(scores)})


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, centroids: int | None = None, visited: float = VISITED,
            sample: int = SAMPLE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank`` from 1, the id column and ``score``.

    ``is_query`` picks the queries; all other rows are candidates, and so are
    other queries.  Scores are inner products in double precision of the
    stored vectors, ties go to the smaller id.  A query visits cells with at
    least ``visited`` of all vectors, and all of them where fewer than ``k``
    would be left.  Null, zero and non-finite vectors and null ids take no
    part, nor do vectors whose length is not the commonest.  Repeated rows of
    one id count once.  The codebooks are fitted to about ``sample`` vectors
    chosen by hash, or 40 for each of the ``centroids`` per half if that is
    more; every vector is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    if sizes is None:
        return empty
    width, total = sizes
    rows = rows.where(F.size("vector") == width)

    if centroids is None:
        centroids = min(max(CENTROIDS[0], math.ceil(math.sqrt(total / PER_CELL))), CENTROIDS[-1])
    sample = max(sample, 40 * centroids)
    bins = 1 << 20
    drawn = F.pmod(F.xxhash64("id"), F.lit(bins)) < max(1, min(bins, bins * sample // total))
    drawn_rows = rows.where(drawn).orderBy("id").select("vector").collect() or rows.select("vector").limit(1).collect()
    points = np.array([row.vector for row in drawn_rows])
    books = [_codebook(half, centroids) for half in _halves(points)]

    def file_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                near = [_distances(h, b) for h, b in zip(_halves(np.stack(frame["vector"])), books)]
                frame["cell"] = (near[0].argmin(axis=1) * len(books[1]) + near[1].argmin(axis=1)).astype(np.int32)
                yield frame

    filed = rows.mapInPandas(file_vectors, "id long, vector array<double>, query boolean, cell int")
    counts = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, count in filed.groupBy("cell").count().collect():
        counts[cell] = count
    wanted = max(visited * total, k + 1)

    def plan_visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                near = [_distances(h, b) for h, b in zip(_halves(np.stack(frame["vector"])), books)]
                frame["cell"] = [cells_to_visit(a, b, counts, wanted) for a, b in zip(*near)]
                yield frame[["id", "vector", "cell"]]

    asked = rows.where("query").mapInPandas(plan_visits, "id long, vector array<double>, cell array<int>")
    # Large cells are cut into blocks, so that a task holds one block of vectors at a time, however full a cell is.
    blocks = F.lit([int(-(-c // VECTOR_BLOCK)) or 1 for c in counts])[F.col("cell")]
    stored = filed.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"),
                          F.lit(False).alias("asks"))
    asking = asked.select("id", "vector", F.explode("cell").alias("cell")).select(
        "*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(True).alias("asks"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each block's vectors come first, then the queries."""
        at, held, matrix = None, None, None
        for frame in frames:
            for key, rows in frame.groupby(["cell", "block"], sort=False):
                if key != at:
                    at, held, matrix = key, frame.iloc[:0], None
                asks = rows["asks"].to_numpy()
                if not asks.all():
                    held = pd.concat([held, rows[~asks]]).drop_duplicates("id")
                queries = rows[asks]
                if not len(held) or not len(queries):
                    continue
                if matrix is None:
                    matrix = np.stack(held["vector"])
                for start in range(0, len(queries), QUERY_BLOCK):
                    yield best_of_cell(held["id"].to_numpy(), matrix, queries.iloc[start: start + QUERY_BLOCK], k)

    # A fixed number of partitions: adaptive execution would join them by their size, not by their work.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scored = stored.unionByName(asking).repartition(partitions, "cell", "block").sortWithinPartitions(
        "cell", "block", "asks").mapInPandas(score, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        scored.repartition("query_id").dropDuplicates(["query_id", "id"])
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
