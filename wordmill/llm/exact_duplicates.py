"""Find texts that occur more than once, shuffling only rows that may be repeats.

The first pass reduces every text to its SHA-256 digest and counts the digests
in a Bloom filter that tells cells hit once from cells hit again.  A text that
occurs twice has hit all of its cells twice.  The second pass asks the filter:
rows with a cell hit only once are unique and pass straight through; the rest,
the repeats and about one unique row in 200, are grouped by digest.  So errors
of the filter cost time, never results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from wordmill.llm.common import saved, text_slices, with_groups

CELLS_PER_ROW = 16
HASHES = 3
BLOCK = 1 << 16  # cells of one block; all cells of a digest lie in one
SLICE_BLOCKS = 1 << 14  # blocks that one pass holds: 128 MB, enough for 67 million rows
_SORTED_AT_ONCE = 1 << 20  # digests of which a task keeps the cells in memory


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and ``digest`` of each text with A-Z lower-cased; null counts as empty."""
    schema = StructType([docs.schema[id_col], StructField("digest", BinaryType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            texts = pc.ascii_lower(batch.column(text_col)).cast(pa.binary()).fill_null(b"")
            digests = [hashlib.sha256(text.as_buffer()).digest() for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(digests, pa.binary())], ["id", "digest"])

    return docs.select(id_col, text_col).mapInArrow(digest, schema)


def _places(digests: pa.Array, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each digest's block, and its cells within it; digests ascend with their blocks."""
    raw = np.frombuffer(b"".join(digests.to_pylist()), np.uint8).reshape(-1, 32)
    block = (raw[:, :4].copy().view(">u4")[:, 0].astype(np.uint64) * np.uint64(blocks)) >> np.uint64(32)
    return block.astype(np.int64), raw[:, 8:8 + 2 * HASHES].copy().view(np.uint16)


def repeated_cells(digests: DataFrame, blocks: int) -> DataFrame:
    """``(block, bits)``: which cells of each block are hit more than once."""

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The cells that this task's digests hit, each at most twice."""
        held, rows = [], 0

        def sent() -> pa.RecordBatch:
            cells = np.sort(np.concatenate(held))
            cells = cells[np.r_[True, True, cells[2:] != cells[:-2]][:len(cells)]]
            of = cells >> 16
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            parts = np.split((cells & (BLOCK - 1)).astype(np.uint16), starts[1:])
            return pa.RecordBatch.from_arrays(
                [pa.array(of[starts]), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "cells"])

        for batch in batches:
            if batch.num_rows:
                block, cells = _places(batch.column("digest"), blocks)
                # A cell that one digest hits with two of its hashes is hit once by it.
                cells = np.sort(cells, axis=1)
                fresh = np.c_[np.ones(len(cells), bool), cells[:, 1:] != cells[:, :-1]]
                held.append(((block[:, None] << 16) | cells)[fresh])
                rows += batch.num_rows
            if rows >= _SORTED_AT_ONCE:
                yield sent()
                held, rows = [], 0
        if held:
            yield sent()

    def merged(hits_of_block: pa.Table) -> pa.Table:
        cells = np.frombuffer(b"".join(hits_of_block.column("cells").to_pylist()), np.uint16)
        bits = np.packbits(np.bincount(cells, minlength=BLOCK) > 1)
        return pa.table({"block": hits_of_block.column("block")[:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    return digests.select("digest").mapInArrow(hits, "block long, cells binary").groupBy("block").applyInArrow(
        merged, "block long, bits binary")


def maybe_repeated(digests: DataFrame, rows: int) -> DataFrame:
    """``digests`` with ``again``: false only where no other row has the same digest.

    The filter grows with the table.  One pass holds a slice of bounded size
    and judges the digests that fall into it, so a larger table takes more
    passes, not more memory.
    """
    spark = digests.sparkSession
    blocks = -(-rows * CELLS_PER_ROW // BLOCK) or 1
    cells = saved(repeated_cells(digests, blocks), "repeated-cells")
    schema = StructType([*digests.schema.fields, StructField("again", BooleanType())])
    judged = []
    for first in range(0, blocks, SLICE_BLOCKS):
        upto = min(first + SLICE_BLOCKS, blocks)
        bits = np.zeros((upto - first, BLOCK // 8), np.uint8)
        for block, packed in cells.where(F.col("block").between(first, upto - 1)).toLocalIterator():
            bits[block - first] = np.frombuffer(packed, np.uint8)
        held = spark.sparkContext.broadcast(bits)

        def judge(batches: Iterator[pa.RecordBatch], held=held, first=first) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    block, cell = _places(batch.column("digest"), blocks)
                    bit = held.value[(block - first)[:, None], cell >> 3] >> (7 - (cell & 7)) & 1
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bit.all(axis=1))], schema.names)

        # The first digest of a block is where its share of the 32-bit prefixes starts.
        starts = [-(-(edge << 32) // blocks) for edge in (first, upto)]
        part = digests.where(F.col("digest") >= F.lit(starts[0].to_bytes(4, "big")))
        if upto < blocks:
            part = part.where(F.col("digest") < F.lit(starts[1].to_bytes(4, "big")))
        judged.append(saved(part.mapInArrow(judge, schema), "judged-digests"))
        held.destroy()
    out = judged[0]
    for part in judged[1:]:
        out = out.unionAll(part)
    return out


def group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of every row.

    Texts are equal when they are identical after lower-casing A-Z; null and
    empty texts are equal.  Of equal texts the row with the largest id stays;
    a null id is below all others.  Rows that also share their id are kept or
    dropped together.  Other columns play no part, and an empty table gives no
    rows.
    """
    digests = saved(text_digests(docs, id_col, text_col).sortWithinPartitions("digest"), "digests")
    rows = digests.count()
    judged = maybe_repeated(digests, rows)
    once = judged.where("not again").select(
        id_col, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    again = judged.where("again").drop("again")
    groups = saved(again.groupBy("digest").agg(
        F.max(id_col).alias("keep_id"), F.count("*").alias("group_size")), "equal-texts")
    found = with_groups(again, groups, "digest", rows)
    return once.unionAll(found.select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def deduplicated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`group` does not keep; rows without an id stay."""
    dropped = saved(group(docs, id_col, text_col).where("not kept").select(id_col), "dropped-copies")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
