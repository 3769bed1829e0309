"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructField, StructType

from wordmill.session import new_scratch_dir

# A word: a run of characters other than space, tab, LF, VT, FF and CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CELLS_PER_KEY = 16
MOST_CELLS = 1 << 30  # 128 MB; more keys share cells, so more rows are shuffled


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``df`` with each row's 0-based position in ``order`` over all rows.

    Rows are range-partitioned and sorted, so no task sees them all; only one
    row count per partition goes through the driver.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", 33).cast("int")
    counts = ranged.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, total = {}, 0
    for part_id, count in counts:
        starts[part_id] = total
        total += count
    if not starts:
        return ranged.withColumn(name, F.col("_row")).drop("_row")
    start = F.lit([starts.get(i, 0) for i in range(max(starts) + 1)])[part]
    return ranged.withColumn(name, start.cast("long") + F.col("_row").bitwiseAND((1 << 33) - 1)).drop("_row")


def with_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` counts its rows in ``group_size``.

    A group with over a thousandth of the ``total`` rows would weigh on one
    task of a shuffled join.  There are fewer than 1000 of these, so they are
    broadcast.  Keys are not null, and ``groups`` is read several times.
    """
    large = F.col("group_size") * 1000 > total
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(groups.where(~large), key))


def maybe_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_maybe``: false only where ``key`` is not among those of ``wanted``.

    One bit for each hash cell of the wanted keys is broadcast, so long rows
    that a join would drop need not be shuffled for it.  About one other row
    in ``CELLS_PER_KEY`` is true.  ``wanted`` is read twice, so store it first.
    """
    number = wanted.agg(F.approx_count_distinct(key)).first()[0]
    cell = F.pmod(F.xxhash64(key), F.lit(min(number * CELLS_PER_KEY + 1, MOST_CELLS)))
    bucket, bit = F.bitmap_bucket_number(cell).alias("_bucket"), F.bitmap_bit_position(cell)
    cells = wanted.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("_cells"))
    byte = F.conv(F.hex(F.substring("_cells", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_bucket", bucket).join(F.broadcast(cells), "_bucket", "left").withColumn(
        "_maybe", found).drop("_bucket", "_cells")


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``most_bytes`` in each.

    A single longer text stays whole, in a slice of its own.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def with_fields(df: DataFrame, **types: DataType) -> StructType:
    """The schema of ``df`` with further nullable fields."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in types.items())])
