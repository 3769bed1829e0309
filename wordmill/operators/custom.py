"""Operators that run user-supplied Python functions.

* :func:`flat_map` turns each row into zero or more rows with a Python
  function applied to Arrow batches of rows, with no shuffle.
* :func:`reduce_groups` hands each key and *all* of its values to a user
  function.  Rows are shuffled and sorted by key, then one ``mapInPandas``
  task walks each partition's keys in order: values stream in Arrow batches,
  so a key holding a tenth of the data never has to fit in memory at once.
* :func:`combine_by_key` folds values per key with an associative and
  commutative binary function.  Like a map-side combiner it folds first inside
  each task (with bounded memory), so only one partial value per key and task
  crosses the shuffle; a hot key then costs one small group of partials.

The built-in operators never go through these; they are for logic Spark's
expressions cannot state.
"""

from functools import reduce
from itertools import chain, groupby
from typing import Any, Callable, Iterable, Iterator, Sequence, Tuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

# Distinct keys one task folds in memory before it flushes its partials.
DEFAULT_COMBINE_KEYS = 200_000


def _field_names(schema) -> list[str]:
    if isinstance(schema, StructType):
        return schema.fieldNames()
    return [part.strip().split()[0] for part in schema.split(",")]


def flat_map(
    df: DataFrame,
    fn: Callable[..., Iterable[tuple]],
    schema: str,
    input_cols: Sequence[str],
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Rows of ``fn(*row[input_cols])`` for every input row, declared by ``schema``.

    Every input row is seen once, repeated rows included, and the emitted rows
    are kept as they are: none is added, dropped or merged.  The rows reach
    Python in Arrow batches (``mapInPandas``), with no shuffle; output is
    flushed every ``rows_per_batch`` rows, so a row that expands a lot does
    not pile up in memory.
    """
    names = _field_names(schema)
    # Input columns get private names so they cannot clash with output names.
    inputs = [f"_flat_map_in_{i}" for i in range(len(input_cols))]

    integral = {n for c, n in zip(input_cols, inputs) if isinstance(df.schema[c].dataType, IntegralType)}

    def as_python(batch: pd.DataFrame, name: str) -> list:
        # Integers arrive as text: pandas would hold a column with nulls as
        # floats, which changes values beyond 2**53.
        values = batch[name]
        if name in integral:
            return [None if pd.isna(v) else int(v) for v in values]
        return values.astype(object).where(values.notna(), None).tolist()

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list = []
        for batch in batches:
            columns = [as_python(batch, n) for n in inputs]
            for values in zip(*columns):
                rows.extend(tuple(out) for out in fn(*values))
                if len(rows) >= rows_per_batch:
                    yield pd.DataFrame.from_records(rows, columns=names)
                    rows = []
        if rows:
            yield pd.DataFrame.from_records(rows, columns=names)

    renamed = df.select(*[
        (F.col(c).cast("string") if n in integral else F.col(c)).alias(n) for c, n in zip(input_cols, inputs)])
    return renamed.mapInPandas(expand, schema)


def _run_starts(keys: pd.Series) -> np.ndarray:
    """Positions where a new run of equal keys begins (NaN equals NaN)."""
    prev = keys.shift()
    change = ~(keys.eq(prev) | (keys.isna() & prev.isna()))
    change.iloc[0] = True
    return np.flatnonzero(change.to_numpy())


def _key_runs(batches: Iterator[pd.DataFrame], key_col: str) -> Iterator[Tuple[int, Any, pd.DataFrame]]:
    """``(run, key, piece)`` for each run of equal keys in key-sorted batches.

    ``run`` numbers the runs of the whole stream; a run that continues into
    the next batch keeps its number, so the pieces of one key are consecutive
    and share it.  NaN keys are equal to each other, as in Spark's grouping.
    """
    run, last_key, started = -1, None, False
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key_col]
        starts = _run_starts(keys)
        ends = np.append(starts[1:], len(batch))
        for i, (lo, hi) in enumerate(zip(starts, ends)):
            key = keys.iloc[lo]
            same = i == 0 and started and (key == last_key or (key != key and last_key != last_key))
            if not same:
                run += 1
            yield run, key, batch.iloc[lo:hi]
        last_key, started = keys.iloc[-1], True


def _grouped_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """``df`` hash-partitioned by ``key_col`` and sorted by it inside each partition.

    Every key's rows then sit together in one partition, the same layout a
    ``groupBy`` shuffle gives, and are read by one ``mapInPandas`` task as a
    stream of Arrow batches.  The partition count is fixed at the session's
    shuffle partitions: the work per row here is Python, not bytes, so these
    partitions are not merged by adaptive coalescing into a few long tasks.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, F.col(key_col)).sortWithinPartitions(key_col)


def reduce_groups(
    df: DataFrame,
    key_col: str,
    value_col: str,
    fn: Callable[[Any, Iterator[pd.Series]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Rows of ``fn(key, value_batches)`` for each distinct key.

    ``value_batches`` yields the key's values as pandas Series, every value
    exactly once (repeats included) and in no set order.  Integers stay exact:
    a batch with nulls is a nullable ``Int64`` Series.  Rows with a null key are
    not grouped.

    The rows are shuffled by key and sorted within each partition; one Python
    task then walks its keys in order, so the cost per key is one call of
    ``fn``, not one Arrow round trip.  Values stream batch by batch, so a key
    holding a large share of the data never has to fit in memory at once.
    """
    names = _field_names(schema)
    integral = isinstance(df.schema[value_col].dataType, IntegralType)

    def values_of(piece: pd.DataFrame) -> pd.Series:
        values = piece[value_col]
        if integral and piece["_null"].any():
            return values.astype("Int64").mask(piece["_null"])
        return values

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list = []
        for _, group in groupby(_key_runs(batches, key_col), key=lambda piece: piece[0]):
            first = next(group)
            pieces = chain([first], group)
            rows.extend(tuple(r) for r in fn(first[1], (values_of(piece[2]) for piece in pieces)))
            if len(rows) >= rows_per_batch:
                yield pd.DataFrame.from_records(rows, columns=names)
                rows = []
        if rows:
            yield pd.DataFrame.from_records(rows, columns=names)

    present = df.select(key_col, value_col).where(F.col(key_col).isNotNull())
    if integral:
        present = present.select(
            key_col, F.coalesce(value_col, F.lit(0).cast(df.schema[value_col].dataType)).alias(value_col),
            F.col(value_col).isNull().alias("_null"))
    return _grouped_by_key(present, key_col).mapInPandas(reduce_partition, schema)


def _fold(values: pd.Series, fn) -> Any:
    if isinstance(fn, np.ufunc):
        return fn.reduce(values.to_numpy())
    return reduce(fn, values)


def _fold_sorted(frame: pd.DataFrame, key_col: str, value_col: str, fn) -> pd.DataFrame:
    """One row per run of equal keys in ``frame``, its values folded with ``fn``."""
    if isinstance(fn, np.ufunc):
        keys = frame[key_col]
        starts = _run_starts(keys)
        folded = fn.reduceat(frame[value_col].to_numpy(), starts)
        return pd.DataFrame({key_col: keys.iloc[starts].to_numpy(), value_col: folded})
    runs = [(key, piece) for _, key, piece in _key_runs(iter([frame]), key_col)]
    return pd.DataFrame({
        key_col: [key for key, _ in runs],
        value_col: [_fold(piece[value_col], fn) for _, piece in runs],
    })


def combine_by_key(
    df: DataFrame,
    key_col: str,
    value_col: str,
    fn: Callable[[Any, Any], Any],
    value_type: str,
    result_col: str = "total",
    max_keys_in_memory: int = DEFAULT_COMBINE_KEYS,
) -> DataFrame:
    """``(key, result)``: ``fn`` folded over each key's non-null values.

    ``fn`` must be associative and commutative; the result then does not
    depend on partitioning or order.  A numpy ufunc (``np.add``) folds
    vectorized, any other binary function value by value.  Keys whose values
    are all null, and null keys, give no row.

    Each task first folds its own rows per key (at most ``max_keys_in_memory``
    partials held at once), so only partials cross the shuffle; the partials
    are then shuffled by key, sorted, and folded run by run.
    """
    key_type = df.schema[key_col].dataType.simpleString()
    partial_schema = f"{key_col} {key_type}, {result_col} {value_type}"

    def fold_frame(frame: pd.DataFrame) -> pd.DataFrame:
        ordered = frame.sort_values(key_col, kind="stable", na_position="last", ignore_index=True)
        return _fold_sorted(ordered, key_col, value_col, fn)

    def combine_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            if batch.empty:
                continue
            part = fold_frame(batch)
            held.append(part)
            size += len(part)
            if size >= max_keys_in_memory:
                merged = fold_frame(pd.concat(held, ignore_index=True))
                held, size = [merged], len(merged)
                if size >= max_keys_in_memory:
                    yield merged.rename(columns={value_col: result_col})
                    held, size = [], 0
        if held:
            merged = fold_frame(pd.concat(held, ignore_index=True))
            yield merged.rename(columns={value_col: result_col})

    def combine_partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if batch.empty:
                continue
            part = _fold_sorted(batch, key_col, result_col, fn)
            if carry is not None:
                head = part[key_col].iloc[0]
                tail = carry[key_col].iloc[0]
                if head == tail or (head != head and tail != tail):
                    part.iloc[0, 1] = fn(carry[result_col].iloc[0], part[result_col].iloc[0])
                else:
                    yield carry
            if len(part) > 1:
                yield part.iloc[:-1]
            carry = part.iloc[-1:].reset_index(drop=True)
        if carry is not None:
            yield carry

    present = df.select(key_col, F.col(value_col).cast(value_type).alias(value_col)).where(
        F.col(key_col).isNotNull() & F.col(value_col).isNotNull()
    )
    partials = present.mapInPandas(combine_in_task, partial_schema)
    combined = _grouped_by_key(partials, key_col).mapInPandas(combine_partials, partial_schema)
    if key_type in ("float", "double"):
        # pandas-to-Arrow turns a NaN key into null; null keys were dropped
        # above, so every null key here was NaN.
        nan = F.lit(float("nan")).cast(key_type)
        combined = combined.withColumn(key_col, F.coalesce(F.col(key_col), nan))
    return combined
