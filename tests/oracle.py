"""Helpers that compare a Spark result with SQL run in DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``tables_dir``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canonical(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(None if (v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA) else v for v in row)
            for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    """``spark_df`` and ``sql`` give the same columns and the same rows."""
    expected = duckdb_over(tables_dir).execute(sql).fetchdf()
    actual = spark_rows(spark_df)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if ordered:
        exp_rows = [tuple(r) for r in expected.itertuples(index=False, name=None)]
        act_rows = [tuple(r) for r in actual.itertuples(index=False, name=None)]
        assert act_rows == exp_rows
    else:
        assert _canonical(actual) == _canonical(expected)
