"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _fmt(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "<NULL>"
    if isinstance(v, float) and math.isnan(v):
        return "<NULL>"
    if isinstance(v, (decimal.Decimal, float)):
        return f"{float(v):.9g}"
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return str(v)


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = [_fmt(v) for v in out[c].astype(object)]
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    a, b = normalise(got), normalise(want)
    diff = a.merge(b, how="outer", indicator=True)
    assert a.equals(b), diff[diff["_merge"] != "both"].head(10).to_string()
