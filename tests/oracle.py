"""Comparing a Spark result with the same query run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_views(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{base_dir}/{f}'")
    return con


def _text(v) -> str:
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return "None"
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat().replace("T00:00:00", "").replace("T", " ")
    return str(v)


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]").astype(object)
    keys = {c: (df[c].round(6).map(_text) if pd.api.types.is_float_dtype(df[c]) else df[c].map(_text))
            for c in df.columns}
    order = pd.DataFrame(keys).sort_values(list(df.columns)).index
    return df.loc[order].reset_index(drop=True)


def differences(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rtol: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order), else a description."""
    if list(spark_df.columns) != list(sql_df.columns):
        return f"columns {list(spark_df.columns)} vs {list(sql_df.columns)}"
    if len(spark_df) != len(sql_df):
        return f"{len(spark_df)} rows vs {len(sql_df)}"
    a, b = _normalize(spark_df), _normalize(sql_df)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            bad = ~np.isclose(xv, yv, rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            bad = x.map(_text).to_numpy() != y.map(_text).to_numpy()
        if bad.any():
            i = int(np.where(bad)[0][0])
            return f"column {c}, row {i}: {x.iloc[i]!r} vs {y.iloc[i]!r}"
    return None
