"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    """Run DuckDB SQL with every Parquet table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name)
            con.execute(f"CREATE VIEW {name[: -len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= tol or abs(a - b) <= tol * max(abs(a), abs(b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if not isinstance(a, dt.datetime) or not isinstance(b, dt.datetime):
            # A DATE read back through pandas arrives as a midnight timestamp.
            a = a.date() if isinstance(a, dt.datetime) else a
            b = b.date() if isinstance(b, dt.datetime) else b
        return a == b
    return a == b


def rows_of(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict(recursive=False).items()} for r in df.collect()]


def assert_matches(spark_df, sql: str, folder: str, key: list[str], tol: float = 1e-9) -> int:
    """Same columns, same number of rows, and row-by-row equal values when sorted by ``key``."""
    got = rows_of(spark_df)
    want_pdf = run_sql(sql, folder)
    want = [{k: _norm(v) for k, v in r.items()} for r in want_pdf.to_dict("records")]
    assert list(spark_df.columns) == list(want_pdf.columns), (spark_df.columns, list(want_pdf.columns))
    assert len(got) == len(want), (len(got), len(want))

    def text(v):
        # Dates may arrive as midnight timestamps from pandas: order them by their day.
        if isinstance(v, dt.datetime) and v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat() if isinstance(v, dt.date) else str(v)

    def sort_key(r):
        return tuple((r[k] is not None, text(r[k])) for k in key)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        for c in spark_df.columns:
            assert _close(g[c], w[c], tol), (c, g, w)
    return len(got)
