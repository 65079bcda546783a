"""Run reference SQL in DuckDB over the landing tables and compare with a Spark result."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb
import pandas as pd

TABLES = ("export_files", "matrix_lines", "label_lines", "orders", "embeddings")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not hasattr(v, "item"):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "ndim") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    def key(r):
        return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in r)

    return sorted(out, key=key)


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_df: pd.DataFrame, ref_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two results with the same columns, ignoring row order."""
    columns = list(spark_df.columns)
    missing = [c for c in columns if c not in ref_df.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a, b = rows(spark_df, columns), rows(ref_df, columns)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} reference {len(b)}")
    for x, y in zip(a, b):
        if not all(close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != reference {y}")
            if len(problems) >= limit:
                break
    return problems
