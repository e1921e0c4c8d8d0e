"""Comparing Spark results with DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "title_basics", "title_ratings", "title_principals", "name_basics", "title_akas",
    "job_settings", "delivery_lines",
)


def _connect(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    return _connect(folder).execute(sql).fetchdf()


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(folder).execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(f"{float(v):.9g}")
    except Exception:
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _missing(v) -> bool:
    try:
        return bool(pd.isna(v)) if pd.api.types.is_scalar(v) else False
    except (TypeError, ValueError):
        return False


def frame_rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(None if _missing(v) else v for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same_rows(df, folder: str, sql: str) -> None:
    columns, expected = duckdb_result(folder, sql)
    assert columns == df.columns, (columns, df.columns)
    got = normalized(spark_rows(df))
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
