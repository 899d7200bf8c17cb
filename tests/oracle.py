"""Compare a Spark DataFrame with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["movie_ratings", "movie_titles", "friend_profiles", "station_readings", "customer_orders",
          "book_lines", "hero_names", "hero_graph"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return (1, v)
    return (1, v)


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NA or v is pd.NaT:
                v = None
            elif isinstance(v, pd.Timestamp) and v == v.normalize():
                v = v.date()
            elif isinstance(v, float) and math.isnan(v):
                v = None
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                v = v.item()
            if hasattr(v, "is_finite"):  # Decimal
                v = float(v)
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """Assert that ``spark_df`` and the SQL give the same rows (as a multiset unless ``ordered``)."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs oracle {len(w)}"
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)
