"""Order-free comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "energy_lines", "point_rows", "fit_runs", "centroid_snapshots", "embeddings", "lineitem",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duck_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()], cols


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()], df.columns


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def coarse(v):
        if isinstance(v, float):
            return float(f"{v:.4g}")
        if isinstance(v, tuple):
            return tuple(coarse(x) for x in v)
        return v
    return repr(tuple(coarse(v) for v in row))


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when equal (floats to a relative 1e-9), else the first differences."""
    s_rows, s_cols = spark_rows(spark_df)
    d_rows, d_cols = duck_rows(sql, data_dir)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    d_rows = [{s: r[d] for s, d in zip(s_cols, d_cols)} for r in d_rows]
    a = sorted((tuple(norm(r[c]) for c in s_cols) for r in s_rows), key=_sort_key)
    b = sorted((tuple(norm(r[c]) for c in s_cols) for r in d_rows), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:limit]
    return f"rows {len(a)} vs {len(b)}; first differing pairs {bad}"
