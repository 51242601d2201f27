"""Comparing Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb

TABLES = ["report_lines", "report_manifest", "crop_categories", "diesel_prices",
          "price_requests", "explorer_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, folder: str, sql: str, float_tol: float = 1e-9):
    cols, rows = duck(folder, sql)
    assert set(cols) == set(df.columns), (cols, df.columns)
    got = sorted(spark_rows(df, cols), key=_sort_key)
    want = sorted([tuple(_norm(x) for x in r) for r in rows], key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    bad = []
    for g, w in zip(got, want):
        if g != w and not _close(g, w, float_tol):
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def _close(a, b, tol) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(x == y or _close(x, y, tol) for x, y in zip(a, b))
    return a == b
