"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[dict]]:
    """Column names and rows (plain Python values) of ``sql`` over the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(value, sort_arrays: bool):
    if isinstance(value, np.ndarray) and value.ndim == 0:
        value = value.item()
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v, sort_arrays)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        items = [_norm(v, sort_arrays) for v in list(value)]
        if sort_arrays:
            items = sorted(items, key=lambda x: (x is None, repr(x)))
        return tuple(items)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, sort_arrays)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    return value


def _close(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=rtol)
    return a == b


def rows_of(df, columns, sort_arrays: set[str]) -> list[tuple]:
    out = []
    for rec in df:
        out.append(tuple(_norm(rec[c], c in sort_arrays) for c in columns))
    return out


def sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else repr(v)) for v in row)


def assert_matches(spark_df, sql: str, base_dir: str, sort_arrays: set[str] | None = None, rtol: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same bag of rows."""
    sort_arrays = sort_arrays or set()
    columns = spark_df.columns
    names, expected = duckdb_rows(sql, base_dir)
    assert names == columns, (names, columns)
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, sort_arrays)
    want = rows_of(expected, columns, sort_arrays)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert _close(g, w, rtol), f"row {g} != expected {w}"
    return len(got)
