"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isinf(v) else f"{v:.6e}" if v != 0 else "0", v if math.isinf(v) else 0))
        elif v is None:
            out.append((0, "", 0))
        else:
            out.append((2, str(v), 0))
    return out


def _same(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows: list, reference_rows: list, columns: list[str]) -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in reference_rows), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != reference {len(right)}"
    unmatched = list(right)
    missing = []
    for row in left:
        for i, cand in enumerate(unmatched):
            if len(cand) == len(row) and all(_same(a, b) for a, b in zip(row, cand)):
                unmatched.pop(i)
                break
        else:
            missing.append(row)
            if len(missing) > 3:
                break
    assert not missing, f"rows without a reference match ({columns}): {missing[:3]}; reference leftovers: {unmatched[:3]}"
