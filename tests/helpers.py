"""Comparison of Spark results with DuckDB results of the expected SQL."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = ("wiki_records", "dump_lines", "rank_state", "matrix_problems", "matrix_lines", "hidden_titles", "redirect_records", "chain_lines")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_for(folder: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(folder) / (t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.9e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, duck_rows, columns, rel=1e-9, abs_tol=0.0, sort_by=None):
    """Assert that two row sets are equal as multisets, floats within tolerance."""
    a = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if sort_by is None:
        a.sort(key=_key)
        b.sort(key=_key)
    else:
        a.sort(key=lambda r: _key([r[i] for i in sort_by]))
        b.sort(key=lambda r: _key([r[i] for i in sort_by]))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
