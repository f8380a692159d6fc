"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark rows."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ["deals", "deal_files", "matrix_cells", "matrix_sizes", "watchlists", "events",
          "lineitem", "embeddings", "pages"]


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.sql(sql)
    return res.columns, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def same_rows(spark_rows, duck, rel=1e-9, abs_tol=1e-9):
    """Assert two row lists are equal as multisets, floats within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                assert u == v, (x, y)
