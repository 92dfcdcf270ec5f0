"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("launches", "rockets", "launch_sites", "satellites", "launch_corrections", "launch_bookings")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def normalize(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_multiset(a, b, digits: int = 6) -> tuple[bool, str]:
    na = sorted(normalize(a, digits), key=_key)
    nb = sorted(normalize(b, digits), key=_key)
    if len(na) != len(nb):
        return False, f"row counts differ: {len(na)} vs {len(nb)}"
    for x, y in zip(na, nb):
        if x != y:
            # tolerate last-digit float noise
            if len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=10 ** -digits))
                for p, q in zip(x, y)
            ):
                continue
            return False, f"first difference: {x} vs {y}"
    return True, ""
