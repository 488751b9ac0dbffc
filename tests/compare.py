"""Helpers to compare Spark results with DuckDB statements as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from fleetlens.schemas import TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def _coarse(x):
    if x is None:
        return (True, "")
    if x[0] == "f":
        return (False, f"{x[1]:.6g}")
    if x[0] == "l":
        return (False, repr(tuple(_coarse(y) for y in x[1])))
    return (False, repr(x))


def _key(row):
    return tuple(_coarse(x) for x in row)


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "f" and b[0] in ("f", "i"):
        return math.isclose(a[1], float(b[1]), rel_tol=rel, abs_tol=1e-9)
    if b[0] == "f" and a[0] == "i":
        return math.isclose(float(a[1]), b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> None:
    left = sorted((tuple(None if x is None else _norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(None if x is None else _norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if len(a) != len(b) or not all(close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
