"""Result comparison helpers: rows as multisets, floats with a tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def rows_of(df) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def duck_rows(data_dir: str, sql: str, tables) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(_norm(tuple(r)) for r in cur.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark: {only_a}\nonly in SQL: {only_b}"


def _coarse(v):
    if isinstance(v, float) and not math.isinf(v):
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a: Counter, b: Counter) -> bool:
    """Multiset equality with floats compared to a relative tolerance."""
    if sum(a.values()) != sum(b.values()):
        return False
    left = sorted(a.elements(), key=lambda r: repr(_coarse(r)))
    right = sorted(b.elements(), key=lambda r: repr(_coarse(r)))
    return all(_close(x, y) for x, y in zip(left, right))
