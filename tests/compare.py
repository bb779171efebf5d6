"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("insert_log", "delete_log", "ingest_lines", "target_log", "field_specs", "probes")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(got, want, rounding=6):
    """Equal as multisets after rounding floats; returns a message or None."""
    def key(row):
        return tuple(_round(x, rounding) for x in row)
    g, w = Counter(map(key, got)), Counter(map(key, want))
    if g == w:
        return None
    extra, missing = g - w, w - g
    return (f"{len(got)} rows vs {len(want)} expected; "
            f"unexpected {list(extra.items())[:3]}; missing {list(missing.items())[:3]}")


def _round(x, d):
    if isinstance(x, float):
        if x == 0.0:
            return 0.0
        # Significant digits, so large magnitudes compare relatively.
        return float(f"{x:.{d + 3}g}")
    if isinstance(x, tuple):
        return tuple(_round(y, d) for y in x)
    return x
