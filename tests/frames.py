"""Comparing result tables as multisets of rows, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("meter_records", "meter_samples", "feed_archive", "city_zones")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (int, bool, str, dt.date)):
        return v if not isinstance(v, dt.date) or isinstance(v, dt.datetime) else v.isoformat()
    return v


def rows_of(records: list[tuple], digits: int = 12) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns=None) -> list[tuple]:
    rel = con.sql(sql)
    cols = columns or rel.columns
    return [tuple(r) for r in rel.select(*[f'"{c}"' for c in cols]).fetchall()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}"


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Multiset equality with floats compared within a relative tolerance."""
    if len(a) != len(b):
        return False
    return all(_close(x, y, rel) for x, y in zip(fa_sorted(a), fa_sorted(b)))


def fa_sorted(rows: list[tuple]) -> list[tuple]:
    """Rows normalized at full precision, ordered by a coarse (5-digit) key."""
    coarse = [tuple(_norm(v, 5) for v in r) for r in rows]
    fine = [tuple(_norm(v, 17) for v in r) for r in rows]
    order = sorted(range(len(rows)), key=lambda i: (tuple((x is None, str(x)) for x in coarse[i]),
                                                    tuple((x is None, str(x)) for x in fine[i])))
    return [fine[i] for i in order]
