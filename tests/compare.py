"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("readings", "maintenance_events", "operator_roster")


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    return v


def _key(x):
    if isinstance(x, float):
        return (False, f"{x:.5e}")
    return (x is None, str(x))


def _sort(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda t: tuple(_key(x) for x in t))


def _equal(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, sql: str, folder: str, columns=None) -> int:
    names, expected = duck(sql, folder)
    columns = list(columns or spark_df.columns)
    idx = [names.index(c) for c in columns]
    e = _sort([tuple(_norm(r[i]) for i in idx) for r in expected])
    a = _sort([tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()])
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _equal(x, y), f"first difference:\n spark {x}\n duck  {y}"
    return len(a)
