"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from returnscope.plans.reference_sql import statement
from returnscope.schemas import RAW_SCHEMAS


def duckdb_rows(base: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{base}/{feed}.parquet')")
    cur = con.execute(statement(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], tol: float = 1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (a, b)
                if x is not None:
                    assert math.isclose(float(x), float(y), abs_tol=tol), (a, b)
            else:
                assert x == y, (a, b)
