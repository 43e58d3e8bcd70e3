"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from lastleg.sources.tables import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:030.6f}")
                 for v in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def tolerance(column: str) -> float:
    """Distances rounded to a centimetre may fall to either side; everything else has to be equal."""
    return 0.011 if column.endswith("_m") or "dist" in column else 1e-6


def assert_same(spark_df, con, sql: str, keys):
    """Both sides return the same columns and the same rows, matched on ``keys``."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = [dict(zip(cols, row)) for row in cur.fetchall()]
    got_rows = [r.asDict() for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    exp = _rows(expected, cols)
    got = _rows(got_rows, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    got.sort(key=lambda r: _key([r[i] for i in idx]))
    exp.sort(key=lambda r: _key([r[i] for i in idx]))
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            assert _same(a, b, tolerance(c)), f"{c}: spark={a!r} sql={b!r}\nrow spark={g}\nrow sql={e}"
