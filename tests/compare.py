"""Compare a Spark result with a DuckDB statement over the same tables, as
multisets of rows, with floating-point values rounded to 9 significant
digits and timestamps taken in UTC."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def _coarse(x):
    if isinstance(x, float) and not math.isinf(x):
        return f"{x:.5g}"
    return x


def key(row):
    return tuple((x is None, str(type(x)), str(_coarse(x))) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _same(r, w):
    return len(r) == len(w) and all(_close(a, b) for a, b in zip(r, w))


def _match(got, want):
    """Multiset equality with floats compared to 1e-9 relative error: rows
    are bucketed by their non-float values, then paired greedily."""
    buckets = {}
    for w in want:
        buckets.setdefault(tuple(x for x in w if not isinstance(x, float)), []).append(w)
    unmatched = []
    for g in got:
        cands = buckets.get(tuple(x for x in g if not isinstance(x, float)), [])
        for i, w in enumerate(cands):
            if _same(g, w):
                cands.pop(i)
                break
        else:
            unmatched.append(g)
    left = [w for ws in buckets.values() for w in ws]
    return unmatched, left


def assert_same_rows(df, con, sql, columns=None):
    columns = columns or df.columns
    got = sorted(rows_of_spark(df, columns), key=key)
    want = sorted(rows_of_sql(con, sql, columns), key=key)
    if len(got) == len(want) and all(_same(g, w) for g, w in zip(got, want)):
        return
    extra, missing = _match(got, want)
    if extra or missing:
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra[:5]}\nmissing: {missing[:5]}")
