"""Comparison helpers: Spark results against DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

from pyspark.sql import DataFrame


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return json.dumps(row, default=str, sort_keys=True)


def spark_rows(df: DataFrame, json_cols=()):
    out = []
    for r in df.collect():
        d = r.asDict(recursive=False)
        for c in json_cols:
            d[c] = json.loads(d[c]) if d[c] is not None else None
        out.append(tuple(norm(d[c]) for c in df.columns))
    return sorted(out, key=_key)


def duck_rows(con, sql: str, json_cols=()):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        d = dict(zip(cols, r))
        for c in json_cols:
            d[c] = json.loads(d[c]) if d[c] is not None else None
        out.append(tuple(norm(d[c]) for c in cols))
    return cols, sorted(out, key=_key)


def assert_same(df: DataFrame, con, sql: str, json_cols=()):
    cols, expected = duck_rows(con, sql, json_cols)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df, json_cols)
    assert len(got) == len(expected), (len(got), len(expected), got[:5], expected[:5])
    for g, e in zip(got, expected):
        assert g == e, (g, e)


def with_day(sql: str, day: str) -> str:
    return sql.replace(":as_of", f"DATE '{day}'")
