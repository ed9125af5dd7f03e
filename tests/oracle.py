"""Compare a Spark result with a DuckDB SQL definition over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ["catalogue_responses", "competition_responses", "team_responses", "match_responses",
          "live_messages"]


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(source_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(v) for v in row) for row in cur.fetchall()]


def norm(value):
    """A comparable form of a value from either engine."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return norm(value.item())
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in row) for row in df.collect()]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same(df, source_dir: str, sql: str, float_tol: float = 1e-6):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(source_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        assert _close(a, b, float_tol), (a, b)


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def json_objects(folder, table, text="body", where="status = 200", order="fetched_at, response_id"):
    """Rows whose text is one JSON object, with it, in order."""
    found = duckdb.sql(f"SELECT * FROM '{folder}/{table}.parquet' WHERE {where} ORDER BY {order}")
    for values in found.fetchall():
        row = dict(zip(found.columns, values))
        if row.get("fetched_at"):
            row["fetched_at"] = row["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        try:
            row["doc"] = json.loads(row[text] or "")
        except ValueError:
            continue
        if isinstance(row["doc"], dict):
            yield row
