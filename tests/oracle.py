"""Run expected-result SQL in DuckDB and normalise rows of both engines."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

TABLES = [
    "layouts", "schedules", "landed_files", "landed_lines", "comparison_runs", "delta_rows",
    "processed_pairs", "header_samples",
]


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(cols, data):
    return sorted((tuple(norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in data), key=repr)
