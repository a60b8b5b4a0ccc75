"""Compare a Spark DataFrame with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "imsr_informations", "imsr_structures", "imsr_incidents", "imsr_incident_structures",
    "sit_reports", "sit_structures", "sit_casualties", "sit_codes", "sit_incidents",
    "fips_codes", "feed_records", "archive_exports",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.10e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_df, root: str, sql: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results are equal as multisets)."""
    d_cols, d_rows = duckdb_rows(root, sql)
    s_cols = spark_df.columns
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: spark={s_cols} duckdb={d_cols}")
        return problems
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    d_rows = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} duckdb={len(d_rows)}")
    s_set = {}
    for r in s_rows:
        s_set.setdefault(_key(r), []).append(r)
    unmatched_d = []
    for r in d_rows:
        bucket = s_set.get(_key(r))
        if bucket:
            bucket.pop()
        else:
            unmatched_d.append(r)
    unmatched_s = [r for b in s_set.values() for r in b]
    # Pair the rest with a numeric tolerance.
    still_d = []
    for r in unmatched_d:
        hit = next((i for i, s in enumerate(unmatched_s) if _close(r, s)), None)
        if hit is None:
            still_d.append(r)
        else:
            unmatched_s.pop(hit)
    if still_d or unmatched_s:
        problems.append(f"{len(unmatched_s)} spark-only rows, {len(still_d)} duckdb-only rows")
        for r in unmatched_s[:max_report]:
            problems.append(f"  spark : {r}")
        for r in still_d[:max_report]:
            problems.append(f"  duckdb: {r}")
    return problems
