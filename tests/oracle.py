"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["application", "bureau", "model_scores", "application_lines"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (int, decimal.Decimal)):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    out = []
    for c in row:
        if c[0] == "num":
            out.append((c[0], f"{round(c[1], 6):.6f}"))
        else:
            out.append((c[0], repr(c[1:])))
    return tuple(out)


def compare(spark_df, sql: str, data_dir: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (order ignored, floats close)."""
    lcols = spark_df.columns
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    rcols, raw = duckdb_rows(sql, data_dir)
    if lcols != rcols:
        if sorted(lcols) != sorted(rcols):
            return False, f"columns differ: {lcols} vs {rcols}"
        order = [rcols.index(c) for c in lcols]
        raw = [tuple(r[i] for i in order) for r in raw]
    right = [tuple(_norm(v) for v in r) for r in raw]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first differing row:\n spark  {a}\n duckdb {b}"
    return True, f"{len(left)} rows match"
