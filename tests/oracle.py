"""Compare a Spark result with DuckDB SQL run over the same Parquet tables.

Rows are compared as multisets.  Maps compare as sorted key/value pairs, timestamps as
naive UTC, and doubles with a relative tolerance, so the two engines may differ in row
order and in the last bits of floating-point sums.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

REL_TOL = 1e-6


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_result, oracle_result, limit: int = 5) -> list[str]:
    """Differences between two (columns, rows) results; empty when they agree."""
    s_cols, s_rows = spark_result
    o_cols, o_rows = oracle_result
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in o_cols]:
        problems.append(f"columns differ: {s_cols} vs {o_cols}")
        return problems
    s = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    o = sorted((tuple(_norm(v) for v in r) for r in o_rows), key=_key)
    if len(s) != len(o):
        problems.append(f"row counts differ: spark {len(s)} vs oracle {len(o)}")
        s_set = {repr(_key(r)) for r in s}
        o_set = {repr(_key(r)) for r in o}
        problems += [f"only spark: {r}" for r in s if repr(_key(r)) not in o_set][:limit]
        problems += [f"only oracle: {r}" for r in o if repr(_key(r)) not in s_set][:limit]
        return problems
    for a, b in zip(s, o):
        if not _close(a, b):
            problems.append(f"spark {a} != oracle {b}")
            if len(problems) >= limit:
                break
    return problems
