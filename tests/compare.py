"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = [
    "signup_log", "course_log", "specialty_log", "word_feed", "measure_feed", "number_feed", "post_feed",
    "quote_feed", "vertex_lines", "edge_lines", "play_log", "pair_requests",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            pass
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm(v) for v in r))
    return rows


def _duck_value(v, type_name: str):
    if isinstance(v, dict) and type_name.upper().startswith("STRUCT"):
        return tuple(_norm(x) for x in v.values())
    return _norm(v)


def duck_rows(con, sql):
    cur = con.execute(sql)
    types = [str(d[1]) for d in cur.description]
    return [tuple(_duck_value(v, t) for v, t in zip(r, types)) for r in cur.fetchall()]


def _round_key(row):
    out = []
    for x in row:
        if isinstance(x, float) and not math.isinf(x):
            out.append((1, repr(round(x, 6))))
        elif x is None:
            out.append((0, ""))
        else:
            out.append((1, repr(x)))
    return tuple(out)


def assert_same(got, want, rel=1e-9):
    """Multiset equality with a relative tolerance for floats."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_round_key)
    w = sorted(want, key=_round_key)
    for a, b in zip(g, w):
        assert _close(a, b, rel), f"row differs: {a} != {b}"
