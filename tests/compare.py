"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "match_docs",
    "match_list_entries",
    "league_docs",
    "player_docs",
    "featured_game_docs",
    "fetch_log",
    "pick_requests",
    "champion_catalog",
    "stat_lines",
    "match_tier_docs",
]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def _key(row):
    return repr(row)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a = sorted((normalize(r) for r in left), key=_key)
    b = sorted((normalize(r) for r in right), key=_key)
    if a == b:
        return True, ""
    sa, sb = set(map(_key, a)), set(map(_key, b))
    only_a = [r for r in a if _key(r) not in sb][:5]
    only_b = [r for r in b if _key(r) not in sa][:5]
    return False, f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"
