"""Comparison helpers: Spark results against DuckDB SQL or pandas."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

LOG_TABLES = ["trade_log", "fx_log", "enriched_log", "trade_frames", "group_offsets"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else v.astype("datetime64[ns]")
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "to_datetime64"):
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return np.datetime64(v, "ns")
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9):
    """Same rows, matched by ``key``; doubles compared with a relative tolerance."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    a = {r[: len(key)]: r for r in rows(actual, key + [c for c in cols if c not in key])}
    e = {r[: len(key)]: r for r in rows(expected, key + [c for c in cols if c not in key])}
    assert len(a) == len(actual), "duplicate keys in actual"
    assert len(e) == len(expected), "duplicate keys in expected"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, (f"missing {len(missing)} e.g. {sorted(missing, key=str)[:3]}", f"extra {len(extra)} e.g. {sorted(extra, key=str)[:3]}")
    bad = [(k, a[k], e[k]) for k in e if not all(_close(x, y, rel) for x, y in zip(a[k], e[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
