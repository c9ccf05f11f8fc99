"""Streaming semantics on small made-up feeds fed step by step.

Times are milliseconds after T0 = 2024-01-01 00:00:00 UTC.  Each step appends
one Parquet file to a source folder and the long-running query processes it.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid

import pandas as pd
import pytest

T0 = 1704067200000
_offsets = iter(range(10**6, 10**9))


def write_step(folder, topic, key, measure, ticks):
    """Append made-up tick records ``(ms after T0, value)`` as one file."""
    os.makedirs(folder, exist_ok=True)
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        {
            "key": key.encode(),
            "value": json.dumps({"timez": T0 + ms, measure: v}).encode(),
            "topic": topic,
            "partition": 0,
            "offset": next(_offsets),
            "timestamp": now,
            "timestampType": 0,
        }
        for ms, v in ticks
    ]
    pdf = pd.DataFrame(rows)
    pdf["partition"] = pdf["partition"].astype("int32")
    pdf["timestampType"] = pdf["timestampType"].astype("int32")
    pdf.to_parquet(os.path.join(folder, f"{uuid.uuid4().hex}.parquet"), index=False, coerce_timestamps="us")


def ms(ts):
    return int((ts - dt.datetime(2024, 1, 1)).total_seconds() * 1000)


DEDUPE = True


def _rows(df, key):
    return {tuple(getattr(r, k) for k in key): r for r in df.collect()}


def test_print_sink_shows_every_window_without_the_package_on_executors(tmp_path):
    import subprocess
    import sys

    # The package is loaded from a path that worker processes don't get.
    script = """
import sys, os
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
s = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from tickweave.streaming.sinks import BatchFolderSink
BatchFolderSink(sys.argv[2], print_rows=True)(s.range(30).selectExpr("id", "repeat('x', 40) text"), 0)
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", script, root, str(tmp_path / "sink")], cwd=tmp_path, env=env, capture_output=True, text=True, check=True
    )
    printed = out.stdout + out.stderr  # worker processes share the standard error of the JVM
    assert all(f"{k} | {"x" * 40}" in printed for k in range(30))
