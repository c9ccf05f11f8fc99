"""Monitoring jobs: exact ones against DuckDB SQL, approximate ones within their bounds."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir
from helpers import assert_same, duck
from tickweave.plans import monitoring as M

CASES = [
    ("feed_watermarks", M.feed_watermarks, M.FEED_WATERMARKS_SQL, ["topic", "partition"]),
    ("late_arrival_counts", M.late_arrival_counts, M.LATE_ARRIVAL_COUNTS_SQL, ["topic", "hour_start"]),
    ("ordering_report", M.ordering_report, M.ORDERING_REPORT_SQL, ["topic", "partition"]),
    ("hourly_feed_health", M.hourly_feed_health, M.HOURLY_FEED_HEALTH_SQL, ["topic", "hour_start"]),
    ("symbol_activity_ranking", M.symbol_activity_ranking, M.SYMBOL_ACTIVITY_RANKING_SQL, ["hour_start", "rank"]),
    ("symbol_hourly_summary", M.symbol_hourly_summary, M.SYMBOL_HOURLY_SUMMARY_SQL, ["symbol", "hour_start"]),
    ("trading_bursts", M.trading_bursts, M.TRADING_BURSTS_SQL, ["symbol", "burst_start"]),
    ("fx_silent_gaps", M.fx_silent_gaps, M.FX_SILENT_GAPS_SQL, ["pair", "silent_from"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_duckdb_sql(spark, name, job, sql, key, folder):
    base = data_dir(folder)
    actual = job(spark, base).toPandas()
    expected = duck(base, sql)
    assert_same(actual, expected[list(actual.columns)], key)


def _rank_bounds(sorted_vals, q, eps=0.01):
    n = len(sorted_vals)
    lo = min(max(math.ceil((q - eps) * n), 1), n)
    hi = min(max(math.ceil((q + eps) * n), 1), n)
    return sorted_vals[lo - 1], sorted_vals[hi - 1]
