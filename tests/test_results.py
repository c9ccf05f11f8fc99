"""Enriched-topic jobs against DuckDB SQL, plus strict-decoding failures."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from conftest import data_dir
from helpers import assert_same, duck
from tickweave.plans import results as R

CASES = [
    ("enriched_scan", R.enriched_scan, R.ENRICHED_SCAN_SQL, ["topic", "partition", "offset"]),
    ("chart_latest_points", R.chart_latest_points, R.CHART_LATEST_POINTS_SQL, ["position"]),
    ("latest_points_per_symbol", R.latest_points_per_symbol, R.LATEST_POINTS_PER_SYMBOL_SQL, ["symbol", "position"]),
    ("enriched_window_gaps", R.enriched_window_gaps, R.ENRICHED_WINDOW_GAPS_SQL, ["symbol", "gap_start"]),
    ("enriched_relaunch_duplicates", R.enriched_relaunch_duplicates, R.ENRICHED_RELAUNCH_DUPLICATES_SQL, ["symbol", "window_start_ws"]),
    ("enriched_reconciliation", R.enriched_reconciliation, R.ENRICHED_RECONCILIATION_SQL, ["symbol", "window_start_ws"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_duckdb_sql(spark, name, job, sql, key, folder):
    base = data_dir(folder)
    actual = job(spark, base).toPandas()
    expected = duck(base, sql)
    assert_same(actual, expected[list(actual.columns)], key)


@pytest.mark.parametrize("job", [c[1] for c in CASES], ids=[c[0] for c in CASES])
def test_odd_copy_with_null_values_fails(spark, job):
    # The odd copy holds enriched records whose value is null: strict decoding rejects the whole job.
    with pytest.raises(Exception, match="undecodable enriched record"):
        job(spark, data_dir("odd")).collect()


def _write_enriched(folder, messages):
    # Made-up enriched records for the test: (key, value) pairs at increasing offsets.
    t0 = dt.datetime(2026, 3, 2, 9, 0, 0, tzinfo=dt.timezone.utc)
    pdf = pd.DataFrame(
        {
            "key": [k.encode() if k is not None else None for k, _ in messages],
            "value": [v.encode() if v is not None else None for _, v in messages],
            "topic": "mkt.enriched.v1",
            "partition": pd.array([0] * len(messages), dtype="int32"),
            "offset": pd.array(range(100, 100 + len(messages)), dtype="int64"),
            "timestamp": [t0 + dt.timedelta(seconds=i) for i in range(len(messages))],
            "timestampType": pd.array([0] * len(messages), dtype="int32"),
        }
    )
    os.makedirs(folder, exist_ok=True)
    pdf.to_parquet(os.path.join(folder, "enriched_log.parquet"), index=False, coerce_timestamps="us")


GOOD = '{"window_start_ws":"2026-03-02 09:00:10","avg_fx_rate":85.5,"avg_price":1.5E4,"result":1282500.0}'


@pytest.mark.parametrize(
    "bad",
    [
        '{"window_start_ws":"2026-03-02 09:00:10","avg_fx_rate":"85.5","avg_price":1.0,"result":1.0}',
        '{"window_start_ws":"2026-03-02T09:00:10","avg_fx_rate":85.5,"avg_price":1.0,"result":1.0}',
        '{"window_start_ws":"2026-03-02 09:00:10","avg_fx_rate":NaN}',
        '{"window_start_ws":"2026-03-02 09:00',
        "[]",
        "",
        None,
        "{'window_start_ws':'2026-03-02 09:00:10'}",
        GOOD + "}",
        GOOD + " junk }",
    ],
)
def test_chart_fails_on_any_bad_record(spark, tmp_path, bad):
    folder = str(tmp_path / "enriched")
    # The malformed record belongs to another symbol: it must still fail the job.
    _write_enriched(folder, [("BTCUSDT", GOOD), ("ETHUSDT", bad), ("BTCUSDT", GOOD)])
    with pytest.raises(Exception, match="undecodable enriched record"):
        R.chart_latest_points(spark, folder).collect()


def test_chart_keeps_repeats_and_nulls(spark, tmp_path):
    folder = str(tmp_path / "enriched_ok")
    null_row = '{"window_start_ws":"2026-03-02 09:00:15","avg_fx_rate":85.5,"avg_price":null,"result":null}'
    msgs = [("btcusdt ", GOOD)] * 22 + [("BTCUSDT", null_row), (None, GOOD), ("ETHUSDT", GOOD)]
    _write_enriched(folder, msgs)
    rows = R.chart_latest_points(spark, folder).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 21))
    assert rows[-1].result is None and rows[0].result == 1282500.0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_price_history_matches_duckdb_sql(spark, folder):
    base = data_dir(folder)
    actual = R.published_price_history(spark, base).toPandas()
    expected = duck(base, R.PUBLISHED_PRICE_HISTORY_SQL)
    assert_same(actual, expected[list(actual.columns)], ["symbol", "window_start_ws", "version"])


def test_price_history_sets_bad_records_aside(spark, tmp_path):
    # Made-up records: a price that is revised, comes back and is repeated, and three that do not decode.
    other = GOOD.replace("1282500.0", "1.0")
    messages = [("A", GOOD), ("A", None), ("a ", GOOD), ("A", other), ("A", "{}x"), (None, GOOD), ("A", GOOD), ("A", GOOD.replace("10\"", "\""))]
    _write_enriched(str(tmp_path), messages)
    table = str(tmp_path / "quarantine")
    got = R.published_price_history(spark, str(tmp_path), table).orderBy("version").collect()
    second = lambda t: t and t.second
    assert [(r.version, r.result, second(r.valid_from), second(r.valid_to), r.records) for r in got] == [
        (1, 1282500.0, 0, 3, 2), (2, 1.0, 3, 6, 1), (3, 1282500.0, 6, None, 1)
    ]
    assert sorted(r.offset for r in spark.read.parquet(table).collect()) == [101, 104, 107]
