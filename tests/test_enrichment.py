"""Window and enrichment jobs against their DuckDB SQL."""

from __future__ import annotations

import pytest
from tickweave.plans import enrichment as E


def test_flagship_schema(spark, tiny_dir):
    df = E.enriched_prices(spark, tiny_dir)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("window_start_ws", "timestamp_ntz"),
        ("avg_fx_rate", "double"),
        ("avg_price", "double"),
        ("result", "double"),
    ]


def test_symbol_rows_equal_single_symbol_job(spark, small_dir):
    keyed = E.symbol_enriched_prices(spark, small_dir).where("symbol = 'BTCUSDT'").drop("symbol")
    single = E.enriched_prices(spark, small_dir)
    assert sorted(keyed.collect()) == sorted(single.collect())


def test_minute_counts_are_sums_of_five_second_counts(spark, small_dir):
    from pyspark.sql import functions as F

    five = E.symbol_price_windows(spark, small_dir).groupBy(
        "symbol", F.date_trunc("minute", "window_start").cast("timestamp_ntz").alias("window_start")
    ).agg(F.sum("count").alias("count"))
    minute = E.symbol_minute_windows(spark, small_dir).select("symbol", "window_start", "count")
    assert sorted(five.collect()) == sorted(minute.collect())


@pytest.mark.parametrize("width", [1, 7, 1 << 20])
def test_latest_rates_match_brute_force(spark, width):
    from tickweave.operators import join as J

    # Made-up times before, between, at and long after the rates.
    rates = [(-5, 1.0), (3, 2.0), (4, 3.0), (40, 0.5)]
    times = [-9, -5, -1, 3, 3, 5, 39, 40, 9000]
    got = J.latest_rates(
        spark.createDataFrame([(t,) for t in times], "timez long"), spark.createDataFrame(rates, "timez long, fx_rate double"), width
    )
    expected = {t: max((r for r in rates if r[0] <= t), default=(None, None)) for t in {*times, *(r[0] for r in rates)}}
    assert {r.timez: (r.rate_timez, r.fx_rate) for r in got.collect()} == expected
