"""Window jobs and the enrichment job, in batch.

* ``price_windows`` / ``fx_windows``: the single-feed window jobs, one series.
* ``enriched_prices``: the flagship; trade and FX window means joined on the
  window and multiplied into a converted price.
* ``converted_trades``: every single trade at the latest rate known for its time.
* ``symbol_*`` / ``pair_*``: the same jobs keyed by series, so the whole
  symbol universe is processed at once and spreads across a cluster.

Every job reads the whole archived log.  Defaults are the deployment's:
symbol BTCUSDT, pair USDINR, 5-second windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.functions import decode as D
from tickweave.functions import encode as E
from tickweave.operators import join as J
from tickweave.operators import ticks as K
from tickweave.operators import windows as W
from tickweave.plans.ticks import FX_TICKS_CTE, TRADE_TICKS_CTE
from tickweave.sources.logs import FX_LOG, RECORD_ID, TRADE_LOG, read_log

SYMBOL = "BTCUSDT"
PAIR = "USDINR"
WINDOW_SIZE = W.DEFAULT_SIZE
# The streaming forms of these jobs hold windows open this long past their end.
WATERMARK_DELAY = "5 seconds"


def _trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.trade_ticks(read_log(spark, base_dir, TRADE_LOG), columns=["symbol", "event_time", "price"])


def _rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.fx_ticks(read_log(spark, base_dir, FX_LOG), columns=["pair", "event_time", "fx_rate"])


def symbol_window_stats(spark: SparkSession, base_dir: str, symbol: str = SYMBOL, size: str = WINDOW_SIZE) -> DataFrame:
    """One symbol's trade windows with the window struct (for joins)."""
    return W.price_windows(K.of_series(_trades(spark, base_dir), K.TRADE_SERIES, symbol), size=size)


def pair_window_stats(spark: SparkSession, base_dir: str, pair: str = PAIR, size: str = WINDOW_SIZE) -> DataFrame:
    """One pair's FX windows with the window struct (for joins)."""
    return W.fx_windows(K.of_series(_rates(spark, base_dir), K.FX_SERIES, pair), size=size)


def price_windows(spark: SparkSession, base_dir: str, symbol: str = SYMBOL, size: str = WINDOW_SIZE) -> DataFrame:
    """Mean and count of one symbol's prices per window.

    Columns: window_start, window_end, avg_price, count.
    """
    session.prepare(spark)
    return W.with_bounds(symbol_window_stats(spark, base_dir, symbol, size))


def fx_windows(spark: SparkSession, base_dir: str, pair: str = PAIR, size: str = WINDOW_SIZE) -> DataFrame:
    """Mean and count of one pair's rates per window.

    Columns: window_start, window_end, avg_fx_rate, count.
    """
    session.prepare(spark)
    return W.with_bounds(pair_window_stats(spark, base_dir, pair, size))


def window_join(spark: SparkSession, base_dir: str, symbol: str = SYMBOL, pair: str = PAIR, size: str = WINDOW_SIZE) -> DataFrame:
    """Trade and FX windows joined on the window, before any product.

    Columns: window_start, window_end, avg_price, count_ws, avg_fx_rate, count_fx.
    """
    session.prepare(spark)
    j = J.window_join(symbol_window_stats(spark, base_dir, symbol, size), pair_window_stats(spark, base_dir, pair, size))
    return W.with_bounds(j).select("window_start", "window_end", "avg_price", "count_ws", "avg_fx_rate", "count_fx")


def unmatched_windows(spark: SparkSession, base_dir: str, symbol: str = SYMBOL, pair: str = PAIR, size: str = WINDOW_SIZE) -> DataFrame:
    """Windows present in exactly one input of the window join.

    Columns: side, window_start, window_end, count.
    """
    session.prepare(spark)
    u = J.unmatched(symbol_window_stats(spark, base_dir, symbol, size), pair_window_stats(spark, base_dir, pair, size))
    return W.with_bounds(u).select("side", "window_start", "window_end", "count")


def enriched_prices(
    spark: SparkSession,
    base_dir: str,
    symbol: str = SYMBOL,
    pair: str = PAIR,
    size: str = WINDOW_SIZE,
    watermark_delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """The converted price per window: trade mean times FX mean.

    Columns: window_start_ws, avg_fx_rate, avg_price, result.  In batch every
    window is final, so ``watermark_delay`` only matters to the streaming form
    of this job; it is accepted here so both forms take the same parameters.
    """
    session.prepare(spark)
    del watermark_delay
    j = J.window_join(symbol_window_stats(spark, base_dir, symbol, size), pair_window_stats(spark, base_dir, pair, size))
    return J.convert(j)


def enriched_wire_records(spark: SparkSession, base_dir: str, symbol: str = SYMBOL, pair: str = PAIR) -> DataFrame:
    """Each converted-price row encoded as the enriched sink's JSON message.

    Columns: window_start_ws, message.
    """
    rows = enriched_prices(spark, base_dir, symbol, pair)
    return rows.select("window_start_ws", E.result_message().alias("message"))


def symbol_price_windows(spark: SparkSession, base_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Trade windows of every symbol.

    Columns: symbol, window_start, window_end, avg_price, count.
    """
    session.prepare(spark)
    ticks = _trades(spark, base_dir).where(F.col("symbol").isNotNull())
    return W.with_bounds(W.price_windows(ticks, keys=["symbol"], size=size), keys=["symbol"])


def symbol_minute_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute trade windows of every symbol (same columns as above)."""
    return symbol_price_windows(spark, base_dir, size="60 seconds")


def pair_fx_windows(spark: SparkSession, base_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """FX windows of every currency pair.

    Columns: pair, window_start, window_end, avg_fx_rate, count.
    """
    session.prepare(spark)
    ticks = _rates(spark, base_dir).where(F.col("pair").isNotNull())
    return W.with_bounds(W.fx_windows(ticks, keys=["pair"], size=size), keys=["pair"])


def symbol_enriched_frame(spark: SparkSession, base_dir: str, pair: str = PAIR, size: str = WINDOW_SIZE) -> DataFrame:
    """Every symbol's windows joined with one pair's windows (window struct kept)."""
    ticks = _trades(spark, base_dir).where(F.col("symbol").isNotNull())
    ws = W.price_windows(ticks, keys=["symbol"], size=size)
    return J.window_join(ws, pair_window_stats(spark, base_dir, pair, size))


def symbol_enriched_prices(spark: SparkSession, base_dir: str, pair: str = PAIR, size: str = WINDOW_SIZE) -> DataFrame:
    """Converted prices of every symbol with one pair.

    Columns: symbol, window_start_ws, avg_fx_rate, avg_price, result.
    """
    session.prepare(spark)
    return J.convert(symbol_enriched_frame(spark, base_dir, pair, size), lead=["symbol"])


def symbol_enriched_all_pairs(spark: SparkSession, base_dir: str, size: str = WINDOW_SIZE) -> DataFrame:
    """Every symbol's windows converted with every pair's windows.

    Symbol and pair are unrelated, so each symbol window meets the pair
    windows of the same window: the fan-out per window is bounded by the
    number of currency pairs.

    Columns: symbol, pair, window_start_ws, avg_fx_rate, avg_price, result.
    """
    session.prepare(spark)
    trades = _trades(spark, base_dir).where(F.col("symbol").isNotNull())
    rates = _rates(spark, base_dir).where(F.col("pair").isNotNull())
    ws = W.price_windows(trades, keys=["symbol"], size=size)
    fx = W.fx_windows(rates, keys=["pair"], size=size)
    return J.convert(J.window_join(ws, fx), lead=["symbol", "pair"])


def converted_trades(spark: SparkSession, base_dir: str, pair: str = PAIR) -> DataFrame:
    """Every trade tick converted at the latest rate at or before its event time.

    Trades in stretches without rates are valued too, at the last rate however old.
    Of rates with the same time, the last to arrive counts. Columns: topic,
    partition, offset, symbol, event_time, price, fx_rate, rate_time, converted;
    the last three are null for trades before the first rate.
    """
    session.prepare(spark)
    log = read_log(spark, base_dir, TRADE_LOG)
    trades = K.trade_ticks(log, columns=["symbol", "timez", "event_time", "price"])
    rates = K.of_series(K.fx_ticks(read_log(spark, base_dir, FX_LOG), dedupe=False), K.FX_SERIES, pair)
    rates = rates.where(F.col("fx_rate").isNotNull())
    rates = rates.groupBy("timez").agg(F.max_by("fx_rate", F.struct("arrived", "partition", "offset")).alias("fx_rate"))
    # Only the distinct times are ordered, so copies and hot symbols don't matter there.
    known = J.latest_rates(K.trade_ticks(log, dedupe=False).select("timez"), rates)
    return trades.join(known, "timez", "left").select(
        *RECORD_ID,
        "symbol",
        "event_time",
        "price",
        "fx_rate",
        D.event_time(F.col("rate_timez")).alias("rate_time"),
        (F.col("price") * F.col("fx_rate")).alias("converted"),
    )


# Expected results as DuckDB SQL ------------------------------------------------------
# Independent statements of what the jobs above return (default parameters),
# used by the tests.  Windows are computed by flooring epoch milliseconds.

_WINDOWS_CTE = (
    "WITH"
    + TRADE_TICKS_CTE
    + ","
    + FX_TICKS_CTE
    + """,
tw AS (
  SELECT symbol, timez - ((timez % {ms}) + {ms}) % {ms} AS w, price FROM trade_ticks WHERE symbol IS NOT NULL
),
fw AS (
  SELECT pair, timez - ((timez % {ms}) + {ms}) % {ms} AS w, fx_rate FROM fx_ticks WHERE pair IS NOT NULL
),
sym_w AS (SELECT symbol, w, avg(price) AS avg_price, count(price) AS cnt FROM tw GROUP BY symbol, w),
pair_w AS (SELECT pair, w, avg(fx_rate) AS avg_fx_rate, count(fx_rate) AS cnt FROM fw GROUP BY pair, w)
"""
)
WINDOWS_CTE_5S = _WINDOWS_CTE.format(ms=5000)

PRICE_WINDOWS_SQL = WINDOWS_CTE_5S + """
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 5000) * 1000) AS window_end,
       avg_price, cnt AS count
FROM sym_w WHERE symbol = 'BTCUSDT'"""

FX_WINDOWS_SQL = WINDOWS_CTE_5S + """
SELECT make_timestamp(w * 1000) AS window_start, make_timestamp((w + 5000) * 1000) AS window_end,
       avg_fx_rate, cnt AS count
FROM pair_w WHERE pair = 'USDINR'"""

ENRICHED_PRICES_SQL = WINDOWS_CTE_5S + """
SELECT make_timestamp(s.w * 1000) AS window_start_ws, p.avg_fx_rate, s.avg_price,
       p.avg_fx_rate * s.avg_price AS result
FROM sym_w s JOIN pair_w p ON s.w = p.w
WHERE s.symbol = 'BTCUSDT' AND p.pair = 'USDINR'"""

WINDOW_JOIN_SQL = WINDOWS_CTE_5S + """
SELECT make_timestamp(s.w * 1000) AS window_start, make_timestamp((s.w + 5000) * 1000) AS window_end,
       s.avg_price, s.cnt AS count_ws, p.avg_fx_rate, p.cnt AS count_fx
FROM sym_w s JOIN pair_w p ON s.w = p.w
WHERE s.symbol = 'BTCUSDT' AND p.pair = 'USDINR'"""

UNMATCHED_WINDOWS_SQL = WINDOWS_CTE_5S + """,
s AS (SELECT w, cnt FROM sym_w WHERE symbol = 'BTCUSDT'),
p AS (SELECT w, cnt FROM pair_w WHERE pair = 'USDINR')
SELECT 'trades_only' AS side, make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 5000) * 1000) AS window_end, cnt AS count
FROM s WHERE w NOT IN (SELECT w FROM p)
UNION ALL
SELECT 'fx_only', make_timestamp(w * 1000), make_timestamp((w + 5000) * 1000), cnt
FROM p WHERE w NOT IN (SELECT w FROM s)"""

SYMBOL_PRICE_WINDOWS_SQL = WINDOWS_CTE_5S + """
SELECT symbol, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 5000) * 1000) AS window_end,
       avg_price, cnt AS count
FROM sym_w"""

SYMBOL_MINUTE_WINDOWS_SQL = _WINDOWS_CTE.format(ms=60000) + """
SELECT symbol, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 60000) * 1000) AS window_end,
       avg_price, cnt AS count
FROM sym_w"""

PAIR_FX_WINDOWS_SQL = WINDOWS_CTE_5S + """
SELECT pair, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 5000) * 1000) AS window_end,
       avg_fx_rate, cnt AS count
FROM pair_w"""

SYMBOL_ENRICHED_PRICES_SQL = WINDOWS_CTE_5S + """
SELECT s.symbol, make_timestamp(s.w * 1000) AS window_start_ws, p.avg_fx_rate, s.avg_price,
       p.avg_fx_rate * s.avg_price AS result
FROM sym_w s JOIN pair_w p ON s.w = p.w
WHERE p.pair = 'USDINR'"""

SYMBOL_ENRICHED_ALL_PAIRS_SQL = WINDOWS_CTE_5S + """
SELECT s.symbol, p.pair, make_timestamp(s.w * 1000) AS window_start_ws, p.avg_fx_rate, s.avg_price,
       p.avg_fx_rate * s.avg_price AS result
FROM sym_w s JOIN pair_w p ON s.w = p.w"""

CONVERTED_TRADES_SQL = "WITH" + TRADE_TICKS_CTE + "," + FX_TICKS_CTE + """,
rates AS (
  SELECT event_time, arg_max(fx_rate, (arrived, "partition", "offset")) AS fx_rate
  FROM fx_ticks WHERE pair = 'USDINR' AND fx_rate IS NOT NULL GROUP BY event_time
)
SELECT t.topic, t."partition", t."offset", t.symbol, t.event_time, t.price,
       r.fx_rate, r.event_time AS rate_time, t.price * r.fx_rate AS converted
FROM trade_ticks t ASOF LEFT JOIN rates r ON t.event_time >= r.event_time"""
