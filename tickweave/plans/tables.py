"""Curated tables kept up to date by merging batches: the decoded tick table
and its date/hour-partitioned export, the keyed enriched table (latest arrival
wins), range backfills of converted prices, the nightly build of all tables from
both feeds, and converted prices that late ticks revise.

Each job writes below the session's checkpoint directory (a fresh folder per
run) unless a table path is given, and returns the table's content.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave import session
from tickweave.operators import join as J
from tickweave.operators import merge as M
from tickweave.operators import results as R
from tickweave.operators import ticks as K
from tickweave.operators import windows as W
from tickweave.plans import enrichment
from tickweave.plans.results import ENRICHED_CTE, latest_per_window
from tickweave.plans.ticks import (
    FX_DECODE_QUARANTINE_SQL,
    FX_TICKS_SQL,
    TICK_DECODE_QUARANTINE_SQL,
    TRADE_TICKS_CTE,
    TRADE_TICKS_SQL,
)
from tickweave.sources.logs import ENRICHED_LOG, FX_LOG, LOG_SCHEMA, TRADE_LOG, read_log

TICK_COLUMNS = ["topic", "partition", "offset", "symbol", "timez", "event_time", "price", "arrived"]
TICK_PARTITIONS = ["event_date", "event_hour"]
RECORD_ID = ["topic", "partition", "offset"]


def with_event_partitions(ticks: DataFrame) -> DataFrame:
    """Add ``event_date`` and ``event_hour`` (UTC) of each tick's event time."""
    return ticks.withColumn("event_date", F.to_date("event_time")).withColumn(
        "event_hour", F.hour("event_time").cast("int")
    )


def merge_ticks(spark: SparkSession, table: str, log_batch: DataFrame) -> None:
    """Decode a batch of trade-topic records and add the new ones to the tick table."""
    ticks = with_event_partitions(K.trade_ticks(log_batch).select(*TICK_COLUMNS))
    M.insert_absent(spark, table, ticks, RECORD_ID, TICK_PARTITIONS)


def tick_schema(spark: SparkSession) -> T.StructType:
    """Schema of the tick table (decoded ticks plus event date and hour)."""
    empty = spark.createDataFrame([], LOG_SCHEMA)
    return with_event_partitions(K.trade_ticks(empty).select(*TICK_COLUMNS)).schema


def read_ticks(spark: SparkSession, table: str) -> DataFrame:
    return M.read_rows(spark, table, tick_schema(spark))


def tick_archive_export(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Decoded trade ticks written to Parquet partitioned by event date and hour.

    Re-running over the same or a larger part of the log keeps each record
    once.  Returns the folder's content.
    """
    session.prepare(spark)
    table = table or session.new_work_dir(spark, "tick_archive")
    merge_ticks(spark, table, read_log(spark, base_dir, TRADE_LOG))
    return read_ticks(spark, table)


def tick_table_merge(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The decoded tick table keyed by record position, after merging the log."""
    return tick_archive_export(spark, base_dir, table).select(*TICK_COLUMNS)


# Keyed enriched table --------------------------------------------------------

ENRICHED_KEY = ["symbol", "window_start_ws"]
ENRICHED_PARTITIONS = ["window_date"]


def _with_window_date(df: DataFrame) -> DataFrame:
    return df.withColumn("window_date", F.to_date("window_start_ws"))


def upsert_enriched(spark: SparkSession, root: str, log_batch: DataFrame) -> None:
    """Merge a batch of enriched-topic records into the table keyed by symbol and window.

    A ledger of seen records (``root/records``) makes the merge idempotent and
    order-independent; the keyed table (``root/table``) holds, for each key,
    the latest record by (timestamp, partition, offset) and the number of
    distinct records seen.  Only the window dates in the batch are rebuilt.
    """
    records = _with_window_date(
        R.decode_results(log_batch).where(F.col("symbol").isNotNull()).select(*R.RESULT_COLUMNS)
    )
    M.insert_absent(spark, f"{root}/records", records, RECORD_ID, ENRICHED_PARTITIONS)
    ledger = M.read_rows(spark, f"{root}/records", records.schema)
    touched = records.select(*ENRICHED_PARTITIONS).distinct()

    def rebuild(_current: DataFrame) -> DataFrame:
        mine = M.semi_join_null_safe(ledger, touched, ENRICHED_PARTITIONS)
        return _with_window_date(latest_per_window(mine))

    M.replace_partitions(spark, f"{root}/table", _table_schema(spark, records), ENRICHED_PARTITIONS, touched, rebuild)


def _table_schema(spark: SparkSession, records: DataFrame) -> T.StructType:
    empty = spark.createDataFrame([], records.schema)
    return _with_window_date(latest_per_window(empty)).schema


def read_enriched_table(spark: SparkSession, root: str) -> DataFrame:
    empty = _with_window_date(
        R.decode_results(spark.createDataFrame([], LOG_SCHEMA)).select(*R.RESULT_COLUMNS)
    )
    rows = M.read_rows(spark, f"{root}/table", _table_schema(spark, empty))
    return rows.select(*ENRICHED_KEY, "avg_fx_rate", "avg_price", "result", "versions")


def enriched_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The keyed enriched table after merging the whole topic.

    Columns: symbol, window_start_ws, avg_fx_rate, avg_price, result, versions.
    """
    session.prepare(spark)
    root = root or session.new_work_dir(spark, "enriched_upsert")
    upsert_enriched(spark, root, read_log(spark, base_dir, ENRICHED_LOG))
    return read_enriched_table(spark, root)


# Range backfill of converted prices -----------------------------------------

CONVERTED_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("window_start_ws", T.TimestampNTZType()),
        T.StructField("avg_fx_rate", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("result", T.DoubleType()),
    ]
)
BACKFILL_COLUMNS = CONVERTED_SCHEMA.fieldNames()


def wall_clock(bound: dt.datetime | str) -> Column:
    """A bound as UTC wall-clock time.

    Passed on as text, so that no time zone of the process that starts the job
    comes into it. A time without a zone is UTC.
    """
    if isinstance(bound, dt.datetime):
        bound = (bound.astimezone(dt.timezone.utc) if bound.tzinfo else bound).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(bound).cast("timestamp_ntz")


def converted_in_range(trade_ticks: DataFrame, fx_ticks: DataFrame, lo: Column, hi: Column, pair: str) -> DataFrame:
    """symbol_enriched_prices over the ticks whose event time lies in [lo, hi), in UTC wall-clock time."""

    def in_range(df):
        at = F.col("event_time").cast("timestamp_ntz")
        return df.where((at >= lo) & (at < hi))

    trades = in_range(trade_ticks).where(F.col("symbol").isNotNull())
    rates = K.of_series(in_range(fx_ticks), K.FX_SERIES, pair)
    j = J.window_join(W.price_windows(trades, keys=["symbol"]), W.fx_windows(rates))
    return J.convert(j, lead=["symbol"])


def backfill_range(
    spark: SparkSession, base_dir: str, table: str, lo: dt.datetime | str, hi: dt.datetime | str, pair: str = enrichment.PAIR
) -> None:
    """Recompute converted prices for event times in [lo, hi) and replace that range.

    ``lo`` and ``hi`` are instants on window boundaries (text: UTC wall-clock time); rows of the table
    outside the range are untouched and a repeated run changes nothing.
    """
    trades = K.trade_ticks(read_log(spark, base_dir, TRADE_LOG))
    rates = K.fx_ticks(read_log(spark, base_dir, FX_LOG))
    lo, hi = wall_clock(lo), wall_clock(hi)
    rows = _with_window_date(converted_in_range(trades, rates, lo, hi, pair))
    dates = F.col("window_date").between(lo.cast("date"), hi.cast("date"))
    M.replace_range(spark, table, rows, "window_start_ws", lo, hi, ENRICHED_PARTITIONS, dates)


def read_backfill_table(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType([*CONVERTED_SCHEMA.fields, T.StructField("window_date", T.DateType())])
    return M.read_rows(spark, table, schema, placeholders=True).select(*BACKFILL_COLUMNS)


def enriched_backfill_merge(
    spark: SparkSession, base_dir: str, pair: str = enrichment.PAIR, table: str | None = None
) -> DataFrame:
    """Backfill all event time of the feeds into the keyed converted-price table.

    One backfill run over whole UTC days from the first to the last day
    holding trade ticks (day bounds are window boundaries); only the window
    dates with rows are written.  Returns the table's content.
    """
    session.prepare(spark)
    table = table or session.new_work_dir(spark, "enriched_backfill")
    trades = K.trade_ticks(read_log(spark, base_dir, TRADE_LOG), columns=["event_time"])
    day = F.to_date("event_time")
    span = trades.agg(F.min(day).cast("string").alias("lo"), F.date_add(F.max(day), 1).cast("string").alias("hi")).first()
    if span.lo is not None:
        backfill_range(spark, base_dir, table, span.lo, span.hi, pair)
    return read_backfill_table(spark, table)


# All curated tables in one run -------------------------------------------------

ARCHIVE_DAYS = {
    "ticks": "event_time",
    "rates": "event_time",
    "rejects": "arrived",
    "price_windows": "window_start",
    "rate_windows": "window_start",
    "converted": "window_start_ws",
}


def market_archive_build(
    spark: SparkSession, base_dir: str, root: str | None = None, pair: str = enrichment.PAIR
) -> DataFrame:
    """Build the curated tables from both feed archives and count their rows by day.

    Below ``root``, a new folder unless given, are ``ticks`` and ``rates`` (decoded
    records), ``rejects`` (records that can't be decoded), ``price_windows``,
    ``rate_windows`` and ``converted``, each partitioned by ``day``. A repeated run,
    also over a longer archive, replaces the days it has rows for. The windows come
    from the tables of ticks, so each archive is decoded once and searched for
    rejects once. Returns dataset, day, rows.
    """
    session.prepare(spark)
    root = root or session.new_work_dir(spark, "market_archive")
    trade_log, fx_log = (read_log(spark, base_dir, name) for name in (TRADE_LOG, FX_LOG))

    def saved(name: str, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("day", F.to_date(ARCHIVE_DAYS[name]))
        M.write_partitions(rows, f"{root}/{name}", ["day"], "overwrite")
        return M.read_rows(spark, f"{root}/{name}", rows.schema)

    def windows(stats: DataFrame, key: str) -> DataFrame:
        return W.with_bounds(stats, keys=[key])

    tables = {"ticks": saved("ticks", K.trade_ticks(trade_log)), "rates": saved("rates", K.fx_ticks(fx_log))}
    rejects = K.quarantine(trade_log, K.TRADE_MEASURE).unionByName(K.quarantine(fx_log, K.FX_MEASURE))
    tables["rejects"] = saved("rejects", rejects)
    prices = W.price_windows(tables["ticks"].where("symbol IS NOT NULL"), keys=["symbol"])
    tables["price_windows"] = saved("price_windows", windows(prices, "symbol"))
    rates = W.fx_windows(tables["rates"].where("pair IS NOT NULL"), keys=["pair"])
    tables["rate_windows"] = saved("rate_windows", windows(rates, "pair"))
    window = F.struct(F.col("window_start").alias("start")).alias(W.WINDOW)
    prices = tables["price_windows"].select("symbol", window, "avg_price", "count")
    rates = K.of_series(tables["rate_windows"], K.FX_SERIES, pair).select(window, "avg_fx_rate", "count")
    tables["converted"] = saved("converted", J.convert(J.window_join(prices, rates), lead=["symbol"]))

    counts = [
        rows.groupBy("day").agg(F.count("*").alias("rows")).select(F.lit(name).alias("dataset"), "day", "rows")
        for name, rows in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, counts)


# Converted prices that late ticks revise ----------------------------------------

TRADE_LEDGER = ["symbol", "event_time", "price"]
RATE_LEDGER = ["pair", "event_time", "fx_rate"]


def revise_converted(
    spark: SparkSession, root: str, trade_batch: DataFrame, fx_batch: DataFrame, pair: str = enrichment.PAIR
) -> None:
    """Bring the converted prices up to date with a batch of records of both topics.

    The ticks are kept below ``root``, each record once. A trade revises its symbol's
    window, a rate that window for all symbols, however late they are; rows of other
    windows stay as they are. The same batch again changes nothing.
    """
    trades = K.trade_ticks(trade_batch, columns=TRADE_LEDGER).where(F.col("symbol").isNotNull())
    rates = K.of_series(K.fx_ticks(fx_batch, columns=RATE_LEDGER), K.FX_SERIES, pair)
    trades, rates = (session.materialized(with_event_partitions(ticks)) for ticks in (trades, rates))
    # Decoding has dropped the copies within the batch.
    M.insert_absent(spark, f"{root}/ticks", trades, RECORD_ID, TICK_PARTITIONS, prepared=True)
    M.insert_absent(spark, f"{root}/rates", rates, RECORD_ID, TICK_PARTITIONS, prepared=True)

    start = W.wall_clock(F.window("event_time", W.DEFAULT_SIZE)["start"]).alias("window_start_ws")
    # Asked for at every step below, so they are found once.
    new_trades = session.materialized(trades.select("symbol", start, *TICK_PARTITIONS).distinct())
    new_rates = session.materialized(rates.select(start, *TICK_PARTITIONS).distinct())
    touched = session.materialized(new_trades.select("window_start_ws", *TICK_PARTITIONS).union(new_rates).distinct())
    hours = M.values_filter(touched, TICK_PARTITIONS)

    def known(name: str, ticks: DataFrame) -> DataFrame:
        rows = M.read_rows(spark, f"{root}/{name}", ticks.schema).where(hours).withColumn("window_start_ws", start)
        return rows.join(touched.select("window_start_ws"), "window_start_ws", "left_semi")

    windows = J.window_join(W.price_windows(known("ticks", trades), keys=["symbol"]), W.fx_windows(known("rates", rates)))
    rows = J.convert(windows, lead=["symbol"])
    of_trades = new_trades.select("symbol", "window_start_ws")
    of_rates = new_rates.select("window_start_ws")
    by_rate, by_trade = of_rates.withColumn("by_rate", F.lit(True)), of_trades.withColumn("by_trade", F.lit(True))
    revised = rows.join(by_rate, "window_start_ws", "left").join(by_trade, ["symbol", "window_start_ws"], "left")
    revised = revised.where("by_rate OR by_trade").select(*rows.columns)

    def rebuild(current: DataFrame) -> DataFrame:
        kept = current.join(of_rates, "window_start_ws", "left_anti").join(of_trades, ["symbol", "window_start_ws"], "left_anti")
        return kept.unionByName(_with_window_hour(revised))

    schema = _with_window_hour(rows).schema
    M.replace_partitions(spark, f"{root}/converted", schema, TICK_PARTITIONS, touched, rebuild)


def _with_window_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_date", F.to_date("window_start_ws")).withColumn("event_hour", F.hour("window_start_ws"))


def read_revised(spark: SparkSession, root: str) -> DataFrame:
    """The converted prices that :func:`revise_converted` keeps: symbol, window_start_ws and the three values."""
    return M.read_rows(spark, f"{root}/converted", CONVERTED_SCHEMA).select(*BACKFILL_COLUMNS)


# Expected results as DuckDB SQL ------------------------------------------------------

TICK_ARCHIVE_EXPORT_SQL = "WITH" + TRADE_TICKS_CTE + """
SELECT *, CAST(event_time AS DATE) AS event_date, hour(event_time)::INTEGER AS event_hour FROM trade_ticks"""

TICK_TABLE_MERGE_SQL = TRADE_TICKS_SQL

ENRICHED_UPSERT_SQL = "WITH" + ENRICHED_CTE + """
SELECT symbol, window_start_ws,
       arg_max(avg_fx_rate, (arrived, "partition", "offset")) AS avg_fx_rate,
       arg_max(avg_price, (arrived, "partition", "offset")) AS avg_price,
       arg_max(result, (arrived, "partition", "offset")) AS result,
       count(*) AS versions
FROM enriched WHERE symbol IS NOT NULL GROUP BY symbol, window_start_ws"""

ENRICHED_BACKFILL_MERGE_SQL = enrichment.SYMBOL_ENRICHED_PRICES_SQL

MARKET_ARCHIVE_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, CAST({ARCHIVE_DAYS[name]} AS DATE) AS day, count(*) AS rows FROM ({sql}) GROUP BY ALL"
    for name, sql in [
        ("ticks", TRADE_TICKS_SQL),
        ("rates", FX_TICKS_SQL),
        ("rejects", f"({TICK_DECODE_QUARANTINE_SQL}) UNION ALL ({FX_DECODE_QUARANTINE_SQL})"),
        ("price_windows", enrichment.SYMBOL_PRICE_WINDOWS_SQL),
        ("rate_windows", enrichment.PAIR_FX_WINDOWS_SQL),
        ("converted", enrichment.SYMBOL_ENRICHED_PRICES_SQL),
    ]
)
