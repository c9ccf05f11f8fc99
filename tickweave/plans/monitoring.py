"""Feed monitoring: event-time progress, lateness, disorder, feed health,
activity and approximate distributions over the whole logs.

These jobs size the streaming jobs' watermark delay and watch the feeds for
skew, gaps and junk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import sequence as S
from tickweave.operators import ticks as K
from tickweave.plans.ticks import FX_TICKS_CTE, TRADE_TICKS_CTE
from tickweave.sources.logs import FX_LOG, TRADE_LOG, read_log

WATERMARK_DELAY_MS = 5000
TOP_SYMBOLS = 10
SILENCE_SECONDS = 30


def _trades(spark, base_dir, *columns):
    return K.trade_ticks(read_log(spark, base_dir, TRADE_LOG), columns=list(columns) or None)


def _rates(spark, base_dir):
    return K.fx_ticks(read_log(spark, base_dir, FX_LOG))


def _both_feeds(spark: SparkSession, base_dir: str, cols=("event_time", "arrived")) -> DataFrame:
    """Decoded ticks of both feeds, projected to ``cols`` before de-duplication."""
    cols = list(cols)
    trades = K.trade_ticks(read_log(spark, base_dir, TRADE_LOG), columns=cols)
    rates = K.fx_ticks(read_log(spark, base_dir, FX_LOG), columns=cols)
    return trades.unionByName(rates)


def _hour(ts: str | Column) -> Column:
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def _minute(ts: str | Column) -> Column:
    return F.date_trunc("minute", ts).cast("timestamp_ntz")


def _delay_ms() -> Column:
    return F.unix_millis("arrived") - F.unix_millis("event_time")


def feed_watermarks(spark: SparkSession, base_dir: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Least and greatest event time per partition and per topic (partition null),
    with the watermark the greatest implies."""
    session.prepare(spark)
    ticks = _both_feeds(spark, base_dir)
    agg = ticks.rollup("topic", "partition").agg(
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.grouping("topic").alias("_gt"),
    )
    return agg.where(F.col("_gt") == 0).select(
        "topic",
        "partition",
        "min_event_time",
        "max_event_time",
        (F.col("max_event_time") - F.make_interval(secs=F.lit(delay_ms / 1000.0))).alias("watermark"),
    )


def late_arrival_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and event hour: ticks, those over 5 s and 60 s late, greatest delay."""
    session.prepare(spark)
    t = _both_feeds(spark, base_dir).select("topic", _hour("event_time").alias("hour_start"), _delay_ms().alias("d"))
    return t.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("d") > 5000).alias("late_5s"),
        F.count_if(F.col("d") > 60000).alias("late_60s"),
        F.max("d").alias("max_delay_ms"),
    )


def ordering_report(spark: SparkSession, base_dir: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per partition: ticks, ticks a per-partition watermark would have passed,
    and the greatest lag behind the running maximum event time."""
    session.prepare(spark)
    t = _both_feeds(spark, base_dir, ["event_time"]).select(
        "topic", "partition", "offset", F.unix_millis("event_time").alias("ms")
    )
    # The ordered scan reads its input twice (rows and block summaries).
    m = S.prior_max(session.materialized(t), ["topic", "partition"], "offset", "ms", "prior")
    behind = F.col("prior") - F.col("ms")
    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(behind > delay_ms).alias("behind"),
        F.greatest(F.coalesce(F.max(behind), F.lit(0)), F.lit(0)).cast("long").alias("max_behind_ms"),
    )


def hourly_feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and arrival hour: records, decoded, dropped, null measures, unkeyed."""
    session.prepare(spark)
    h = K.record_health(read_log(spark, base_dir, TRADE_LOG), K.TRADE_MEASURE).unionByName(
        K.record_health(read_log(spark, base_dir, FX_LOG), K.FX_MEASURE)
    )
    agg = h.groupBy("topic", _hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("decoded").alias("decoded"),
        F.count_if("null_measure").alias("null_measure"),
        F.count_if("null_key").alias("null_key"),
    )
    return agg.select(
        "topic", "hour_start", "records", "decoded", (F.col("records") - F.col("decoded")).alias("dropped"),
        "null_measure", "null_key",
    )


def arrival_delay_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and tail arrival delay per partition.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error about ticks / accuracy), merged across tasks; no group is sorted
    whole.
    """
    session.prepare(spark)
    t = _both_feeds(spark, base_dir).select("topic", "partition", _delay_ms().alias("d"))
    agg = t.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "topic", "partition", "ticks",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])],
    )


def approx_distinct_symbols_per_minute(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per event minute: exact tick count and a HyperLogLog++ count of symbols."""
    session.prepare(spark)
    t = _trades(spark, base_dir, "symbol", "event_time").where(F.col("symbol").isNotNull())
    return t.groupBy(_minute("event_time").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols"),
    )


def approx_price_median(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median price per symbol and event minute."""
    session.prepare(spark)
    t = _trades(spark, base_dir, "symbol", "event_time", "price").where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
    return t.groupBy("symbol", _minute("event_time").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def symbol_activity_ranking(spark: SparkSession, base_dir: str, top: int = TOP_SYMBOLS) -> DataFrame:
    """The most traded symbols of each event hour by tick count."""
    session.prepare(spark)
    t = _trades(spark, base_dir, "symbol", "event_time").where(F.col("symbol").isNotNull())
    counts = t.groupBy(_hour("event_time").alias("hour_start"), "symbol").agg(F.count(F.lit(1)).alias("ticks"))
    w = Window.partitionBy("hour_start").orderBy(F.col("ticks").desc(), F.col("symbol").cast("binary").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("hour_start", "rank", "symbol", "ticks")


def symbol_hourly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and event hour: ticks, priced ticks, mean price, first and last trade."""
    session.prepare(spark)
    t = _trades(spark, base_dir, "symbol", "event_time", "price").where(F.col("symbol").isNotNull())
    return t.groupBy("symbol", _hour("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"),
        F.min("event_time").alias("first_trade"),
        F.max("event_time").alias("last_trade"),
    )


def fx_silent_gaps(spark: SparkSession, base_dir: str, threshold_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Stretches longer than the threshold between consecutive event times of a pair."""
    session.prepare(spark)
    t = _rates(spark, base_dir).where(F.col("pair").isNotNull()).select("pair", F.unix_millis("event_time").alias("ms"))
    p = S.previous_value(session.materialized(t.distinct()), ["pair"], "ms", "prev_ms", width=1 << 22)
    gaps = p.where(F.col("ms") - F.col("prev_ms") > threshold_seconds * 1000)
    return gaps.select(
        "pair",
        F.timestamp_millis("prev_ms").alias("silent_from"),
        F.timestamp_millis("ms").alias("silent_to"),
        ((F.col("ms") - F.col("prev_ms")) / 1000.0).alias("seconds"),
    )


def trading_bursts(spark: SparkSession, base_dir: str, pause_ms: int = 5000) -> DataFrame:
    """Stretches of two or more ticks of a symbol without a pause of more than ``pause_ms``.

    Ticks are summed up by time first, then scanned in blocks of time, so that a hot
    symbol spreads over many tasks. Columns: symbol, burst_start, burst_end, ticks,
    low, high (both null if no tick has a price).
    """
    session.prepare(spark)
    ticks = _trades(spark, base_dir, "symbol", "timez", "price").where(F.col("symbol").isNotNull())
    times = ticks.groupBy("symbol", "timez").agg(
        F.count("*").alias("ticks"), F.min("price").alias("low"), F.max("price").alias("high")
    )
    times = session.materialized(S.previous_row(times, ["symbol"], "timez", ["ticks", "low", "high"]))
    pause = F.col("timez") - F.col("previous.timez") > pause_ms
    times = times.withColumn("start", F.when(F.coalesce(pause, F.lit(True)), F.col("timez")))
    bursts = S.prior_max(times, ["symbol"], "timez", "start", "started").groupBy("symbol", F.coalesce("start", "started").alias("start"))
    bursts = bursts.agg(
        F.max("timez").alias("end"), F.sum("ticks").alias("ticks"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    return bursts.where(F.col("ticks") > 1).select(
        "symbol", F.timestamp_millis("start").alias("burst_start"), F.timestamp_millis("end").alias("burst_end"), "ticks", "low", "high"
    )


# Expected results as DuckDB SQL ------------------------------------------------------

_FEEDS = "WITH" + TRADE_TICKS_CTE + "," + FX_TICKS_CTE + """,
feeds AS (
  SELECT topic, "partition", "offset", event_time, arrived FROM trade_ticks
  UNION ALL SELECT topic, "partition", "offset", event_time, arrived FROM fx_ticks
)"""

FEED_WATERMARKS_SQL = _FEEDS + """
SELECT topic, "partition", min(event_time) AS min_event_time, max(event_time) AS max_event_time,
       max(event_time) - INTERVAL 5 SECOND AS watermark
FROM feeds GROUP BY GROUPING SETS ((topic, "partition"), (topic))"""

LATE_ARRIVAL_COUNTS_SQL = _FEEDS + """,
d AS (SELECT topic, date_trunc('hour', event_time) AS hour_start,
             epoch_ms(arrived) - epoch_ms(event_time) AS d FROM feeds)
SELECT topic, hour_start, count(*) AS ticks, count(*) FILTER (WHERE d > 5000) AS late_5s,
       count(*) FILTER (WHERE d > 60000) AS late_60s, max(d) AS max_delay_ms
FROM d GROUP BY topic, hour_start"""

ORDERING_REPORT_SQL = _FEEDS + """,
m AS (
  SELECT topic, "partition", epoch_ms(event_time) AS ms,
         max(epoch_ms(event_time)) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM feeds
)
SELECT topic, "partition", count(*) AS ticks, count(*) FILTER (WHERE prior - ms > 5000) AS behind,
       greatest(coalesce(max(prior - ms), 0), 0) AS max_behind_ms
FROM m GROUP BY topic, "partition"
"""

SYMBOL_ACTIVITY_RANKING_SQL = "WITH" + TRADE_TICKS_CTE + """,
c AS (SELECT date_trunc('hour', event_time) AS hour_start, symbol, count(*) AS ticks
      FROM trade_ticks WHERE symbol IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY ticks DESC, symbol::BLOB) AS rank FROM c)
SELECT hour_start, rank, symbol, ticks FROM r WHERE rank <= 10"""

SYMBOL_HOURLY_SUMMARY_SQL = "WITH" + TRADE_TICKS_CTE + """
SELECT symbol, date_trunc('hour', event_time) AS hour_start, count(*) AS ticks, count(price) AS priced,
       avg(price) AS avg_price, min(event_time) AS first_trade, max(event_time) AS last_trade
FROM trade_ticks WHERE symbol IS NOT NULL GROUP BY ALL"""

TRADING_BURSTS_SQL = "WITH" + TRADE_TICKS_CTE + """,
t AS (
  SELECT symbol, timez, price, timez - lag(timez) OVER (PARTITION BY symbol ORDER BY timez) AS since
  FROM trade_ticks WHERE symbol IS NOT NULL
),
b AS (
  SELECT *, count(*) FILTER (WHERE since IS NULL OR since > 5000)
              OVER (PARTITION BY symbol ORDER BY timez ROWS UNBOUNDED PRECEDING) AS burst
  FROM t
)
SELECT symbol, make_timestamp(min(timez) * 1000) AS burst_start, make_timestamp(max(timez) * 1000) AS burst_end,
       count(*) AS ticks, min(price) AS low, max(price) AS high
FROM b GROUP BY symbol, burst HAVING count(*) > 1"""

FX_SILENT_GAPS_SQL = "WITH" + FX_TICKS_CTE + """,
t AS (SELECT DISTINCT pair, epoch_ms(event_time) AS ms FROM fx_ticks WHERE pair IS NOT NULL),
p AS (SELECT *, lag(ms) OVER (PARTITION BY pair ORDER BY ms) AS prev FROM t)
SELECT pair, make_timestamp(prev * 1000) AS silent_from, make_timestamp(ms * 1000) AS silent_to,
       (ms - prev) / 1000.0 AS seconds
FROM p WHERE ms - prev > 30000"""

HOURLY_FEED_HEALTH_SQL = "WITH" + TRADE_TICKS_CTE + "," + FX_TICKS_CTE + """,
rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", key IS NULL AS null_key
  FROM (SELECT * FROM trade_log UNION ALL SELECT * FROM fx_log)
),
dec AS (
  SELECT topic, "partition", "offset", price IS NULL AS null_measure FROM trade_ticks
  UNION ALL SELECT topic, "partition", "offset", fx_rate IS NULL FROM fx_ticks
)
SELECT r.topic, date_trunc('hour', r."timestamp") AS hour_start, count(*) AS records,
       count(d."offset") AS decoded, count(*) - count(d."offset") AS dropped,
       count(*) FILTER (WHERE d.null_measure) AS null_measure, count(*) FILTER (WHERE r.null_key) AS null_key
FROM rec r LEFT JOIN dec d USING (topic, "partition", "offset")
GROUP BY ALL"""
