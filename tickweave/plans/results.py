"""Jobs over the enriched-results topic: scan, chart points, series gaps,
relaunch duplicates and reconciliation with a batch recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import latest as T
from tickweave.operators import results as R
from tickweave.operators import sequence as S
from tickweave.plans import enrichment
from tickweave.plans.ticks import QUARANTINE_COLUMNS, write_quarantine
from tickweave.sources.logs import ENRICHED_LOG, read_log

SYMBOL = "BTCUSDT"
CHART_POINTS = 20
WINDOW_SECONDS = 5


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.decode_results(read_log(spark, base_dir, ENRICHED_LOG))


def enriched_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched topic as typed rows; fails on a record that does not decode."""
    session.prepare(spark)
    return _results(spark, base_dir).select(*R.RESULT_COLUMNS)


def chart_latest_points(spark: SparkSession, base_dir: str, symbol: str = SYMBOL, n: int = CHART_POINTS) -> DataFrame:
    """The chart's series: the last ``n`` converted prices of one symbol by arrival.

    Columns: position, window_start_ws, result.
    """
    session.prepare(spark)
    rows = _results(spark, base_dir).where(F.col("symbol") == F.upper(F.trim(F.lit(symbol))))
    return T.latest_n(rows, n).select("position", "window_start_ws", "result")


def latest_points_per_symbol(spark: SparkSession, base_dir: str, n: int = CHART_POINTS) -> DataFrame:
    """The last ``n`` converted prices of every symbol by arrival.

    Columns: symbol, position, window_start_ws, result.
    """
    session.prepare(spark)
    rows = _results(spark, base_dir).where(F.col("symbol").isNotNull())
    return T.latest_n_per_group(rows, ["symbol"], n).select("symbol", "position", "window_start_ws", "result")


def enriched_window_gaps(spark: SparkSession, base_dir: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Runs of missing windows inside each symbol's converted-price series.

    Columns: symbol, gap_start, gap_end, missing.
    """
    session.prepare(spark)
    rows = _results(spark, base_dir).where(F.col("symbol").isNotNull() & F.col("window_start_ws").isNotNull())
    secs = rows.select("symbol", F.unix_seconds(F.col("window_start_ws").cast("timestamp")).alias("_s"))
    runs = S.runs_missing(session.materialized(secs.distinct()), ["symbol"], "_s", step=window_seconds)
    return runs.select(
        "symbol",
        F.timestamp_seconds("gap_start").cast("timestamp_ntz").alias("gap_start"),
        F.timestamp_seconds("gap_end").cast("timestamp_ntz").alias("gap_end"),
        "missing",
    )


def published_price_history(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every version of each published window, with the time for which it was on show.

    Records that do not decode go to a quarantine table instead of failing the job.
    Columns: symbol, window_start_ws, version, avg_fx_rate, avg_price, result,
    valid_from, valid_to, records.
    """
    session.prepare(spark)
    rows = session.materialized(R.judged_results(read_log(spark, base_dir, ENRICHED_LOG)))
    dropped = rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    write_quarantine(spark, dropped, quarantine or session.new_work_dir(spark, "enriched_quarantine"))
    return R.price_versions(rows.where(F.col("reason").isNull()))


def enriched_relaunch_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows written more than once, with the number of differing versions.

    Columns: symbol, window_start_ws, copies, variants, first_arrival, last_arrival.
    """
    session.prepare(spark)
    rows = _results(spark, base_dir).where(F.col("symbol").isNotNull())
    key = ["symbol", "window_start_ws"]
    per_value = rows.groupBy(*key, "avg_fx_rate", "avg_price", "result").agg(
        F.count(F.lit(1)).alias("_n"), F.min("arrived").alias("_first"), F.max("arrived").alias("_last")
    )
    per_key = per_value.groupBy(*key).agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    return per_key.where(F.col("copies") > 1)


def latest_per_window(rows: DataFrame) -> DataFrame:
    """Latest record per (symbol, window_start_ws) by arrival, with the record count."""
    order = F.struct("arrived", "partition", "offset")
    agg = rows.groupBy("symbol", "window_start_ws").agg(
        F.max_by(F.struct("avg_fx_rate", "avg_price", "result"), order).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select("symbol", "window_start_ws", "_v.avg_fx_rate", "_v.avg_price", "_v.result", "versions")


def enriched_reconciliation(spark: SparkSession, base_dir: str, pair: str = enrichment.PAIR, tolerance: float = 1e-9) -> DataFrame:
    """Audit the topic against a recompute from the feeds, window by window.

    Columns: symbol, window_start_ws, status, topic_result, recomputed_result.
    """
    session.prepare(spark)
    topic = latest_per_window(_results(spark, base_dir).where(F.col("symbol").isNotNull())).select(
        "symbol", "window_start_ws", F.col("result").alias("topic_result"), F.lit(True).alias("_t")
    )
    recomputed = enrichment.symbol_enriched_prices(spark, base_dir, pair).select(
        "symbol", "window_start_ws", F.col("result").alias("recomputed_result"), F.lit(True).alias("_r")
    )
    j = topic.join(recomputed, on=["symbol", "window_start_ws"], how="full_outer")
    a, b = F.col("topic_result"), F.col("recomputed_result")
    same = (a.isNull() & b.isNull()) | (F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b)))
    status = (
        F.when(F.col("_r").isNull(), F.lit("topic_only"))
        .when(F.col("_t").isNull(), F.lit("recomputed_only"))
        .when(F.coalesce(same, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return j.select("symbol", "window_start_ws", status.alias("status"), "topic_result", "recomputed_result")


# Expected results as DuckDB SQL ------------------------------------------------------
# DuckDB raises on malformed JSON, which matches the strict decoding rule.

ENRICHED_CTE = """
enriched_rec AS (SELECT DISTINCT * FROM enriched_log),
enriched_txt AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrived, upper(trim(decode(key), ' \t\n\r')) AS symbol,
         CASE WHEN value IS NULL OR json_type(decode(value)) <> 'OBJECT'
              THEN error('undecodable enriched record') ELSE decode(value) END AS txt
  FROM enriched_rec
),
enriched AS (
  SELECT topic, "partition", "offset", arrived, symbol,
         strptime(json_extract_string(txt, '$.window_start_ws'), '%Y-%m-%d %H:%M:%S') AS window_start_ws,
         json_extract(txt, '$.avg_fx_rate')::DOUBLE AS avg_fx_rate,
         json_extract(txt, '$.avg_price')::DOUBLE AS avg_price,
         json_extract(txt, '$.result')::DOUBLE AS result
  FROM enriched_txt
)"""

ENRICHED_SCAN_SQL = "WITH" + ENRICHED_CTE + "\nSELECT * FROM enriched"

CHART_LATEST_POINTS_SQL = "WITH" + ENRICHED_CTE + """,
last_n AS (
  SELECT * FROM enriched WHERE symbol = 'BTCUSDT'
  ORDER BY arrived DESC, "partition" DESC, "offset" DESC LIMIT 20
)
SELECT row_number() OVER (ORDER BY arrived, "partition", "offset") AS position, window_start_ws, result
FROM last_n"""

LATEST_POINTS_PER_SYMBOL_SQL = "WITH" + ENRICHED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrived DESC, "partition" DESC, "offset" DESC) AS rk
  FROM enriched WHERE symbol IS NOT NULL
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY arrived, "partition", "offset") AS position,
       window_start_ws, result
FROM ranked WHERE rk <= 20"""

PUBLISHED_PRICE_HISTORY_SQL = "WITH" + ENRICHED_CTE + """,
marked AS (
  SELECT *, row_number() OVER w = 1 OR avg_fx_rate IS DISTINCT FROM lag(avg_fx_rate) OVER w
            OR avg_price IS DISTINCT FROM lag(avg_price) OVER w OR result IS DISTINCT FROM lag(result) OVER w AS new
  FROM enriched WHERE symbol IS NOT NULL AND window_start_ws IS NOT NULL
  WINDOW w AS (PARTITION BY symbol, window_start_ws ORDER BY arrived, "partition", "offset")
),
numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY symbol, window_start_ws ORDER BY arrived, "partition", "offset"
                                ROWS UNBOUNDED PRECEDING)::BIGINT AS version
  FROM marked
),
versions AS (
  SELECT symbol, window_start_ws, version, any_value(avg_fx_rate) AS avg_fx_rate, any_value(avg_price) AS avg_price,
         any_value(result) AS result, min(arrived) AS valid_from, count(*) AS records
  FROM numbered GROUP BY symbol, window_start_ws, version
)
SELECT *, lead(valid_from) OVER (PARTITION BY symbol, window_start_ws ORDER BY version) AS valid_to FROM versions"""

ENRICHED_WINDOW_GAPS_SQL = "WITH" + ENRICHED_CTE + """,
s AS (
  SELECT DISTINCT symbol, epoch(window_start_ws)::BIGINT AS sec FROM enriched
  WHERE symbol IS NOT NULL AND window_start_ws IS NOT NULL
),
p AS (SELECT *, lag(sec) OVER (PARTITION BY symbol ORDER BY sec) AS prev FROM s)
SELECT symbol, make_timestamp((prev + 5) * 1000000) AS gap_start, make_timestamp((sec - 5) * 1000000) AS gap_end,
       (sec - prev) // 5 - 1 AS missing
FROM p WHERE sec - prev > 5"""

ENRICHED_RELAUNCH_DUPLICATES_SQL = "WITH" + ENRICHED_CTE + """
SELECT symbol, window_start_ws, count(*) AS copies,
       count(DISTINCT (avg_fx_rate, avg_price, result)) AS variants,
       min(arrived) AS first_arrival, max(arrived) AS last_arrival
FROM enriched WHERE symbol IS NOT NULL
GROUP BY symbol, window_start_ws HAVING count(*) > 1"""

ENRICHED_RECONCILIATION_SQL = enrichment.WINDOWS_CTE_5S + "," + ENRICHED_CTE + """,
topic AS (
  SELECT symbol, window_start_ws, arg_max(result, (arrived, "partition", "offset")) AS topic_result
  FROM enriched WHERE symbol IS NOT NULL GROUP BY symbol, window_start_ws
),
recomputed AS (
  SELECT s.symbol, make_timestamp(s.w * 1000) AS window_start_ws, p.avg_fx_rate * s.avg_price AS recomputed_result
  FROM sym_w s JOIN pair_w p ON s.w = p.w WHERE p.pair = 'USDINR'
)
SELECT coalesce(t.symbol, r.symbol) AS symbol, coalesce(t.window_start_ws, r.window_start_ws) AS window_start_ws,
       CASE WHEN r.symbol IS NULL THEN 'topic_only'
            WHEN t.symbol IS NULL THEN 'recomputed_only'
            WHEN (t.topic_result IS NULL AND r.recomputed_result IS NULL)
              OR abs(t.topic_result - r.recomputed_result)
                 <= 1e-9 * greatest(abs(t.topic_result), abs(r.recomputed_result)) THEN 'match'
            ELSE 'differs' END AS status,
       t.topic_result, r.recomputed_result
FROM topic t FULL OUTER JOIN recomputed r ON t.symbol = r.symbol AND t.window_start_ws = r.window_start_ws"""
