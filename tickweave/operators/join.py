"""Window-aligned join of trade and FX window aggregates, and the conversion.

The join is an inner equi-join on the window (and on series keys where both
sides carry them): a window present on one side only yields no row, and no
earlier rate is carried forward.  Both inputs hold at most one row per
(keys, window), so the join never multiplies rows beyond the FX side's key
multiplicity.

No strategy hint is given: with adaptive execution Spark measures both sides
at run time and broadcasts the FX side only when its measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it shuffles
both sides on the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.operators.sequence import prior_max
from tickweave.operators.windows import WINDOW, wall_clock


def window_join(trade_windows: DataFrame, fx_windows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Inner join on (keys, window), keeping both sides' means and counts.

    ``trade_windows`` carries ``avg_price, count``; ``fx_windows`` carries
    ``avg_fx_rate, count``.  Output: ``*keys, window, avg_price, count_ws,
    avg_fx_rate, count_fx`` (extra key columns of either side are kept).
    """
    ws = trade_windows.withColumnRenamed("count", "count_ws")
    fx = fx_windows.withColumnRenamed("count", "count_fx")
    return ws.join(fx, on=[*keys, WINDOW], how="inner")


def convert(joined: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    """Converted price per row: ``result = avg_fx_rate * avg_price``, unrounded.

    Output: ``*lead, window_start_ws, avg_fx_rate, avg_price, result`` with
    the window start as UTC wall-clock time.
    """
    return joined.select(
        *[F.col(c) for c in lead],
        wall_clock(F.col(f"{WINDOW}.start")).alias("window_start_ws"),
        F.col("avg_fx_rate"),
        F.col("avg_price"),
        (F.col("avg_fx_rate") * F.col("avg_price")).alias("result"),
    )


def unmatched(trade_windows: DataFrame, fx_windows: DataFrame) -> DataFrame:
    """Windows the inner join loses: present in exactly one input.

    Output: ``side ('trades_only' | 'fx_only'), window, count``.  Computed as
    one full outer join on the window, so each side is shuffled once.
    """
    ws = trade_windows.select(WINDOW, F.col("count").alias("_c_ws"))
    fx = fx_windows.select(WINDOW, F.col("count").alias("_c_fx"), F.lit(True).alias("_has_fx"))
    ws = ws.withColumn("_has_ws", F.lit(True))
    j = ws.join(fx, on=WINDOW, how="full_outer")
    return j.where(F.col("_has_ws").isNull() | F.col("_has_fx").isNull()).select(
        F.when(F.col("_has_ws").isNull(), F.lit("fx_only")).otherwise(F.lit("trades_only")).alias("side"),
        F.col(WINDOW),
        F.coalesce(F.col("_c_ws"), F.col("_c_fx")).alias("count"),
    )


def latest_rates(times: DataFrame, rates: DataFrame, width: int = 1 << 20) -> DataFrame:
    """The rate known at each time: that of the latest ``timez`` at or before it.

    ``times`` has ``timez`` (epoch milliseconds), ``rates`` has one ``fx_rate`` for
    each ``timez``. Returns ``timez, rate_timez, fx_rate`` for every distinct time
    of either input; the last two are null before the first rate. However many
    ticks share a time, a task orders at most ``width`` distinct times.
    """
    own = F.struct("timez", "fx_rate")
    points = times.select("timez", F.lit(None).cast(rates.select(own).schema[0].dataType).alias("_own"))
    points = points.union(rates.select("timez", own)).groupBy("timez").agg(F.max("_own").alias("_own"))
    known = F.coalesce("_own", "_before")
    return prior_max(points, [], "timez", "_own", "_before", width).select(
        "timez", known["timez"].alias("rate_timez"), known["fx_rate"].alias("fx_rate")
    )
