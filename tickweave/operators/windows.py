"""Tumbling event-time windows: mean and count of a measure per window.

Windows are epoch-aligned and half-open, ``[start, start + size)``.  Only
windows holding at least one tick produce a row, even when every measure in
it is null (then the mean is null and the count 0).  The count is of
non-null measures, not of rows.

The grouping key is ``window`` (Spark's ``struct<start, end>``), optionally
preceded by series keys such as ``symbol``.  The same expression works on a
batch DataFrame and on a watermarked stream; for streams the window struct is
also what lets join state be released once a window is final.

Scale: the aggregation is partial on the map side (``HashAggregate`` before
the exchange), so a hot series or a busy window is reduced to one partial row
per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SIZE = "5 seconds"
WINDOW = "window"


def window_of(time_col: str | Column = "event_time", size: str = DEFAULT_SIZE) -> Column:
    """The tumbling window holding ``time_col``."""
    return F.window(time_col, size).alias(WINDOW)


def window_stats(
    ticks: DataFrame,
    measure: str,
    mean_name: str,
    count_name: str = "count",
    keys: Sequence[str] = (),
    size: str = DEFAULT_SIZE,
    time_col: str = "event_time",
) -> DataFrame:
    """Mean and count of ``measure`` per (keys, window).

    If ``ticks`` already carry a ``window`` column (see :func:`with_window`),
    it is used as is.
    """
    win = F.col(WINDOW) if WINDOW in ticks.columns else window_of(time_col, size)
    return ticks.groupBy(*keys, win).agg(
        F.avg(measure).alias(mean_name), F.count(measure).alias(count_name)
    )


def with_window(ticks: DataFrame, size: str = DEFAULT_SIZE, time_col: str = "event_time") -> DataFrame:
    """Add the ``window`` each tick falls in."""
    return ticks.withColumn(WINDOW, F.window(time_col, size))


def wall_clock(ts: Column) -> Column:
    """An instant as UTC wall-clock time (the session time zone is UTC)."""
    return ts.cast("timestamp_ntz")


def with_bounds(stats: DataFrame, keys: Sequence[str] = (), start: str = "window_start", end: str | None = "window_end") -> DataFrame:
    """Replace the window struct by its bounds as UTC wall-clock times."""
    cols = [F.col(k) for k in keys] + [wall_clock(F.col(f"{WINDOW}.start")).alias(start)]
    if end:
        cols.append(wall_clock(F.col(f"{WINDOW}.end")).alias(end))
    rest = [c for c in stats.columns if c not in (*keys, WINDOW)]
    return stats.select(*cols, *rest)


def price_windows(trade_ticks: DataFrame, keys: Sequence[str] = (), size: str = DEFAULT_SIZE) -> DataFrame:
    """Trade windows: ``keys..., window, avg_price, count``."""
    return window_stats(trade_ticks, "price", "avg_price", "count", keys, size)


def fx_windows(fx_ticks: DataFrame, keys: Sequence[str] = (), size: str = DEFAULT_SIZE) -> DataFrame:
    """FX windows: ``keys..., window, avg_fx_rate, count``."""
    return window_stats(fx_ticks, "fx_rate", "avg_fx_rate", "count", keys, size)
