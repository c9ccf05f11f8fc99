"""Live feeds that go quiet: heartbeats that let windows close without them.

With several feeds, a window closes once all of them have passed it. A feed that
sends nothing would hold windows open for as long as it is silent. :func:`heartbeats`
watches the feeds while they run: a feed from which no record has come for a while
takes over the event time of the others, and does so until it speaks again. Silence is
measured on the clock, by timers, so that windows also close when no feed sends anything.

Nothing is read in advance. Each task passes on one row for each feed and Arrow batch,
so a feed's keeper sees few rows, however many ticks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

IDLE_MS = 1000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class QuietFeed(StatefulProcessor):
    """Keeps, for one feed, when it was last heard and how far the other feeds have come.

    Input rows have ``own_ms`` (null unless they come from this feed) and ``other_ms``,
    event times in milliseconds. Each heartbeat has the other feeds' latest event time.
    """

    def __init__(self, idle_ms: int = IDLE_MS):
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.heard = handle.getValueState("heard", "at long")
        self.others = handle.getValueState("others", "ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now, spoke, latest = timerValues.getCurrentProcessingTimeInMs(), False, []
        for row in rows:
            spoke |= row.own_ms is not None
            latest += [row.other_ms] if row.other_ms is not None else []
        if spoke or not self.heard.exists():
            self.heard.update((now,))
            self.handle.registerTimer(now + self.idle_ms)
        if latest:
            self.others.update((max(latest + ([self.others.get()[0]] if self.others.exists() else [])),))
            yield from self._beat(key, now)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._beat(key, timerValues.getCurrentProcessingTimeInMs())

    def _beat(self, key, now: int) -> Iterator[Row]:
        if self.others.exists() and now - self.heard.get()[0] >= self.idle_ms:
            yield Row(feed=key[0], ms=self.others.get()[0])

    def close(self) -> None:
        pass


def _latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([pc.max(batch.column(0)).as_py()], pa.int64())], ["ms"])


def heartbeats(feeds: dict[str, DataFrame], idle_ms: int = IDLE_MS) -> DataFrame:
    """Heartbeats of the named feeds, as ``feed`` and ``event_time``.

    ``feeds`` are streams of decoded ticks with an ``event_time``. The query needs the
    state store :data:`ROCKSDB` and a trigger that keeps it running.
    """
    rows = None
    for name, ticks in feeds.items():
        progress = ticks.select(F.unix_millis("event_time").alias("ms")).mapInArrow(_latest, "ms long")
        for other in feeds:
            own, far = (F.col("ms"), F.lit(None)) if other == name else (F.lit(None), F.col("ms"))
            part = progress.select(F.lit(other).alias("feed"), own.cast("long").alias("own_ms"), far.cast("long").alias("other_ms"))
            rows = part if rows is None else rows.union(part)
    kept = rows.groupBy("feed").transformWithState(QuietFeed(idle_ms), "feed string, ms long", "Append", "ProcessingTime")
    return kept.select("feed", F.timestamp_millis("ms").alias("event_time"))


class timers_allowed:
    """While in this context, queries start with the state store that timers need."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self) -> None:
        self.before = self.spark.conf.get(STATE_STORE, None)
        self.spark.conf.set(STATE_STORE, ROCKSDB)

    def __exit__(self, *error) -> None:
        if self.before is None:
            self.spark.conf.unset(STATE_STORE)
        else:
            self.spark.conf.set(STATE_STORE, self.before)
