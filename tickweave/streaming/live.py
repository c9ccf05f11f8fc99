"""Live jobs from source to sink: ingest of feed frames and price conversion.

Sources are streams in the log or frame layout: a live topic
(``sources.kafka_stream``) or an archive (``sources.log_stream``). A sink is a
``foreachBatch`` function such as ``sinks.BatchFolderSink``, or the options of
``sinks.kafka_writer_options`` for a live topic, which needs the Kafka connector.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.operators import ticks as K
from tickweave.streaming import jobs as J
from tickweave.streaming import quiet

Sink = Callable[[DataFrame, int], None] | dict[str, str]


def publish(messages: DataFrame, sink: Sink, checkpoint: str, every: str | None = None):
    """Start writing ``messages`` to ``sink``; ``every`` keeps the job running at that interval.

    Without it the job takes what is available and stops.
    """
    if callable(sink):
        return J.start(messages, sink, checkpoint, processing_time=every)
    writer = messages.select("key", "value").writeStream.format("kafka").options(**sink)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def ingest_frames(frames: DataFrame, sink: Sink, checkpoint: str, every: str | None = None):
    """Publish each trade of the feed's frames to the trade topic."""
    return publish(J.ingest_stream_of(frames), sink, checkpoint, every)


def enrich_prices(
    trades: DataFrame,
    rates: DataFrame,
    sink: Sink,
    checkpoint: str,
    symbol: str = J.SYMBOL,
    pair: str = J.PAIR,
    every: str | None = None,
    idle_ms: int | None = None,
):
    """Publish one symbol's converted price for each final window to the enriched topic.

    With ``idle_ms``, a feed that has been silent for so long no longer holds windows
    open (see :mod:`tickweave.streaming.quiet`); this needs ``every``.
    """
    if idle_ms is not None:
        ticks = {
            "trades": K.trade_ticks(trades, dedupe=False),
            "rates": K.fx_ticks(rates, dedupe=False),
        }
        beats = quiet.heartbeats(ticks, idle_ms)
        fed = (J.with_beats(feed, beats.where(F.col("feed") == name)) for name, feed in ticks.items())
        fed = (feed.withWatermark("event_time", J.WATERMARK_DELAY) for feed in fed)
        converted = J.enrichment_stream_of(*fed, symbol, pair, dedupe=True)
        with quiet.timers_allowed(trades.sparkSession):
            return publish(J.as_result_messages(converted), sink, checkpoint, every)
    ticks = J.trade_tick_stream(trades, dedupe=False, name=symbol), J.fx_tick_stream(rates, dedupe=False, name=pair)
    converted = J.enrichment_stream_of(*ticks, symbol, pair, dedupe=True)
    return publish(J.as_result_messages(converted), sink, checkpoint, every)
