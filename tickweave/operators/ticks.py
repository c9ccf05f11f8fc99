"""Tick tables: archived topic records decoded into typed ticks.

``decode_ticks`` turns the seven log columns into one row per record with a
usable time::

    topic, partition, offset, <series>, timez, event_time, <measure>, arrived

``quarantine`` returns the records it drops, with the first reason that
applies.  The two are complementary: together they cover every distinct
record exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.functions import decode as D
from tickweave.sources.logs import LOG_COLUMNS, RECORD_ID, distinct_records

TRADE_MEASURE = "price"
FX_MEASURE = "fx_rate"
TRADE_SERIES = "symbol"
FX_SERIES = "pair"


def _parsed(log: DataFrame, measure: str) -> DataFrame:
    text = D.text_of(F.col("value"))
    return log.select(
        *RECORD_ID,
        F.col("key"),
        F.col("timestamp"),
        text.alias("_text"),
        D.json_fields(text, ["timez", measure]).alias("_doc"),
    )


def _fenced(parsed: DataFrame, fields: list, passthrough: tuple = ()) -> DataFrame:
    """Project ``fields`` from a parsed log through a one-row generator.

    Filters on decoded columns are pushed down by the optimizer until they
    meet a generator; without this fence a filter on a decoded column would
    be rewritten in terms of ``from_json`` and parse every message again for
    every use of the column.  ``passthrough`` columns (derived from the key,
    not the message) stay outside the fence, so filters on them still run
    before any message is parsed.
    """
    return parsed.select(*RECORD_ID, *passthrough, F.inline(F.array(F.struct(*fields))))


def decode_ticks(
    log: DataFrame,
    measure: str = TRADE_MEASURE,
    series: str = TRADE_SERIES,
    dedupe: bool = True,
    columns: list[str] | None = None,
) -> DataFrame:
    """Decode a tick topic leniently into typed ticks.

    ``dedupe`` collapses archive copies of a record; it is only turned off
    for sources that cannot repeat a record (a Kafka stream).  The
    de-duplication runs after decoding and after projecting to ``columns``
    (the record id is always kept), so only the columns a job needs, of
    usable records, are shuffled.
    """
    text, rest, doc = F.col("_text"), F.col("_rest"), F.col("_doc")
    parsed = log.select(
        *RECORD_ID, "timestamp", D.normalized_key(F.col("key")).alias(series), D.text_of(F.col("value")).alias("_text")
    )
    parsed = parsed.withColumn("_rest", D.not_plain(text, measure))
    parsed = parsed.withColumn("_doc", D.json_fields(rest, ["timez", measure]))
    ticks = _fenced(
        parsed,
        [
            F.coalesce(D.epoch_millis(doc["timez"]), F.when(rest.isNull(), D.plain_millis(text))).alias("timez"),
            F.coalesce(D.json_double(doc[measure]), F.when(rest.isNull(), D.plain_double(text, measure))).alias(measure),
            F.col("timestamp").alias("arrived"),
        ],
        passthrough=(series,),
    ).where(F.col("timez").isNotNull())
    ticks = ticks.select(
        *RECORD_ID, series, "timez", D.event_time(F.col("timez")).alias("event_time"), measure, "arrived"
    )
    if columns is not None:
        ticks = ticks.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return distinct_records(ticks) if dedupe else ticks


def quarantine(log: DataFrame, measure: str = TRADE_MEASURE) -> DataFrame:
    """The records lenient decoding drops, each with the reason it is dropped."""
    reason = D.drop_reason(F.col("_doc"))
    dropped = _fenced(
        _parsed(log, measure),
        [F.col("timestamp").alias("arrived"), reason.alias("reason"), F.col("_text").alias("value")],
    ).where(F.col("reason").isNotNull())
    return distinct_records(dropped)


def trade_ticks(log: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    return decode_ticks(log, TRADE_MEASURE, TRADE_SERIES, dedupe, columns)


def fx_ticks(log: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    return decode_ticks(log, FX_MEASURE, FX_SERIES, dedupe, columns)


def of_series(ticks: DataFrame, series: str, name: str) -> DataFrame:
    """Ticks of one series; the name is matched trimmed and case-insensitively."""
    return ticks.where(F.col(series) == D.normalized_key(F.lit(name)))


def kept_records(log: DataFrame, measure: str = TRADE_MEASURE, dedupe: bool = True) -> DataFrame:
    """The log records lenient decoding keeps, in the log layout (distinct unless ``dedupe`` is off)."""
    rest = [c for c in LOG_COLUMNS if c not in RECORD_ID]
    text = D.text_of(F.col("value"))
    fenced = log.select(
        *RECORD_ID,
        F.inline(
            F.array(
                F.struct(*[F.col(c) for c in rest], D.json_fields(text, ["timez", measure]).alias("_doc"))
            )
        ),
    )
    kept = fenced.where(D.drop_reason(F.col("_doc")).isNull()).select(*LOG_COLUMNS)
    return distinct_records(kept) if dedupe else kept


def record_health(log: DataFrame, measure: str = TRADE_MEASURE) -> DataFrame:
    """Distinct records with decode outcome flags.

    Returns ``topic, partition, offset, timestamp, null_key, decoded,
    null_measure`` for every distinct record.
    """
    doc = F.col("_doc")
    flags = _fenced(
        _parsed(log, measure),
        [
            F.col("timestamp"),
            F.col("key").isNull().alias("null_key"),
            D.drop_reason(doc).isNull().alias("decoded"),
            D.json_double(doc[measure]).isNull().alias("_measure_missing"),
        ],
    )
    flags = flags.select(
        *RECORD_ID,
        "timestamp",
        "null_key",
        "decoded",
        (F.col("decoded") & F.col("_measure_missing")).alias("null_measure"),
    )
    return distinct_records(flags)
