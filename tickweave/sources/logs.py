"""Archived message-log topics.

A topic archive holds Kafka's record layout, one row per archived record::

    key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int

The archive may hold exact copies of a record; a record is identified by
``(topic, partition, offset)``.  Equal content at another offset is another
record (a producer retry), so it is never collapsed here.

The same DataFrame shape comes out of Spark's Kafka source, so every job
downstream of these readers runs unchanged on a live topic.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kafka's record layout, as the Kafka source produces it.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

# Table names of the archived topics inside a data folder.
TRADE_LOG = "trade_log"
FX_LOG = "fx_log"
ENRICHED_LOG = "enriched_log"
GROUP_OFFSETS = "group_offsets"
TRADE_FRAMES = "trade_frames"

# Ranges of a topic's partitions that a scan from start offsets tells apart when it skips row groups.
SCAN_RANGES = 8


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_pattern(base_dir: str, name: str) -> str:
    """Path pattern of table ``name`` for file streams.

    A file stream takes a folder or a pattern, not a single file; as a pattern,
    a table that is one file and one that is a folder of part files read alike.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str, tasks: int | None = None) -> DataFrame:
    """A table as stored; ``tasks`` spreads a small table of few files over that many tasks."""
    table = spark.read.parquet(table_path(base_dir, name))
    return table.repartition(tasks) if tasks else table


def read_log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """An archived topic with the seven log columns, as stored."""
    return read_table(spark, base_dir, name).select(*LOG_COLUMNS)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: archive copies of a (topic, partition, offset) collapse.

    Copies are identical in every column, so a distinct over all columns is
    exact and equals de-duplicating on the record id.  Grouping on every
    column (rather than on the id with ``first()`` of the rest) keeps the
    aggregation a map-side-combining ``HashAggregate`` and lets filters on any
    column be pushed below the shuffle.  The shuffle hashes on the whole row,
    which includes the unique record id, so it spreads evenly however skewed
    keys or values are.
    """
    return log.dropDuplicates()


def replay(log: DataFrame) -> DataFrame:
    """Every record from the earliest offset of every partition, undecoded.

    Nothing is decoded, filtered or changed; no consumer position is read or
    committed.
    """
    return distinct_records(log).select(*LOG_COLUMNS)


def from_offsets(starts: Mapping[str, Mapping[int, int]]) -> Column:
    """Whether a record is at or behind the start offset of its partition.

    ``starts`` is a map ``{topic: {partition: offset}}``; partitions that it lacks are
    read from their first record. A record's start is looked up by its partition's
    number, so a topic of many partitions takes no longer per record. Conditions on a few
    ranges of partitions, made of constants, let a scan of an archive skip row groups.
    """
    out = F.lit(True)
    for topic, partitions in sorted(starts.items()):
        if not partitions:
            continue
        other, numbers = F.col("topic") != topic, sorted(partitions)
        step = -(-len(numbers) // SCAN_RANGES)
        for part in (numbers[i : i + step] for i in range(0, len(numbers), step)):
            low, high = part[0], part[-1]
            # A partition without a start has no lowest offset to skip to.
            if high - low + 1 == len(part):
                outside = (F.col("partition") != low) if low == high else ~F.col("partition").between(low, high)
                out &= other | outside | (F.col("offset") >= min(int(partitions[p]) for p in part))
        if step > 1:
            table = F.array(*(F.lit(partitions.get(p)).cast("long") for p in range(numbers[-1] + 1)))
            start = F.get(table, F.col("partition"))
            out &= other | start.isNull() | (F.col("offset") >= start)
    return out


def kafka_reader_options(
    servers: str,
    topic: str,
    starting_offsets: str | Mapping[str, Mapping[str, int]] = "earliest",
    group_id_prefix: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``spark.read/readStream.format("kafka")`` on one topic.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a per-partition
    map ``{topic: {partition: offset}}``; with a map, list every partition.
    Spark manages consumer positions in its checkpoint, so no group offsets
    are committed; ``group_id_prefix`` only labels the consumers.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if isinstance(starting_offsets, str):
        opts["startingOffsets"] = starting_offsets
    else:
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()}
        )
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if extra:
        opts.update(extra)
    return opts


def read_kafka(spark: SparkSession, **options) -> DataFrame:
    """Batch read of a live topic (needs the Kafka connector on the classpath)."""
    return spark.read.format("kafka").options(**kafka_reader_options(**options)).load().select(*LOG_COLUMNS)


def union_logs(logs: Iterable[DataFrame]) -> DataFrame:
    logs = list(logs)
    out = logs[0]
    for other in logs[1:]:
        out = out.unionByName(other)
    return out
