"""Jobs over the archived topic logs themselves: replay, resume, extents,
gaps, copies, retries and consumer-group positions, and the refill of topics.

The three archived topics (trades, FX rates, enriched results) share Kafka's
record layout; jobs that look at "the archive" read all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators import audit as A
from tickweave.operators import ticks as K
from tickweave.operators.sequence import numbered
from tickweave.plans.ticks import TRADE_TICKS_CTE
from tickweave.sources.logs import (
    ENRICHED_LOG,
    FX_LOG,
    GROUP_OFFSETS,
    LOG_COLUMNS,
    RECORD_ID,
    TRADE_LOG,
    read_log,
    read_table,
    replay,
    table_path,
    union_logs,
)

ALL_LOGS = (TRADE_LOG, FX_LOG, ENRICHED_LOG)
GROUP = "enrich-job"


def _archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return union_logs(read_log(spark, base_dir, name) for name in ALL_LOGS)


def trade_log_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade-topic record from the earliest offset, undecoded, once each."""
    session.prepare(spark)
    return replay(read_log(spark, base_dir, TRADE_LOG))


def fx_log_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every FX-topic record from the earliest offset, undecoded, once each."""
    session.prepare(spark)
    return replay(read_log(spark, base_dir, FX_LOG))


def latest_group_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current committed position of every consumer group on every partition."""
    session.prepare(spark)
    return A.latest_commits(read_table(spark, base_dir, GROUP_OFFSETS))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each group's latest commit trails each partition's end."""
    session.prepare(spark)
    latest = A.latest_commits(read_table(spark, base_dir, GROUP_OFFSETS))
    return A.consumer_lag(latest, _archive(spark, base_dir))


def log_scan_from_offsets(spark: SparkSession, base_dir: str, group_id: str = GROUP) -> DataFrame:
    """Trade records from each partition's committed position of a group."""
    session.prepare(spark)
    latest = A.latest_commits(read_table(spark, base_dir, GROUP_OFFSETS))
    return A.scan_from_commits(read_log(spark, base_dir, TRADE_LOG), latest, group_id)


def partition_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last offset, record count and missing offsets of each partition."""
    session.prepare(spark)
    return A.partition_ranges(_archive(spark, base_dir))


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of offsets missing inside each archived partition."""
    session.prepare(spark)
    return A.offset_gaps(_archive(spark, base_dir))


def archive_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the archive holds more than once, and whether the copies agree."""
    session.prepare(spark)
    return A.archive_copies(_archive(spark, base_dir))


def producer_retry_duplicates(spark: SparkSession, base_dir: str, within_ms: int = 5000) -> DataFrame:
    """Trade records re-sent by a producer: same key and value bytes within seconds."""
    session.prepare(spark)
    log = read_log(spark, base_dir, TRADE_LOG)
    found = session.materialized(A.repeated_sends(log, within_ms))
    # Only what was sent again is decoded. Equal messages are kept or dropped alike.
    kept = K.kept_records(log.join(found, RECORD_ID, "left_semi"), K.TRADE_MEASURE, dedupe=False)
    return found.join(kept, RECORD_ID, "left_semi")


def topic_refill(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Refill the trade and rate topics from their archives after a reset.

    Each topic starts anew with a single partition 0, whose offsets count its
    records in order of arrival from 0. Copies of a record go in once; keys, values
    and times stay as they are. The topics are written to ``folder``, a new one
    unless given, under the names of the archives, so that every job can run on
    them; a topic that is already there is an error. Returns all records: the log
    columns, ``source_partition`` and ``source_offset``.
    """
    session.prepare(spark)
    folder = folder or session.new_work_dir(spark, "topics")
    for name in (TRADE_LOG, FX_LOG):
        records = replay(read_log(spark, base_dir, name)).withColumnsRenamed(
            {"partition": "source_partition", "offset": "source_offset"}
        )
        records = numbered(records, ["topic"], ["timestamp", "source_partition", "source_offset"], "offset")
        records = records.withColumn("partition", F.lit(0))
        records.select(*LOG_COLUMNS, "source_partition", "source_offset").write.parquet(table_path(folder, name))
    topics = union_logs(read_table(spark, folder, name) for name in (TRADE_LOG, FX_LOG))
    first = ["topic", "partition", "offset"]
    return topics.select(*first, *(c for c in topics.columns if c not in first))


# Expected results as DuckDB SQL ------------------------------------------------------

_ARCHIVE = """archive AS (
  SELECT * FROM trade_log UNION ALL SELECT * FROM fx_log UNION ALL SELECT * FROM enriched_log
)"""

TRADE_LOG_REPLAY_SQL = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\", timestampType FROM trade_log"
FX_LOG_REPLAY_SQL = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\", timestampType FROM fx_log"

LATEST_GROUP_OFFSETS_SQL = """
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
       max(committed_at) AS committed_at, count(*) AS commits
FROM group_offsets GROUP BY group_id, topic, "partition"
"""

CONSUMER_LAG_SQL = "WITH " + _ARCHIVE + """,
latest AS (""" + LATEST_GROUP_OFFSETS_SQL + """),
ends AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
         FROM archive GROUP BY ALL)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, e.first_offset, e.end_offset,
       CASE WHEN l.committed_offset >= 0 THEN e.end_offset - l.committed_offset
            ELSE e.end_offset - e.first_offset END AS lag
FROM latest l LEFT JOIN ends e USING (topic, "partition")
"""

LOG_SCAN_FROM_OFFSETS_SQL = """
WITH latest AS (""" + LATEST_GROUP_OFFSETS_SQL + """),
starts AS (
  SELECT t.topic, t."partition",
         CASE WHEN l.committed_offset >= 0 THEN l.committed_offset ELSE min(t."offset") END AS s
  FROM trade_log t LEFT JOIN (SELECT * FROM latest WHERE group_id = 'enrich-job') l
    ON t.topic = l.topic AND t."partition" = l."partition"
  GROUP BY t.topic, t."partition", l.committed_offset
)
SELECT DISTINCT key, value, t.topic, t."partition", "offset", "timestamp", timestampType
FROM trade_log t JOIN starts s ON t.topic = s.topic AND t."partition" = s."partition"
WHERE t."offset" >= s.s
"""

PARTITION_OFFSET_RANGES_SQL = "WITH " + _ARCHIVE + """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM archive GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = "WITH " + _ARCHIVE + """,
o AS (SELECT DISTINCT topic, "partition", "offset" FROM archive),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS size
FROM p WHERE "offset" - prev > 1
"""

ARCHIVE_DUPLICATE_ROWS_SQL = "WITH " + _ARCHIVE + """,
d AS (SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, count(*) AS n
      FROM archive GROUP BY ALL)
SELECT topic, "partition", "offset", sum(n)::BIGINT AS copies, count(*) = 1 AS identical
FROM d GROUP BY topic, "partition", "offset" HAVING sum(n) > 1
"""

PRODUCER_RETRY_DUPLICATES_SQL = "WITH" + TRADE_TICKS_CTE + """,
kept AS (
  SELECT DISTINCT l.* FROM trade_log l
  JOIN trade_ticks t ON l.topic = t.topic AND l."partition" = t."partition" AND l."offset" = t."offset"
),
p AS (
  SELECT topic, "partition", "offset", "timestamp",
         lag("offset") OVER w AS original_offset, lag("timestamp") OVER w AS orig_ts
  FROM kept WINDOW w AS (PARTITION BY topic, "partition", key, value ORDER BY "offset")
)
SELECT topic, "partition", "offset", original_offset,
       (epoch_us("timestamp") - epoch_us(orig_ts)) // 1000 AS delay_ms
FROM p
WHERE original_offset IS NOT NULL
  AND (epoch_us("timestamp") - epoch_us(orig_ts)) // 1000 BETWEEN 0 AND 5000
"""

TOPIC_REFILL_SQL = """
WITH records AS (SELECT DISTINCT * FROM trade_log UNION ALL SELECT DISTINCT * FROM fx_log)
SELECT topic, 0 AS "partition",
       row_number() OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset") - 1 AS "offset",
       key, value, "timestamp", timestampType, "partition" AS source_partition, "offset" AS source_offset
FROM records"""
