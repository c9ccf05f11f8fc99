"""Audits of archived topic logs: extents, gaps, copies, retries, consumer positions.

All inputs are DataFrames in the log layout (see ``sources.logs``) or the
consumer-group commit history (``group_id, topic, partition,
committed_offset, committed_at, metadata``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import session
from tickweave.operators.sequence import earlier_equal, runs_missing
from tickweave.sources.logs import LOG_COLUMNS, RECORD_ID, distinct_records, from_offsets

PARTITION = ["topic", "partition"]


def partition_ranges(log: DataFrame) -> DataFrame:
    """Extent of each partition.

    Returns ``topic, partition, first_offset, last_offset, records, missing,
    first_arrival, last_arrival``; ``records`` counts distinct offsets.
    """
    ids = log.select(*RECORD_ID, "timestamp").distinct()
    agg = ids.groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count("offset").alias("records"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    return agg.select(
        *PARTITION,
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "first_arrival",
        "last_arrival",
    )


def offset_gaps(log: DataFrame) -> DataFrame:
    """Runs of offsets missing inside each partition: ``topic, partition, gap_start, gap_end, size``."""
    runs = runs_missing(log.select(*RECORD_ID), PARTITION, "offset", step=1)
    return runs.select(*PARTITION, "gap_start", "gap_end", F.col("missing").alias("size"))


def archive_copies(log: DataFrame) -> DataFrame:
    """Records held by more than one archived row.

    Returns ``topic, partition, offset, copies, identical``; ``identical`` is
    true when all rows of the record are equal in every column (nulls equal).

    Only ids and row fingerprints (two independent hashes of all columns) are
    shuffled to count copies.  Copies with different fingerprints certainly
    differ.  Records whose copies share one fingerprint are confirmed on
    their full rows, which a semi-join on the repeated ids fetches.
    """
    fp = log.select(
        *RECORD_ID, F.xxhash64(*LOG_COLUMNS).alias("_h1"), F.hash(*LOG_COLUMNS).alias("_h2")
    )
    per_fp = fp.groupBy(*RECORD_ID, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_fp.groupBy(*RECORD_ID).agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("_prints")
    ).where(F.col("copies") > 1)
    repeated = session.materialized(repeated)
    to_confirm = repeated.where(F.col("_prints") == 1).select(*RECORD_ID)
    rows = log.join(to_confirm, on=RECORD_ID, how="left_semi")
    variants = rows.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_variants")
    )
    out = repeated.join(variants, on=RECORD_ID, how="left")
    same = (F.col("_prints") == 1) & (F.coalesce(F.col("_variants"), F.lit(0)) == 1)
    return out.select(*RECORD_ID, "copies", same.alias("identical"))


def repeated_sends(
    records: DataFrame,
    within_ms: int = 5000,
) -> DataFrame:
    """Records whose exact key and value bytes were sent earlier in the partition.

    ``records`` are log records (archive copies allowed).  A record is a
    repeat when a lower offset of its partition holds identical key and value
    bytes (null keys equal) with a timestamp at most ``within_ms`` before its
    own; the greatest such offset is its original.  Returns ``topic, partition, offset,
    original_offset, delay_ms``.
    """
    ms = F.floor(F.unix_micros("timestamp") / 1000).cast("long")
    # A digest of 16 bytes stands for the message; the key's length keeps it apart from the value.
    sent = F.concat(F.coalesce(F.octet_length("key"), F.lit(-1)).cast("string").cast("binary"), F.lit(b":"), F.coalesce("key", F.lit(b"")), F.coalesce("value", F.lit(b"")))
    sends = records.select(*PARTITION, F.unhex(F.left(F.sha2(sent, 256), F.lit(32))).alias("sent"), "offset", ms.alias("_ms"))
    found = earlier_equal(sends, [*PARTITION, "sent"], ["offset"], "_ms", within_ms)
    return found.select(
        *RECORD_ID,
        F.col("_earlier.offset").alias("original_offset"),
        (F.col("_ms") - F.col("_earlier._ms")).alias("delay_ms"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """The current position of each (group_id, topic, partition).

    The commit with the greatest ``committed_at`` wins; ties go to the greater
    offset.  Returns ``group_id, topic, partition, committed_offset,
    committed_at, commits`` where ``commits`` counts every commit row.
    """
    keys = ["group_id", *PARTITION]
    agg = commits.groupBy(*keys).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_last"),
        F.count(F.lit(1)).alias("commits"),
    )
    return agg.select(
        *keys,
        F.col("_last.committed_offset").alias("committed_offset"),
        F.col("_last.committed_at").alias("committed_at"),
        "commits",
    )


def consumer_lag(latest: DataFrame, log: DataFrame) -> DataFrame:
    """Offsets each group trails the end of each partition it has committed on.

    ``lag`` is ``end_offset - committed_offset`` for a real commit and
    ``end_offset - first_offset`` when nothing is committed (-1); null when
    the partition has no archived records.
    """
    ends = log.groupBy(*PARTITION).agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )
    j = latest.join(ends, on=PARTITION, how="left")
    lag = F.when(F.col("committed_offset") >= 0, F.col("end_offset") - F.col("committed_offset")).otherwise(
        F.col("end_offset") - F.col("first_offset")
    )
    return j.select(
        "group_id", *PARTITION, "committed_offset", "first_offset", "end_offset", lag.alias("lag")
    )


def scan_from_commits(log: DataFrame, latest: DataFrame, group_id: str) -> DataFrame:
    """Records from each partition's committed position for ``group_id``.

    Every partition of the log is covered; where the group has no commit, or
    committed -1, reading starts at the partition's first offset.  Archive
    copies appear once.
    """
    return distinct_records(log.where(from_offsets(start_offsets(latest, group_id)))).select(*LOG_COLUMNS)


def start_offsets(latest: DataFrame, group_id: str) -> dict[str, dict[int, int]]:
    """A group's committed offsets by topic and partition, as the readers of logs and topics take them."""
    mine = latest.where((F.col("group_id") == F.lit(group_id)) & (F.col("committed_offset") >= 0))
    out: dict[str, dict[int, int]] = {}
    # One row per partition that the group has read.
    for r in mine.select(*PARTITION, "committed_offset").collect():
        out.setdefault(r["topic"], {})[r["partition"]] = r["committed_offset"]
    return out
