"""Log audit jobs against DuckDB SQL and brute-force checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import assert_same, duck
from tickweave.plans import logs as L

ID = ["topic", "partition", "offset"]
CASES = [
    ("trade_log_replay", L.trade_log_replay, L.TRADE_LOG_REPLAY_SQL, ID),
    ("fx_log_replay", L.fx_log_replay, L.FX_LOG_REPLAY_SQL, ID),
    ("latest_group_offsets", L.latest_group_offsets, L.LATEST_GROUP_OFFSETS_SQL, ["group_id", "topic", "partition"]),
    ("consumer_lag", L.consumer_lag, L.CONSUMER_LAG_SQL, ["group_id", "topic", "partition"]),
    ("log_scan_from_offsets", L.log_scan_from_offsets, L.LOG_SCAN_FROM_OFFSETS_SQL, ID),
    ("partition_offset_ranges", L.partition_offset_ranges, L.PARTITION_OFFSET_RANGES_SQL, ["topic", "partition"]),
    ("offset_gaps", L.offset_gaps, L.OFFSET_GAPS_SQL, ["topic", "partition", "gap_start"]),
    ("archive_duplicate_rows", L.archive_duplicate_rows, L.ARCHIVE_DUPLICATE_ROWS_SQL, ID),
    ("topic_refill", L.topic_refill, L.TOPIC_REFILL_SQL, ID),
    ("producer_retry_duplicates", L.producer_retry_duplicates, L.PRODUCER_RETRY_DUPLICATES_SQL, ID),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_duckdb_sql(spark, name, job, sql, key, folder):
    base = data_dir(folder)
    actual = job(spark, base).toPandas()
    expected = duck(base, sql)
    assert_same(actual, expected[list(actual.columns)], key)


def test_gap_sizes_sum_to_missing(spark, small_dir):
    gaps = L.offset_gaps(spark, small_dir).groupBy("topic", "partition").agg(F.sum("size").alias("m"))
    ranges = L.partition_offset_ranges(spark, small_dir).select("topic", "partition", "missing")
    j = ranges.join(gaps, ["topic", "partition"], "left").fillna(0, ["m"])
    assert j.where("missing != m").count() == 0


def test_replay_count_is_distinct_ids(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/trade_log.parquet")
    assert L.trade_log_replay(spark, odd_dir).count() == log.select(*ID).distinct().count()


def test_archive_copies_detects_unequal_copies(spark):
    from tickweave.operators import audit as A

    # Made-up archive rows: an exact copy, a copy that differs in value, and one that differs by a null key.
    rows = [
        (b"K", b"v1", "t", 0, 1, 0),
        (b"K", b"v1", "t", 0, 1, 0),
        (b"K", b"v2", "t", 0, 2, 0),
        (b"K", b"v3", "t", 0, 2, 0),
        (None, b"v4", "t", 0, 3, 0),
        (b"v4", None, "t", 0, 3, 0),
        (b"K", b"v5", "t", 0, 4, 0),
    ]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestampType int")
    df = df.withColumn("timestamp", F.lit("2024-01-01 00:00:00").cast("timestamp")).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )
    got = {r.offset: (r.copies, r.identical) for r in A.archive_copies(df).collect()}
    assert got == {1: (2, True), 2: (2, False), 3: (2, False)}


def test_retry_is_found_behind_a_later_send(spark):
    from tickweave.operators import audit as A

    # Made-up sends of one message at 0, 4 and 3 s: the third is 3 s after the first, not after the second.
    rows = [(None, b"v", "t", 0, offset, at) for offset, at in [(1, 0), (2, 4), (3, 3), (4, 60)]]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, at long")
    df = df.withColumn("timestamp", F.timestamp_seconds("at"))
    got = {r.offset: (r.original_offset, r.delay_ms) for r in A.repeated_sends(df.union(df)).collect()}
    assert got == {2: (1, 4000), 3: (1, 3000)}


def test_jobs_give_the_same_over_refilled_topics(spark, odd_dir, tmp_path):
    from tickweave.plans import enrichment as E

    folder = str(tmp_path / "topics")
    L.topic_refill(spark, odd_dir, folder)
    for job in (E.price_windows, E.fx_windows, E.enriched_prices):
        key = [job(spark, odd_dir).columns[0]]
        assert_same(job(spark, folder).toPandas(), job(spark, odd_dir).toPandas(), key)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        L.topic_refill(spark, odd_dir, folder)


def test_start_offsets_reach_the_scan(spark, tiny_dir, capsys):
    L.log_scan_from_offsets(spark, tiny_dir).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(offset," in scans[0]


@pytest.mark.parametrize("missing", [None, 1234])
def test_start_offsets_of_many_partitions_are_looked_up(spark, missing):
    from tickweave.sources.logs import from_offsets

    # A made-up topic of 2,000 partitions with 6 records each; of one partition no offset is committed.
    starts = {"t": {p: p % 7 for p in range(2000) if p != missing}, "u": {0: 9}}
    condition = from_offsets(starts)
    rows = spark.range(12_000).selectExpr("'t' AS topic", "CAST(id % 2000 AS INT) AS partition", "id div 2000 AS offset")
    got = {(r.partition, r.offset) for r in rows.where(condition).collect()}
    assert got == {(p, o) for p in range(2000) for o in range(6) if o >= starts["t"].get(p, 0)}
    assert str(condition).count(">=") < 40
