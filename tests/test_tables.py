"""Merged tables: results independent of batch split and order, re-runs change nothing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import assert_same
from tickweave.plans import enrichment as E
from tickweave.plans import results as R
from tickweave.plans import tables as TB


def _batches(log, n, rnd):
    """Overlapping offset-range batches of a log, in shuffled order with one repeat."""
    bounds = log.agg(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1] + 1
    cuts = sorted(rnd.sample(range(lo + 1, hi), n - 1))
    edges = [lo, *cuts, hi]
    parts = [(edges[i], min(edges[i + 1] + 50, hi)) for i in range(n)]
    rnd.shuffle(parts)
    parts.append(parts[0])
    return [log.where((F.col("offset") >= a) & (F.col("offset") < b)) for a, b in parts]


def test_upsert_any_batches(spark, small_dir, tmp_path):
    rnd = random.Random(5)
    log = spark.read.parquet(f"{small_dir}/enriched_log.parquet")
    root = str(tmp_path / "upsert")
    for b in _batches(log, 3, rnd):
        TB.upsert_enriched(spark, root, b)
    got = TB.read_enriched_table(spark, root)
    once = TB.enriched_upsert(spark, small_dir)
    assert sorted(got.collect()) == sorted(once.collect())
    # Brute force: latest arrival per key, and the number of distinct records.
    rows = R.enriched_scan(spark, small_dir).where("symbol IS NOT NULL").collect()
    best, count = {}, {}
    for r in rows:
        k = (r.symbol, r.window_start_ws)
        count[k] = count.get(k, 0) + 1
        if k not in best or (r.arrived, r.partition, r.offset) > (best[k].arrived, best[k].partition, best[k].offset):
            best[k] = r
    table = {(r.symbol, r.window_start_ws): r for r in once.collect()}
    assert table.keys() == best.keys()
    for k, r in table.items():
        assert (r.avg_fx_rate, r.avg_price, r.result, r.versions) == (
            best[k].avg_fx_rate, best[k].avg_price, best[k].result, count[k]
        )


def test_backfill_replaces_only_its_range(spark, small_dir, tmp_path):
    table = str(tmp_path / "backfill_one")
    utc = dt.timezone.utc
    lo = dt.datetime(2026, 3, 2, 10, 0, tzinfo=utc)
    TB.backfill_range(spark, small_dir, table, lo, lo + dt.timedelta(minutes=30))
    rows = TB.read_backfill_table(spark, table).collect()
    assert rows and all(
        dt.datetime(2026, 3, 2, 10, 0) <= r.window_start_ws < dt.datetime(2026, 3, 2, 10, 30) for r in rows
    )
    TB.backfill_range(spark, small_dir, table, lo, lo + dt.timedelta(minutes=30))
    assert sorted(TB.read_backfill_table(spark, table).collect()) == sorted(rows)


def test_tables_match_duckdb_sql(spark, small_dir):
    from helpers import duck

    for job, sql, key in [
        (TB.tick_archive_export, TB.TICK_ARCHIVE_EXPORT_SQL, ["topic", "partition", "offset"]),
        (TB.enriched_upsert, TB.ENRICHED_UPSERT_SQL, ["symbol", "window_start_ws"]),
        (TB.enriched_backfill_merge, TB.ENRICHED_BACKFILL_MERGE_SQL, ["symbol", "window_start_ws"]),
    ]:
        actual = job(spark, small_dir).toPandas()
        assert_same(actual, duck(small_dir, sql)[list(actual.columns)], key)


def test_insert_leaves_existing_files_alone(spark, tmp_path):
    import glob

    from pyspark.sql import functions as F

    from tickweave.operators import merge as M

    table, rows = str(tmp_path / "t"), spark.range(6).select("id", (F.col("id") % 3).alias("part"))
    M.insert_absent(spark, table, rows.where("id < 4"), ["id"], ["part"])
    before = set(glob.glob(f"{table}/*/*.parquet"))
    M.insert_absent(spark, table, rows.where("part = 1"), ["id"], ["part"])
    after = set(glob.glob(f"{table}/*/*.parquet"))
    assert before < after and all("part=1" in f for f in after - before)
    assert sorted(r.id for r in M.read_rows(spark, table, rows.schema).collect()) == [0, 1, 2, 3, 4]
    touched = spark.read.parquet(table).where(M.values_filter(rows.where("part = 1"), ["part"]))
    plan = touched._jdf.queryExecution().toString()
    assert "PartitionFilters: []" not in plan


def test_backfill_does_not_depend_on_the_local_time_zone(spark, small_dir, tmp_path, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        table = str(tmp_path / "zoned")
        for _ in range(2):
            TB.backfill_range(spark, small_dir, table, "2026-03-02 09:00:00", dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc))
        rows = TB.read_backfill_table(spark, table)
        assert rows.count() == rows.select("symbol", "window_start_ws").distinct().count() > 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_archive_build_holds_each_jobs_rows_and_can_be_repeated(spark, odd_dir, tmp_path):
    from helpers import duck

    from tickweave.sources.logs import FX_LOG, TRADE_LOG

    expected, root = duck(odd_dir, TB.MARKET_ARCHIVE_BUILD_SQL), str(tmp_path / "tables")
    part = str(tmp_path / "shorter")
    for name in (TRADE_LOG, FX_LOG):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").where("offset % 3 = 0").write.parquet(f"{part}/{name}.parquet")
    for base in (part, odd_dir, odd_dir):
        account = TB.market_archive_build(spark, base, root)
    assert_same(account.toPandas(), expected, ["dataset", "day"])
    converted = spark.read.parquet(f"{root}/converted").drop("day")
    assert_same(converted.toPandas(), E.symbol_enriched_prices(spark, odd_dir).toPandas(), ["symbol", "window_start_ws"])


def test_late_ticks_revise_converted_prices(spark, odd_dir, tmp_path):
    root = str(tmp_path / "revised")
    trades, rates = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("trade_log", "fx_log"))
    # The rates are ahead of the trades, and one batch comes twice.
    for t, r in [(0, 2), (2, 1), (1, 0), (2, 1)]:
        TB.revise_converted(spark, root, trades.where(F.col("offset") % 3 == t), rates.where(F.col("offset") % 3 == r))
    expected = E.symbol_enriched_prices(spark, odd_dir).toPandas()
    assert_same(TB.read_revised(spark, root).toPandas(), expected, ["symbol", "window_start_ws"])
    before = sorted(TB.read_revised(spark, root).collect(), key=str)
    TB.revise_converted(spark, root, trades.where("false"), rates.where("false"))
    assert sorted(TB.read_revised(spark, root).collect(), key=str) == before


def test_a_prepared_batch_is_not_computed_again(spark, tmp_path, monkeypatch):
    from tickweave.operators import merge as M

    def batch(*ids):
        return spark.createDataFrame([(i, i % 2) for i in ids], "id long, part int")

    path = str(tmp_path / "table")
    M.insert_absent(spark, path, batch(1, 2), ["id"], ["part"], prepared=True)
    monkeypatch.setattr(M, "materialized", None)
    M.insert_absent(spark, path, batch(2, 3, 4), ["id"], ["part"], prepared=True)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]
