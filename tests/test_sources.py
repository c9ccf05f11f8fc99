"""Source helpers: Kafka options, scan widening, table paths, session work folders."""

from __future__ import annotations

import json

from tickweave import session
from tickweave.sources import logs as S


def test_small_table_is_spread_on_request(spark, tiny_dir):
    df = S.read_table(spark, tiny_dir, S.TRADE_LOG, tasks=6)
    assert df.rdd.getNumPartitions() == 6
    assert df.count() == spark.read.parquet(S.table_path(tiny_dir, S.TRADE_LOG)).count()


def test_work_dirs_are_fresh_and_below_the_checkpoint_dir(spark):
    a, b = session.new_work_dir(spark, "x"), session.new_work_dir(spark, "x")
    assert a != b and a.startswith(session.work_root(spark))


def test_table_path():
    assert S.table_path("/data/", "trade_log") == "/data/trade_log.parquet"


def test_command_line_writes_a_job_result(spark, tiny_dir, tmp_path):
    from tickweave.__main__ import main

    out = str(tmp_path / "converted")
    main(["enriched_prices", tiny_dir, "--out", out])
    from tickweave.plans import enrichment as E

    assert sorted(spark.read.parquet(out).collect()) == sorted(E.enriched_prices(spark, tiny_dir).collect())
