"""Decoding rules: quarantine, encode/decode round trips, and made-up edge cases."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from tickweave.plans import enrichment as E

ID = ["topic", "partition", "offset"]


def test_wire_records_read_back(spark, small_dir):
    rows = {r.window_start_ws: r for r in E.enriched_prices(spark, small_dir).collect()}
    wire = E.enriched_wire_records(spark, small_dir).collect()
    assert len(wire) == len(rows)
    for w in wire:
        msg = json.loads(w.message)
        assert list(msg) == ["window_start_ws", "avg_fx_rate", "avg_price", "result"]
        r = rows[w.window_start_ws]
        assert msg["window_start_ws"] == r.window_start_ws.strftime("%Y-%m-%d %H:%M:%S")
        assert (msg["avg_fx_rate"], msg["avg_price"], msg["result"]) == (r.avg_fx_rate, r.avg_price, r.result)


# Made-up tick messages for the decoding rules: (value, expected (timez, price) or drop reason).
T0 = 1704067200000
CASES = [
    ('{"timez":1704067200000,"price":10.5}', (T0, 10.5)),
    ('{"timez":1704067201000}', (T0 + 1000, None)),
    ('{"timez":1704067201000,"price":null}', (T0 + 1000, None)),
    ('{"timez":1704067202000,"price":7,"x":1}', (T0 + 2000, 7.0)),
    ('{"timez":1704067203000,"price":"abc"}', (T0 + 3000, None)),
    ('{"timez":"1704067204000","price":"12.5"}', (T0 + 4000, 12.5)),
    ('{"timez":1704067205000,"price":NaN}', (T0 + 5000, None)),
    ('{"price": 1.5e3, "timez": "-17"}', (-17, 1500.0)),
    ('{"timez": 1704067206000, "price": " 12"}', (T0 + 6000, None)),
    ('{"timez": 1704067207000, "price": Infinity}', (T0 + 7000, None)),
    ('{"timez": 1704067208000, "price": 1e400}', (T0 + 8000, None)),
    ('{"Timez": 1704067209000}', "no_time"),
    ('{"price":3.0}', "no_time"),
    ("{}", "no_time"),
    ('{"timez": null}', "no_time"),
    ('{"timez":1704067204000.5,"price":1.0}', "bad_time"),
    ('{"timez":1704067204000.0,"price":1.0}', "bad_time"),
    ('{"timez":1.7E12,"price":1.0}', "bad_time"),
    ('{"timez":"1704067204000.0"}', "bad_time"),
    ('{"timez":9223372036854775807,"price":1.0}', "bad_time"),
    ('{"timez":99999999999999999999}', "bad_time"),
    ('{"timez":true}', "bad_time"),
    ('{"timez":1704067200000', "not_object"),
    ("plain text", "not_object"),
    ("[1, 2]", "not_object"),
    ("", "not_object"),
    ("null", "not_object"),
    (None, "not_object"),
]


def test_keys_lose_all_white_space_around_them(spark):
    from pyspark.sql import functions as F

    from tickweave.functions import decode as D

    df = spark.createDataFrame([("\tbtc usdt \r\n",), (None,)], "k string")
    assert [r[0] for r in df.select(D.normalized_key(F.col("k"))).collect()] == ["BTC USDT", None]


def test_text_cannot_bring_the_end_mark_along(spark):
    from pyspark.sql import functions as F

    from tickweave.functions import decode as D

    # Made-up texts that go on after their first value.
    texts = ['{"timez":1},{"_end":1}] junk', '{"timez":1},{"_end":"1"}]', '{"timez":1} {}', '{"timez":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.d is not None for r in df.select(D.json_fields(F.col("t"), ["timez"]).alias("d")).collect()] == [False, False, False, True]


def test_plain_messages_skip_the_json_reader_and_read_alike(spark):
    from pyspark.sql import functions as F

    from tickweave.functions import decode as D
    from tickweave.operators import ticks as K
    from tickweave.sources.logs import LOG_SCHEMA

    # Messages made up for the test: whether they are plain, then time and price (no time: dropped).
    cases = [
        ('{"price": 91.38762, "timez": 1772442000055}', True, 1772442000055, 91.38762),
        ('{"timez":1772442000055,"price":7}', True, 1772442000055, 7.0),
        ('{"price": 0.1, "timez": 99999999999999}', True, 99999999999999, 0.1),
        ('{"price": 1, "timez": 5}\n', False, 5, 1.0),
        ('{"price": -2.5, "timez": 5}', False, 5, -2.5),
        ('{"price": 1e3, "timez": 5}', False, 5, 1000.0),
        ('{"price": "8", "timez": "5"}', False, 5, 8.0),
        ('{"price": null, "timez": 5}', False, 5, None),
        ('{"price": 1, "timez": 5, "x": 2}', False, 5, 1.0),
        ('{"price": 1, "timez": 5}\u2028', False, None, None),
        ('{"price": 1, "timez": 5}{}', False, None, None),
        ('{"price": 1, "timez": 05}', False, None, None),
        ('{"price": 1, "timez": 5.0}', False, None, None),
        ('{"price": 1, "timez": 999999999999999}', False, None, None),
        (None, True, None, None),
    ]
    at = dt.datetime(2026, 3, 2)
    log = spark.createDataFrame([(b"A", c[0] and c[0].encode(), "t", 0, k, at, 0) for k, c in enumerate(cases)], LOG_SCHEMA)
    reader = log.select("offset", D.not_plain(F.col("value").cast("string"), "price").alias("rest"))
    assert {r.offset for r in reader.collect() if r.rest is None} == {k for k, c in enumerate(cases) if c[1]}
    got = {r.offset: (r.timez, r.price) for r in K.trade_ticks(log).collect()}
    assert got == {k: c[2:] for k, c in enumerate(cases) if c[2] is not None}
