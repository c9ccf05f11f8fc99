"""Decide which crawled URLs to keep, by host and path rules and by a list of URLs.

A list of URLs can be long, and few pages are on it. A blocked Bloom filter of the
listed URLs lets most pages pass without a join; only possible hits are joined with
the list itself, which removes the filter's false positives. The filter never
exceeds ``most_bytes``: a longer list makes it less selective, not the result less
exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BLOCK_WORDS = 8  # 64-bit words in a block, one cache line
PROBES = 6  # bits that a URL sets in its block
BITS_PER_URL = 12

# Query parameters that say how a page was reached, not which page it is.
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid)"


def host(url: Column) -> Column:
    """Host in lower-case ASCII letters: from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Drops scheme, ``www.`` or ``m.``, fragment, tracking parameters, a closing
    slash and ``.html``. Null for a null URL or one without ``://``.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, rf"(^|&){TRACKING}=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    page = F.concat(
        F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), r"(\.html|/)$", "")
    )
    whole = F.when(query == "", page).otherwise(F.concat(page, F.lit("?"), query))
    return F.when(host(url) != "", whole)


def rule_for(host_: Column, path_: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits; null if none does.

    A rule ``(verdict, host, path)`` fits its host and all subdomains where the
    path starts with the rule's. Of rules of one length the first listed wins.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2]), reverse=True)[::-1]:
        fits = ((host_ == rule_host) | host_.endswith("." + rule_host)) & path_.startswith(rule_path)
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, named).otherwise(out)
    return out


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and its bits in that block as positions (one row per probe)."""
    block = (hashes >> np.uint64(32)) % np.uint64(blocks)
    step = (hashes & np.uint64(0xFFFF)) | np.uint64(1)
    start = (hashes >> np.uint64(16)) & np.uint64(0xFFFF)
    bits = (start + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(64 * BLOCK_WORDS)
    return block, bits


def build_filter(listed: DataFrame, blocks: int) -> np.ndarray:
    """Blocked Bloom filter of the ``hash`` column, as 64-bit words.

    Tasks turn hashes into single bits of the filter and Spark merges them, so
    what reaches the driver is at most the filter itself.
    """

    def words(batches):
        for batch in batches:
            block, bits = _place(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), blocks)
            at = (block * np.uint64(BLOCK_WORDS) + bits // np.uint64(64)).ravel().astype(np.int64)
            mask = (np.uint64(1) << (bits % np.uint64(64))).ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(mask)], ["at", "mask"])

    merged = listed.select("hash").mapInArrow(words, "at long, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask"))
    table = merged.toArrow()
    out = np.zeros(blocks * BLOCK_WORDS, np.uint64)
    out[table["at"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    return out


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: list[tuple[str, str, str]] = (),
    page_id: str = "page_id",
    url: str = "url",
    listed_url: str = "url",
    most_bytes: int = 16 << 20,
) -> DataFrame:
    """Verdict on every page.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``listed``. A fitting rule decides; otherwise pages whose
    canonical URL is listed are blocked and all others allowed. A null URL, or
    one without ``://``, has empty host and path and is never listed. Repeated
    rows are judged alike; other columns are ignored.
    """
    known = listed.select(canonical(F.col(listed_url)).alias("known")).where("known IS NOT NULL").distinct()
    count = known.count()
    blocks = max(1, min(most_bytes // (8 * BLOCK_WORDS), -(-count * BITS_PER_URL // (64 * BLOCK_WORDS))))
    shared = pages.sparkSession.sparkContext.broadcast(
        build_filter(known.select(F.xxhash64("known").alias("hash")), blocks)
    )

    @arrow_udf("boolean")
    def possible(hashes: pa.Array) -> pa.Array:
        block, bits = _place(hashes.to_numpy(zero_copy_only=False).view(np.uint64), blocks)
        words = shared.value[(block * np.uint64(BLOCK_WORDS) + bits // np.uint64(64)).astype(np.int64)]
        return pa.array(((words >> (bits % np.uint64(64))) & np.uint64(1)).all(axis=0))

    address, key = F.col(url), canonical(F.col(url))
    decided = pages.select(
        F.col(page_id).alias("page_id"), host(address).alias("host"), path(address).alias("path"), key.alias("key")
    ).withColumn("decided", rule_for(F.col("host"), F.col("path"), rules))
    hit = F.col("key").isNotNull() & possible(F.xxhash64("key"))
    decided = decided.withColumn("hit", hit)
    sure = decided.where(~F.col("hit")).withColumn("listed", F.lit(False))
    checked = (
        decided.where("hit").join(known, F.col("key") == F.col("known"), "left").withColumn("listed", F.col("known").isNotNull())
    )
    return (
        sure.unionByName(checked.drop("known"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("decided.rule").alias("rule"),
            F.coalesce(F.col("decided.verdict"), F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
            "listed",
        )
    )
