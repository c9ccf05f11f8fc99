"""Remove lines that many documents share, such as menus and notices.

Lines are counted once over the corpus. Those to be removed go into an index of
compact arrays: a minimal perfect hash gives each line a slot of its own, which
holds a fingerprint and the number of documents. Documents then probe the arrays
in memory instead of being joined with their lines.

The index is split into shards by line hash. Each shard is built by one task, and
documents meet only as many shards at a time as fit into ``most_bytes``.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickweave.llm.words import mixed, utf8
from tickweave.session import materialized

LINES_PER_SHARD = 1 << 20


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Each level is a bit array. A key that no other key meets there owns its bit,
    and its slot is the number of bits set before; the others try the next level.
    """

    def __init__(self, keys: np.ndarray, spread: float = 1.7, most_levels: int = 40):
        self.levels, start = [], 0
        while len(keys) and len(self.levels) < most_levels:
            bits = int(len(keys) * spread) // 64 * 64 + 64
            at = self._at(keys, len(self.levels), bits)
            alone = np.bincount(at, minlength=bits) == 1
            packed = np.packbits(alone, bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed) + start
            self.levels.append((bits, packed, before.astype(np.uint32)))
            start += int(alone.sum())
            keys = keys[~alone[at]]
        self.rest, self.size = np.sort(keys), start + len(keys)

    @staticmethod
    def _at(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mixed(keys + np.uint64(level + 1)) % np.uint64(bits)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; any slot, or -1, for a key that was not given at the start."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, packed, before) in enumerate(self.levels):
            at = self._at(keys[open_], level, bits)
            word, bit = packed[at >> 6], (at & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) == 1
            earlier = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[own]] = (before[at >> 6] + earlier)[own]
            open_ = open_[~own]
        if len(self.rest) and len(open_):
            at = np.minimum(np.searchsorted(self.rest, keys[open_]), len(self.rest) - 1)
            found = self.rest[at] == keys[open_]
            out[open_[found]] = at[found] + self.size - len(self.rest)
        return out


class LineCounts:
    """Number of documents of each indexed line, by line hash."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.hash = PerfectHash(keys)
        slots = self.hash.slots(keys)
        self.fingerprints = np.empty(len(keys), np.uint64)
        self.counts = np.empty(len(keys), np.uint32)
        self.fingerprints[slots] = keys
        self.counts[slots] = np.minimum(counts, 2**32 - 1)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Document counts up to 2**32 - 1; 0 for lines that are not indexed."""
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == keys)
        return np.where(known, self.counts[slots], 0)


def line_key(line: bytes) -> bytes:
    """What makes lines equal: no blanks at the ends, A-Z in lower case."""
    return line.strip().lower()


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def count_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """``line`` (hash of its key) and ``n_docs`` of every line that is not blank."""

    def lines(batches):
        for batch in batches:
            for doc in utf8(batch.column(0)):
                if keys := {line_key(line) for line in (doc or b"").split(b"\n")} - {b""}:
                    yield pa.RecordBatch.from_arrays([pa.array(_hashes(keys).view(np.int64))], ["line"])

    return documents.select(F.col(text)).mapInArrow(lines, "line long").groupBy("line").agg(F.count("*").alias("n_docs"))


def index_lines(counted: DataFrame, least_docs: int) -> tuple[DataFrame, int]:
    """The lines of at least ``least_docs`` documents, as ``shard`` and ``arrays``; the number of shards."""
    counted = materialized(counted.where(F.col("n_docs") >= least_docs))
    shards = max(1, -(-counted.count() // LINES_PER_SHARD))

    def build(table: pa.Table) -> pa.Table:
        index = LineCounts(table["line"].to_numpy().view(np.uint64), table["n_docs"].to_numpy())
        return pa.table({"shard": table["shard"][:1], "arrays": pa.array([pickle.dumps(index)], pa.binary())})

    sharded = counted.withColumn("shard", F.pmod(F.col("line"), F.lit(shards)))
    return materialized(sharded.groupBy("shard").applyInArrow(build, "shard long, arrays binary")), shards


def _passes(index: DataFrame, most_bytes: int) -> list[list[int]]:
    """Shards grouped so that each group fits into memory."""
    out, size = [[]], 0
    for shard, n in sorted(index.select("shard", F.length("arrays")).collect()):
        if out[-1] and size + n > most_bytes:
            out, size = [*out, []], 0
        out[-1].append(shard)
        size += n
    return out


def drop_common_lines(
    documents: DataFrame, least_docs: int = 10, text: str = "text", most_bytes: int = 128 << 20
) -> DataFrame:
    """Remove every line found in at least ``least_docs`` documents, from all of them.

    Returns one row per input row: ``row`` (the input columns as a struct),
    ``n_lines`` (before), ``n_dropped`` and ``kept`` (the other lines, joined).
    A null or empty text is one empty line; blank lines are never removed. Each
    row counts as a document, also if it repeats another.
    """
    index, shards = index_lines(count_lines(documents, text), least_docs)
    spark, passes = documents.sparkSession, _passes(index, most_bytes)
    whole = F.coalesce(F.col(text), F.lit(""))
    out = documents.select(
        F.struct("*").alias("row"),
        F.regexp_count(whole, F.lit("\n")).cast("long").alias("others"),
        F.struct(whole.alias("kept"), F.lit(0).cast("long").alias("n_dropped")).alias("state"),
    )
    for n, group in enumerate(passes):
        arrays = {r["shard"]: r["arrays"] for r in index.where(F.col("shard").isin(group)).collect()}
        probe = _probe(spark.sparkContext.broadcast(arrays), least_docs, shards)
        out = out.withColumn("state", probe("state"))
        if n + 1 < len(passes):
            out = materialized(out)
    return out.select("row", (F.col("others") + 1).alias("n_lines"), "state.n_dropped", "state.kept")


def _probe(shared, least_docs: int, shards: int):
    """A column function that drops the lines which the given shards count often enough."""
    loaded: dict[int, LineCounts] = {}

    @arrow_udf("struct<kept:string,n_dropped:long>")
    def probe(state: pa.Array) -> pa.Array:
        if not loaded:
            loaded.update((s, pickle.loads(arrays)) for s, arrays in shared.value.items())
        docs = [doc.split(b"\n") for doc in utf8(state.field("kept"))]
        keys = [line_key(line) for doc in docs for line in doc]
        hashes, filled = _hashes(keys), np.fromiter(map(bool, keys), bool, len(keys))
        shard, common = hashes.view(np.int64) % shards, np.zeros(len(keys), bool)
        for s, index in loaded.items():
            here = np.flatnonzero(filled & (shard == s))
            common[here] = index.of(hashes[here]) >= least_docs
        stays, kept, dropped = iter((~common).tolist()), [], []
        for doc, before in zip(docs, state.field("n_dropped").to_pylist()):
            left = [line for line in doc if next(stays)]
            kept.append(b"\n".join(left).decode())
            dropped.append(before + len(doc) - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(dropped, pa.int64())], ["kept", "n_dropped"]
        )

    return probe
