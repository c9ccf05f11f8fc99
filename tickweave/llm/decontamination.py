"""Find passages of test sets in training documents.

Each shard of the corpus, one Arrow batch of documents, is indexed in memory and
searched for all test phrases at once. The index is an FM-index over words: a
Burrows-Wheeler transform with a wavelet matrix for ranks, searched backwards, and
sampled text positions to locate what was found. Overlapping occurrences are merged
into spans to remove.

Before indexing, a shard is reduced to runs of words that all occur in the test
sets and are as long as the shortest phrase; no occurrence lies outside of them.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickweave.llm.words import utf8
from tickweave.session import materialized

PHRASE = 13
SAMPLE_EVERY = 8
BENCHMARK_WORDS = 400_000  # searched at a time, in about 80 MB of each Python worker; a larger test set takes several passes

# Letters and digits stay, A-Z in lower case; every other ASCII byte ends a word.
_FOLD = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def fold_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


class Ranks:
    """Wavelet matrix: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for shift in range(largest.bit_length() - 1, -1, -1):
            ones = (symbols >> shift) & 1
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            zeros = len(symbols) - int(before[-1])
            self.levels.append((shift, zeros, before))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def of(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for shift, zeros, before in self.levels:
            one = (symbol >> shift) & 1 == 1
            position = np.where(one, zeros + before[position], position - before[position])
            start = np.where(one, zeros + before[start], start - before[start])
        return position - start


class FMIndex:
    """Index of runs of symbols from 1 up; ``ends`` marks the last position of each run."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray, largest: int):
        # A separator follows each run; no two separators are equal, so that suffixes end with their run.
        at = np.arange(len(symbols)) + np.concatenate(([0], np.cumsum(ends)[:-1]))
        text = np.zeros(len(symbols) + int(ends.sum()), np.int64)
        text[at] = symbols
        self.position = np.full(len(text), -1, np.int64)
        self.position[at] = np.arange(len(symbols))
        order = self._suffixes(text)
        self.bwt = text[order - 1]
        self.first = np.searchsorted(text[order], np.arange(largest + 2))
        self.ranks = Ranks(self.bwt, largest)
        starts = np.concatenate(([True], text[:-1] == 0))
        self.sampled = (starts | (np.arange(len(text)) % SAMPLE_EVERY == 0))[order]
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling."""
        n, gaps = len(text), text == 0
        rank = np.where(gaps, np.cumsum(gaps) - 1, text + int(gaps.sum()))
        width = 1
        while True:
            later = np.zeros(n, np.int64)
            later[: n - width] = rank[width:] + 1
            pair = rank * (int(later.max()) + 1) + later
            order = np.argsort(pair, kind="stable")
            new = np.concatenate(([0], np.cumsum(np.diff(pair[order]) != 0)))
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                return order
            width *= 2

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``phrases`` found, and the position of each occurrence."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.bwt), np.int64)
        row = np.arange(len(phrases))
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[row, k]
            low = self.first[symbol] + self.ranks.of(symbol, low)
            high = self.first[symbol] + self.ranks.of(symbol, high)
            found = low < high
            row, low, high = row[found], low[found], high[found]
        count = high - low
        return np.repeat(row, count), self._locate(
            np.repeat(low - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        )

    def _locate(self, at: np.ndarray) -> np.ndarray:
        steps, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
        at = at.copy()
        while len(open_ := open_[~self.sampled[at[open_]]]):
            symbol = self.bwt[at[open_]]
            at[open_] = self.first[symbol] + self.ranks.of(symbol, at[open_])
            steps[open_] += 1
        return self.position[self.samples[self.sample_at[at]] + steps]


class Phrases:
    """The distinct phrases of a block of test items, by length, with the items that hold them."""

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int = PHRASE):
        self.names = [name for name, _ in items]
        self.words = {w: k + 1 for k, w in enumerate(dict.fromkeys(w for _, words in items for w in words))}
        rows: dict[int, dict[tuple, list[int]]] = {}
        for item, (_, words) in enumerate(items):
            codes, n = [self.words[w] for w in words], min(width, len(words))
            for k in range(len(words) - n + 1) if n else ():
                owners = rows.setdefault(n, {}).setdefault(tuple(codes[k : k + n]), [])
                if not owners or owners[-1] != item:
                    owners.append(item)
        self.by_length = {n: (np.array(list(found), np.int64), list(found.values())) for n, found in rows.items()}

    def codes(self, text: bytes | None) -> np.ndarray:
        """The number of each word of a text; 0 for words that no item has."""
        words = fold_words(text)
        return np.fromiter(map(self.words.get, words, repeat(0)), np.int32, len(words))

    def find(self, docs: list[np.ndarray]) -> list[tuple[list[tuple[int, int]], set[str]]]:
        """Merged spans of words, as start and end, and the items found, for each document's codes."""
        out: list[tuple[list, set]] = [([], set()) for _ in docs]
        lengths = np.fromiter(map(len, docs), np.int64, len(docs))
        codes = np.concatenate([*docs, np.zeros(0, np.int32)])
        starts = np.concatenate(([0], np.cumsum(lengths)))
        if not self.by_length or not len(codes):
            return out
        keep, ends = _runs(codes, starts, min(self.by_length))
        if not len(keep):
            return out
        index = FMIndex(codes[keep], ends, len(self.words))
        hits = np.zeros(len(codes) + 1, np.int64)
        for n, (phrases, owners) in self.by_length.items():
            rows, at = index.search(phrases)
            at = keep[at]
            np.add.at(hits, at, 1)
            np.add.at(hits, at + n, -1)
            doc_of = np.searchsorted(starts, at, side="right") - 1
            for pair in np.unique(doc_of * len(phrases) + rows).tolist():
                out[pair // len(phrases)][1].update(self.names[o] for o in owners[pair % len(phrases)])
        hit = np.cumsum(hits[:-1]) > 0
        for doc in (d for d, (_, items) in enumerate(out) if items):
            edges = np.flatnonzero(np.diff(hit[starts[doc] : starts[doc + 1]], prepend=False, append=False))
            out[doc][0].extend(zip(edges[::2].tolist(), edges[1::2].tolist()))
        return out


def _runs(codes: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in runs of at least ``least`` known words of one document, and where runs end."""
    known = np.flatnonzero(codes)
    if not len(known):
        return known, known
    new_doc = np.zeros(len(codes) + 1, bool)
    new_doc[starts] = True
    first = np.concatenate(([True], (np.diff(known) > 1) | new_doc[known[1:]]))
    run = np.cumsum(first) - 1
    known = known[long := np.bincount(run)[run] >= least]
    return known, np.concatenate((np.diff(run[long]) > 0, [True])) if len(known) else known


def _blocks(benchmark: DataFrame, item_id: str, text: str):
    """The test items in blocks of a bounded number of words, each with whether another follows."""
    block, size = [], 0
    for r in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        words = fold_words(r[1].encode() if r[1] is not None else None)
        if block and size + len(words) > BENCHMARK_WORDS:
            yield block, True
            block, size = [], 0
        block.append((r[0] if r[0] is not None else "", words))
        size += len(words)
    yield block, False


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = PHRASE,
) -> DataFrame:
    """Search every document for all runs of ``width`` words of the test items.

    An item with fewer words is searched as a whole. Returns one row per input
    row: ``row`` (the input columns as a struct), ``n_words``, ``n_hit`` (words
    inside any occurrence), ``spans`` (those words as merged ranges of word
    numbers, end exclusive) and ``items`` (sorted ids, as strings, of the items
    with an occurrence). Null and wordless texts match nothing on either side;
    a null item id is the empty string; repeated rows are answered alike.
    """
    out = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    empty = "CAST(array() AS array<struct<start:int,end:int>>)"
    out = out.withColumn("found", F.expr(f"struct(0L AS n_words, {empty} AS spans, CAST(array() AS array<string>) AS items)"))
    for block, more in _blocks(benchmark, item_id, item_text):
        shared = documents.sparkSession.sparkContext.broadcast(Phrases(block, width))
        out = out.withColumn("found", _search(shared)("text", "found"))
        if more:  # no two blocks are in the executors' memory together
            out = materialized(out)
            shared.destroy()
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("row", "found.n_words", n_hit.alias("n_hit"), "found.spans", "found.items")


def _search(shared):
    """A column function that adds what one block of test items finds to what was found before."""
    kind = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"

    @arrow_udf(kind)
    def search(texts: pa.Array, found: pa.Array) -> pa.Array:
        phrases, rows = shared.value, []
        docs = [phrases.codes(t) for t in utf8(texts)]
        for words, (spans, items), old in zip(docs, phrases.find(docs), found.to_pylist()):
            spans = _merged([*spans, *((s["start"], s["end"]) for s in old["spans"])])
            rows.append(
                {
                    "n_words": len(words),
                    "spans": [{"start": a, "end": b} for a, b in spans],
                    "items": sorted(items.union(old["items"])),
                }
            )
        return pa.array(rows, found.type)

    return search


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def contaminated(n_hit, n_words, most_hit: int = 20):
    """Whether at least one word in ``most_hit`` lies in test text."""
    return (n_hit > 0) & (n_hit * most_hit >= n_words)


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    found = find_benchmark_text(documents, benchmark, **options)
    return found.where(~contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")
