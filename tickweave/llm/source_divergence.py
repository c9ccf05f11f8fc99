"""Compare the vocabularies of a language's sources with each other and with the whole.

Every source of a language gives each common term a smoothed share of its words. How
far two sources are apart is the sum of the differences between their shares.

The counts of a source form a segment tree over the ids of the terms. Subtrees with
equal counts are one node, whichever source or place they belong to, and all sources
share the nodes. Two trees are walked together from the root; a pair of nodes that
turns up in several places is followed and priced once and counted as often. Most
terms are missing from most sources, so whole stretches of two trees are such pairs.

Terms are dealt into blocks by hash, each with a tree for every source, so that no
task sees a whole vocabulary. All arithmetic is exact, in integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.words import utf8
from tickweave.session import materialized

TERMS_PER_BLOCK = 2048
COUNTED_AT_ONCE = 500_000  # terms held by a task before their counts are passed on
SMOOTHING = 5
NO_TERM = -1  # fills a block's tree up to a power of two

# A term is a run of ASCII letters and characters beyond ASCII; A-Z are put in lower case.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, summed up now and then."""
    words, docs = defaultdict(Counter), defaultdict(Counter)

    def summed():
        rows = [(*group, term, n, docs[group][term]) for group, terms in words.items() for term, n in terms.items()]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        columns[2] = columns[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), utf8(batch.column(2))):
            terms = text.translate(_TERM_BYTES).split()
            group, distinct = (lang, source), set(terms)
            before = len(words[group])
            words[group].update(terms)
            docs[group].update(distinct)
            size += len(words[group]) - before
            if size > COUNTED_AT_ONCE:
                yield summed()
                words, docs, size = defaultdict(Counter), defaultdict(Counter), 0
    if size:
        yield summed()


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * count / total) without overflow, for totals below 9 * 10**15."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


class CountTrees:
    """Segment trees over rows of counts; equal subtrees of any rows are one node.

    ``nodes[0]`` are the leaves, numbers into ``counts``. ``children[k]`` has the two
    nodes of level ``k`` below each node of level ``k + 1``.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), width), NO_TERM, np.int64)
        padded[:, : counts.shape[1]] = counts
        self.counts, at = np.unique(padded, return_inverse=True)
        nodes, known, self.children = at.reshape(padded.shape), len(self.counts), []
        while nodes.shape[1] > 1:
            both, at = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
            self.children.append(np.stack(np.divmod(both, known), axis=1))
            nodes, known = at.reshape(len(nodes), -1), len(both)
        self.roots = nodes[:, 0]

    def distances(self, one: int, others: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Sum of the share differences between tree ``one`` and each of ``others``."""
        tree, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for below in reversed(self.children):
            a, b = below[a].T.ravel(), below[b].T.ravel()
            tree, times = np.tile(tree, 2), np.tile(times, 2)
            order = np.lexsort((b, a, tree))
            tree, a, b = tree[order], a[order], b[order]
            first = np.flatnonzero(np.r_[True, (tree[1:] != tree[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            tree, a, b, times = tree[first], a[first], b[first], np.add.reduceat(times[order], first)
        price = lambda leaf, total: share(self.counts[leaf] + SMOOTHING, total)
        apart = np.abs(price(a, totals[one]) - price(b, totals[others[tree]])) * (self.counts[a] != NO_TERM)
        out = np.zeros(len(others), np.int64)
        np.add.at(out, tree, times * apart)
        return out


def _compare(most_terms: int):
    """Distances between a language's sources within one block, and each source's most typical terms there."""

    def compare(rows: pa.Table, groups: pa.Table) -> pa.Table:
        sources, terms = sorted(groups["source"].to_pylist()), sorted(set(rows["term"].to_pylist()))
        at = {s: k for k, s in enumerate(sources)}
        numbers = {t: k for k, t in enumerate(terms)}
        size, known = np.zeros(len(sources), np.int64), groups["kept"][0].as_py()
        size[[at[s] for s in groups["source"].to_pylist()]] = groups["n"].to_numpy()
        totals = size + SMOOTHING * known
        counts = np.zeros((len(sources), len(terms)), np.int64)
        counts[[at[s] for s in rows["source"].to_pylist()], [numbers[t] for t in rows["term"].to_pylist()]] = rows["n"].to_numpy()
        out = []
        if terms:
            trees = CountTrees(counts)
        for k, source in enumerate(sources[:-1]):
            others = np.arange(k + 1, len(sources))
            apart = trees.distances(k, others, totals) if terms else np.zeros(len(others), np.int64)
            for other, value in zip(others.tolist(), apart.tolist()):
                out += [(source, "pair", sources[other], value), (sources[other], "pair", source, value)]
        whole = share(counts.sum(axis=0) + SMOOTHING, groups["whole"][0].as_py() + SMOOTHING * known) if terms else None
        for k, source in enumerate(sources if terms else []):
            above = np.where(counts[k] > 0, share(counts[k] + SMOOTHING, totals[k]) - whole, 0)
            best = [i for i in np.argsort(-above, kind="stable")[:most_terms].tolist() if above[i] > 0]
            out += [(source, "term", terms[i], int(above[i])) for i in best]
        lang = groups["lang"][0].as_py()
        names, kinds = ["lang", "source", "part", "item", "value"], [pa.string()] * 4 + [pa.int64()]
        columns = list(zip(*((lang, *row) for row in out))) or [[]] * 5
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return compare


def audit_sources(
    documents: DataFrame,
    least_docs: int = 30,
    most_terms: int = 50,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one off.

    Terms in fewer than ``least_docs`` documents of a language don't count there. A
    term's share in a source is ``1 + floor(10**9 * (n + 5) / (N + 5 * V))``, with ``n``
    its occurrences there, ``N`` those of all terms that count and ``V`` their number.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair``
    has every other source of the language as item and the sum of all share differences
    as value; part ``term`` the up to ``most_terms`` terms whose share is furthest above
    that in the language, and by how much. Ranks go from the largest value down, ties
    by item. Null texts, languages and sources count as empty ones; a source without
    terms is compared like any other. Repeated rows are documents of their own.
    """
    blank = lambda name, new: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(new)
    docs = documents.select(blank(lang, "lang"), blank(source, "source"), blank(text, "text"))
    counted = docs.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # One shuffle, by term, serves the sums and the choice of terms.
    counted = counted.repartition("lang", "term").groupBy("lang", "term", "source")
    of_term = Window.partitionBy("lang", "term")
    counted = counted.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counted = counted.withColumn("docs", F.sum("docs").over(of_term)).withColumn("first", F.min("source").over(of_term))
    counted = materialized(counted.where(F.col("docs") >= least_docs).drop("docs"))

    sizes = counted.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if(F.col("first") == F.col("source")).alias("new"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0)
    of_lang = groups.groupBy("lang").agg(F.sum("n").alias("whole"), F.sum("new").alias("kept"))
    of_lang = of_lang.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("kept") / TERMS_PER_BLOCK)))
    groups = materialized(groups.drop("new").join(of_lang, "lang"))

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    rows = counted.join(groups.select("lang", "source", "blocks"), ["lang", "source"]).select("lang", block, "source", "term", "n")
    each = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = rows.groupBy("lang", "block").cogroup(each.groupBy("lang", "block"))
    found = met.applyInArrow(_compare(most_terms), "lang string, source string, part string, item string, value long")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= most_terms))
