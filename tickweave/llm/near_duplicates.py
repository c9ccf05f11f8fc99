"""Group documents with nearly the same text by a chosen-path similarity join.

A document is the set of its word shingles. Several independent trees branch the
documents by minwise tokens, the shingles that come first under a random order: two
documents share one with a probability equal to their similarity. Nodes that are
small after one branching are compared exhaustively; larger ones branch once more.
A pair at the threshold of 0.8 shares a first-level node of 8 trees with probability
1 - 0.2**8, and a second-level one with probability 1 - 0.36**8.

Pages that share most of a template stay together under minwise tokens, however often
they branch. A node that is still crowded therefore branches on rare shingles: if each
document follows as many of its rarest ones as two similar sets can differ by, and one
more, then any two similar documents meet. This branching misses no pair.

Comparisons use whole sets, inside the tasks, and give at most one row per document:
the links that join a node's documents up. Documents already joined are not compared
again, so a large group of copies costs little once a first round has found most of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickweave.llm.words import WordHashes, mixed, shingles, utf8
from tickweave.session import materialized

TREES = 8
FIRST_TREES = 2
NODE_DOCS = 768  # compared exhaustively in one task; larger nodes are cut into blocks, each of which repeats its documents
SHINGLES = 2048  # a document counts once for each so many shingles, so that a task's memory is bounded: about 100 MB
MOST_BLOCKS = 8  # a node in which documents would be repeated more often is crowded
DOCS_AT_ONCE = 1000
BROADCAST_IDS = 1_000_000  # about 40 MB in memory; more are joined by shuffling
COMMON_SHINGLES = 4_000_000  # ranked by frequency; any further ones count as rare, which costs time but no pair

# Odd factors; each puts the shingles into an order of its own.
_ORDERS = mixed(np.arange(1, 2 * TREES + 1, dtype=np.uint64)) | np.uint64(1)


def sketched(rows: DataFrame, width: int) -> DataFrame:
    """Documents' shingle sets in place of their texts, with a digest and the minwise tokens of each.

    ``rows`` has ``doc_id``, ``version`` and ``text``.
    """

    def sketch(batches):
        known = WordHashes()
        for batch in batches:
            # In small parts, as a batch's texts, words and shingles are in memory together.
            for part in (batch.slice(k, DOCS_AT_ONCE) for k in range(0, batch.num_rows, DOCS_AT_ONCE)):
                size, digest, tokens, codes = [], [], [], []
                for text in utf8(part.column(2)):
                    found = shingles(known.of((text or b"").lower().split()), width)
                    size.append(len(found))
                    digest.append(xxhash.xxh3_128_digest(found) if len(found) else None)
                    tokens.append((found[:, None] * _ORDERS).min(axis=0).view(np.int64) if len(found) else None)
                    codes.append(np.unique(found.astype(np.uint32)).tobytes())
                kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
                made = [pa.array(c, k) for c, k in zip((size, digest, tokens, codes), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *made], names)
        pa.default_memory_pool().release_unused()  # the process stays, for other tasks

    names = ["doc_id", "version", "n_shingles", "digest", "tokens", "codes"]
    key = rows.schema["doc_id"].dataType.simpleString()
    made = "n_shingles long, digest binary, tokens array<long>, codes binary"
    return rows.select("doc_id", "version", "text").mapInArrow(sketch, f"doc_id {key}, version long, {made}")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(often > 1) - 1  # shingles of one document alone are in no intersection
    kept = often[code] > 1
    owner, code = owner[kept], column[code[kept]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    out, step = np.zeros((len(sets), len(sets)), np.float32), 4096
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        a, b = np.searchsorted(code, [first, first + step])
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], code[a:b] - first] = 1
        out += has @ has.T
    return out.astype(np.int64)


def joined(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected with."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, label, len(label)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].combine_chunks()
        sets = [np.frombuffer(s, np.uint32) for s in table["codes"].to_pylist()]
        size, both = np.array([len(s) for s in sets]), shared_counts(sets)
        linked = 100 * both >= percent * (size[:, None] + size - both)
        first = joined(linked)
        own = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": ids.take(pa.array(own)), "b": ids.take(pa.array(first[own]))})

    return compare


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected with it, for every node of ``a``-``b`` links.

    Alternates between hanging each node's larger neighbours and its smaller ones
    on the smallest, which halves distances; ends when nothing changes.
    """
    edges = materialized(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialized(small.union(low).distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _nodes(members: DataFrame, sets: DataFrame, percent: int, thorough: bool) -> DataFrame:
    """``node``, ``block`` and ``id`` of what is to be compared together.

    ``members`` has ``id``, ``weight`` (how many documents it counts for), ``root``
    (what it is already joined with) and the paths ``one`` and ``two`` of each tree.
    Nodes with a single root are left out.
    """

    def sizes(rows: DataFrame, path: str) -> DataFrame:
        found = rows.groupBy(path).agg(F.sum("weight").alias("n"), F.min("root").alias("r1"), F.max("root").alias("r2"))
        return found.where("r1 <> r2").select(path, "n")

    rows = materialized(members.join(sizes(members, "one"), "one"))
    fits = rows.where(F.col("n") <= NODE_DOCS).select(F.col("one").alias("node"), "id", "root", "weight", "n")
    large = rows.where(F.col("n") > NODE_DOCS).drop("n")
    large = large.join(sizes(large, "two"), "two").select(F.col("two").alias("node"), "id", "root", "weight", "n")
    whole = large.where(F.col("n") <= NODE_DOCS)
    single = _undivided(fits.union(whole))
    large = large.where(F.col("n") > NODE_DOCS)
    if not thorough:
        block = _part(F.ceil(F.col("n") / NODE_DOCS)).cast("string")
        return single.union(large.select("node", block.alias("block"), "id"))
    large = materialized(_with_counts(large.drop("n")))
    crowded = large.where(F.col("outer") > MOST_BLOCKS).select("node", "id", "root", "weight")
    out = single.union(_blocks(large.where(F.col("outer") <= MOST_BLOCKS)))
    return out if crowded.isEmpty() else out.union(_rare_nodes(crowded, sets, percent))


def _part(n):
    return F.pmod(F.xxhash64("id"), n)


def _undivided(rows: DataFrame) -> DataFrame:
    return rows.select("node", F.lit("").alias("block"), "id")


def _with_counts(large: DataFrame) -> DataFrame:
    """Adds each node's largest group, ``main``, and the blocks that it and the other documents fill."""
    counts = large.groupBy("node", "root").agg(F.sum("weight").alias("k"))
    counts = counts.groupBy("node").agg(
        F.max_by("root", F.struct("k", "root")).alias("main"),
        F.ceil(F.max("k") * 2 / NODE_DOCS).alias("inner"),
        F.ceil((F.sum("k") - F.max("k")) * 2 / NODE_DOCS).alias("outer"),
    )
    return large.join(counts, "node")


def _blocks(large: DataFrame) -> DataFrame:
    """Documents outside the largest group meet all others; those inside needn't meet each other."""
    pair = lambda a, b: F.concat_ws("-", a.cast("string"), b.cast("string"))
    own, others = _part(F.col("outer")), F.sequence(F.lit(0).cast("long"), F.col("outer") - 1)
    inside = F.transform(others, lambda k: pair(k, -1 - _part(F.col("inner"))))
    outside = F.concat(
        F.transform(others, lambda k: pair(F.least(k, own), F.greatest(k, own))),
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("inner") - 1), lambda k: pair(own, -1 - k)),
    )
    met = F.when(F.col("root") == F.col("main"), inside).otherwise(outside)
    return large.select("node", F.explode(met).alias("block"), "id")


def _common(sets: DataFrame) -> np.ndarray:
    """Shingles of more documents than one task compares, the rarest first."""

    def count(batches):
        for batch in batches:
            if batch.num_rows:
                code, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int64)), pa.array(n)], ["code", "n"])

    counted = sets.select("codes").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    often = counted.where(F.col("n") > NODE_DOCS).orderBy(F.desc("n"), "code").limit(COMMON_SHINGLES)
    return often.select("code").toArrow()["code"].to_numpy()[::-1].astype(np.uint32)


def rarest(codes: np.ndarray, common: np.ndarray, rank: np.ndarray, percent: int):
    """The shingles of a set by which it meets every similar one.

    ``common`` is sorted and ``rank`` has its order of frequency, from 1. Also tells
    which shingles are common, and by which the set can meet one that isn't smaller:
    if the first shingle that two sets share is late in one, little is left to share.
    """
    order = np.zeros(len(codes), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, codes), len(common) - 1)
        order = np.where(common[at] == codes, rank[at], 0)
    by = np.lexsort((codes, order))[: len(codes) - -(-percent * len(codes) // 100) + 1]
    left = len(codes) - np.arange(len(by))
    return codes[by], order[by] > 0, left * (100 + percent) >= 2 * percent * len(codes)


def _rare_nodes(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What is to be compared of crowded nodes, by the rare shingles that their documents share.

    Documents that share a common shingle meet only inside of their old nodes.
    """
    ids = materialized(crowded.select("id", "root", "weight").distinct())
    sets = sets.join(_few(ids.select("id")), "id", "left_semi")
    ranked = _common(sets)
    order = np.argsort(ranked)
    shared = sets.sparkSession.sparkContext.broadcast((ranked[order], order + 1))

    @arrow_udf("array<struct<code:long,common:boolean,low:boolean>>")
    def follow(codes: pa.Array) -> pa.Array:
        found = [rarest(np.frombuffer(c, np.uint32), *shared.value, percent) for c in codes.to_pylist()]
        ends = np.cumsum([0, *(len(f[0]) for f in found)])
        code, common, low = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0),) * 3
        kinds = [pa.array(code, pa.int64()), pa.array(common, pa.bool_()), pa.array(low, pa.bool_())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(kinds, ["code", "common", "low"]))

    paths = materialized(sets.select("id", F.explode(follow("codes")).alias("p")).select("id", "p.*"))
    kept = ["id", "root", "weight", "low"]
    rare = paths.where("NOT common").join(ids, "id").select(F.xxhash64("code").alias("node"), *kept)
    often = paths.where("common").join(crowded, "id").select(F.xxhash64("node", "code").alias("node"), *kept)
    # Sets that can only meet smaller ones by a shingle needn't meet each other there.
    rows = rare.union(often).distinct().withColumn("side", F.when(F.col("low"), F.xxhash64("root")).otherwise(F.lit(0)))
    met = rows.groupBy("node").agg(
        F.sum("weight").alias("n"),
        F.bit_xor(F.xxhash64("id", "side")).alias("h1"),
        F.bit_xor(F.xxhash64("side", "id")).alias("h2"),
        *(f(c).alias(f"{c}{k}") for c in ("root", "side") for k, f in enumerate((F.min, F.max))),
    )
    # Shingles of one passage bring the same documents together; once is enough.
    met = met.where("root0 <> root1 AND side0 <> side1").groupBy("n", "h1", "h2").agg(F.min("node").alias("node"))
    rows = materialized(rows.join(met.select("node", "n"), "node").select("node", "id", F.col("side").alias("root"), "weight", "n"))
    large = _with_counts(rows.where(F.col("n") > NODE_DOCS).drop("n"))
    return _undivided(rows.where(F.col("n") <= NODE_DOCS)).union(_blocks(large))


def _few(ids: DataFrame) -> DataFrame:
    """Ids to join with, sent to all tasks if there are few, so that sets or texts stay where they are."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _links(members: DataFrame, sets: DataFrame, percent: int, thorough: bool) -> DataFrame:
    """Links between the documents of all nodes, found on their whole sets."""
    nodes = materialized(_nodes(members, sets, percent, thorough))
    chosen = sets.join(_few(nodes.select("id").distinct()), "id", "left_semi")
    met = nodes.join(chosen, "id").groupBy("node", "block")
    return materialized(met.applyInArrow(_compare(percent), "a long, b long"))


def _judged(documents: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicates``, and ``version``, which tells texts under one id apart."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text"))
    # Rows are numbered, as ids can repeat or be missing.
    seen = materialized(sketched(rows, width).withColumn("id", F.monotonically_increasing_id()))
    # Equal sets are one document from here on: the first of their rows.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    first = seen.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"), F.min(order).alias("best"))
    first = materialized(first)
    own = seen.join(first.select("id"), "id", "left_semi")
    at = F.sequence(F.lit(0), F.lit(TREES - 1))
    paths = F.transform(
        at,
        lambda t: F.struct(
            t.alias("tree"),
            F.xxhash64(t, F.get("tokens", t)).alias("one"),
            F.xxhash64(t, F.get("tokens", t), F.get("tokens", t + TREES)).alias("two"),
        ),
    )
    weight = F.greatest(F.lit(1), F.ceil(F.col("n_shingles") / SHINGLES)).alias("weight")
    members = materialized(own.select("id", weight, F.explode(paths).alias("p")).select("id", "weight", "p.*"))
    sets = seen.select("id", "codes").where("length(codes) > 0")
    start = members.where(F.col("tree") < FIRST_TREES).withColumn("root", F.col("id"))
    links = _links(start, sets, percent, thorough=False)
    roots = components(links)
    rest = members.join(roots, F.col("id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "id"))
    links = links.union(_links(rest.drop("node"), sets, percent, thorough=True))
    linked = materialized(first.join(components(links), F.col("id") == F.col("node")).select("digest", "root", "best"))
    best = linked.groupBy("root").agg(F.min("best").alias("group_best"))
    groups = first.join(linked.drop("best").join(best, "root"), "digest", "left").select(
        F.col("digest").alias("of"), F.coalesce("group_best", "best").alias("best")
    )
    out = seen.select("doc_id", "version", "n_shingles", "digest").join(groups, F.col("digest") == F.col("of"), "left")
    own = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("version") == F.col("best.version"))
    return out.select(
        "doc_id",
        "version",
        "n_shingles",
        F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"),
        (F.col("of").isNull() | own).alias("kept"),
    )


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents are linked if their sets of ``width``-word shingles (A-Z in lower
    case) have an intersection of at least ``percent`` % of their union; groups
    are what links connect. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id of the group; null if none has
    one) and ``kept`` (whether the group keeps this text under this id). A text
    shorter than ``width`` words is one shingle; null and wordless texts are linked
    with nothing and kept. Texts are compared whatever their ids, also if those
    repeat or are null. Rows with equal id and text are answered alike. Other
    columns are ignored.
    """
    return _judged(documents, doc_id, text, width, percent).drop("version")


def without_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """One document of each group, with the columns of ``documents``.

    Of rows with equal id and text, the first by the JSON form of the row stays;
    null and wordless texts without an id all do.
    """
    judged = _judged(documents, doc_id, text, width, percent)
    key = lambda name, version: F.xxhash64(name, name.isNull(), version)
    judged = judged.withColumn("key", key(F.col("doc_id"), F.col("version")))
    judged = judged.where("doc_id IS NOT NULL OR n_shingles > 0").groupBy("key")
    judged = materialized(judged.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows")))
    rows = documents.select(F.struct("*").alias("row"), key(F.col(doc_id), F.xxhash64(F.col(text))).alias("key"))
    rows = rows.join(_few(judged.where("NOT kept").select("key")), "key", "left_anti")
    repeated = judged.where("kept AND rows > 1").select("key")
    if not repeated.isEmpty():
        again = rows.join(_few(repeated), "key", "left_semi").groupBy("key").agg(F.min_by("row", F.to_json("row")).alias("row"))
        rows = rows.join(_few(repeated), "key", "left_anti").union(again)
    return rows.select("row.*")
