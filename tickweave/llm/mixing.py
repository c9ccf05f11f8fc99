"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled, repeatable order. A
document's virtual finish time is the number of words its source has sent by
its end, divided by the source's target. One global sort by that time merges
the queues, and the mix is what comes before the word budget is spent, so all
sources reach their targets at about the same virtual time. A source with too
few words is queued again, up to ``most_repeats`` times.

A source may hold any share of the corpus: running totals are taken inside
hash buckets of a source and joined up through one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.llm.words import word_count
from tickweave.session import materialized

BUCKET_BITS = 12


def source_sizes(documents: DataFrame, source: str = "source", text: str = "text") -> dict[str | None, int]:
    """Words of each source; the sources of a mix are few enough to list."""
    sized = documents.groupBy(F.col(source).alias("source")).agg(F.sum(word_count(F.col(text))).alias("size"))
    return {r["source"]: r["size"] for r in sized.collect()}


def targets(sizes: dict, weights: dict, budget: float | None = None, most_repeats: int = 3) -> dict[str | None, float]:
    """Share ``budget`` words (default: all there are) by weight.

    No target exceeds ``most_repeats`` times its source's size; what is over
    goes to the other sources by weight.
    """
    left = float(sum(sizes.values()) if budget is None else budget)
    open_, out = {s for s in sizes if weights.get(s, 0) > 0}, dict.fromkeys(sizes, 0.0)
    while open_:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > most_repeats * sizes[s]}
        for s in full or open_:
            out[s] = float(most_repeats * sizes[s]) if full else share * weights[s]
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def _finish_cut(queue: DataFrame, budget: float) -> float:
    """The first finish time at which the sorted queue exceeds the budget."""
    ranged = materialized(
        queue.repartitionByRange("finish").withColumn("part", F.spark_partition_id()).select("part", "finish", "size")
    )
    before = 0
    for r in sorted(ranged.groupBy("part").agg(F.sum("size").alias("size")).collect()):
        if before + r["size"] > budget:
            running = F.sum("size").over(Window.partitionBy("part").orderBy("finish")) + F.lit(before)
            inside = ranged.where(F.col("part") == r["part"]).withColumn("running", running)
            return inside.where(F.col("running") > budget).agg(F.min("finish")).first()[0]
        before += r["size"]
    return float("inf")


def mix(
    documents: DataFrame,
    weights: dict[str | None, float],
    budget: float | None = None,
    most_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per distinct (id, text, source): ``doc_id``, ``text_hash``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (both in words),
    ``repeats`` (0 to ``most_repeats``) and ``n_rows``, the rows that are equal
    in all three; those enter together, as do documents that finish at the same
    virtual time. Null ids, texts and sources count as values; a null or blank
    text has size 0. A source without a weight gets nothing. Other columns are
    ignored. The order depends on ids, texts and ``seed`` only, so a rerun
    gives the same mix.
    """
    sizes = source_sizes(documents, source, text)
    goals = targets(sizes, weights, budget, most_repeats)
    spark = documents.sparkSession
    plan = spark.createDataFrame(
        [(s, sizes[s], goals[s]) for s in sizes], "source string, source_size long, target double"
    )
    entries = (
        documents.select(
            F.col(doc_id).alias("doc_id"),
            F.xxhash64(F.col(text)).alias("text_hash"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
        )
        .groupBy("doc_id", "text_hash", "source", "size")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
        .withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS))
    )
    entries = materialized(entries)
    buckets = entries.groupBy("source", "bucket").agg(F.sum(F.col("size") * F.col("n_rows")).alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col("source").alias("b_source"),
        F.col("bucket").alias("b_bucket"),
        F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("before"),
    )
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "text_hash")
    placed = (
        entries.withColumn("inside", F.sum(F.col("size") * F.col("n_rows")).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .join(buckets, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("bucket") == F.col("b_bucket")))
        .withColumn("sent", F.col("before") + F.col("inside"))
        .join(F.broadcast(plan.withColumnRenamed("source", "p_source")), F.col("source").eqNullSafe(F.col("p_source")))
    )
    # A source without a target never finishes; one without words has nothing to wait for.
    finish = [
        F.when(F.col("target") > 0, (F.col("sent") + F.lit(k) * F.col("source_size")) / F.col("target"))
        for k in range(most_repeats)
    ]
    placed = materialized(
        placed.select("doc_id", "text_hash", "source", "size", "source_size", "target", "n_rows", F.array(*finish).alias("finish"))
    )
    queue = placed.select((F.col("size") * F.col("n_rows")).alias("size"), F.explode("finish").alias("finish"))
    cut = _finish_cut(queue.where("finish IS NOT NULL AND size > 0"), sum(goals.values()))
    taken = F.filter("finish", lambda f: f < F.lit(cut))
    return placed.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", F.size(taken).alias("repeats"), "n_rows"
    )


def mixed_documents(documents: DataFrame, weights: dict[str | None, float], **options) -> DataFrame:
    """The rows of ``documents``, each as often as :func:`mix` takes it, with their own columns only."""
    names = {k: options.get(k, k) for k in ("doc_id", "text", "source")}
    chosen = mix(documents, weights, **options).where("repeats > 0").select(
        F.struct("doc_id", "text_hash", "source").alias("entry"), "repeats"
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.struct(
            F.col(names["doc_id"]).alias("doc_id"),
            F.xxhash64(F.col(names["text"])).alias("text_hash"),
            F.col(names["source"]).alias("source"),
        ).alias("key"),
    )
    return (
        rows.join(chosen, rows["key"] == chosen["entry"])
        .select("row", F.explode(F.sequence(F.lit(1), "repeats")))
        .select("row.*")
    )
