"""Corpus jobs over a folder of tables, one row per document or page.

Each reads ``<base_dir>/<table>.parquet``, runs one operator with its usual
parameters over the whole table and returns numbers and digests to compare runs by.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.llm import (
    decontamination,
    host_quality,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    secret_scan,
    source_divergence,
    spelling_variants,
    token_files,
    toxicity,
    url_filter,
)
from tickweave.session import new_work_dir

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of those, and all places."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = secret_scan.train(secret_scan.samples_from(docs))
    found = secret_scan.find_secrets(docs, model)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.PATTERNS),
        F.sha2(_span_text(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _span_text(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and whose items they are."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, _table(spark, base_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document and whether it and its source pass."""
    return host_quality.judge(_table(spark, base_dir, "documents"))


def token_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token ids, read the files back and return each document's place and checksum."""
    folder = new_work_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(_table(spark, base_dir, "documents"), folder, tokenizer)
    ids = F.col("ids")
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document, on shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), width=4)


def url_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Verdict on every page by the rules for hosts and paths, then by the listed URLs."""
    return url_filter.judge_urls(pages, listed, URL_RULES)


def source_weights(sources) -> dict[str | None, int]:
    """Weights 1, 2, 3, repeating, over the sources in order of code points, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: k % 3 + 1 for k, s in enumerate(ordered)}


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = _table(spark, base_dir, "documents")
    weights = source_weights(r["source"] for r in docs.select("source").distinct().collect())
    mixed = mixing.mix(docs, weights).withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by a network that has not seen a fifth of them."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), net)
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that every document loses because ten or more documents share them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one off."""
    return source_divergence.audit_sources(_table(spark, base_dir, "documents"))


def word_forms(documents: DataFrame) -> DataFrame:
    """The usual form of every word of at least five letters that occurs three times or more."""
    return spelling_variants.group_variants(spelling_variants.count_words(documents))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that has not seen a fifth of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, _table(spark, base_dir, "labels").where(~held_out))
    found = toxicity.score_texts(docs, model).select("row.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
