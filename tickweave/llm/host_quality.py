"""Quality rules per document and per host.

Each document is measured and judged by simple rules. Failures are then summed
by host, and each host's failure rate is shrunk towards the corpus by a beta
prior fitted to all hosts, so that a host with three documents is not condemned
for two of them. Documents of a host whose shrunken rate is too high go as well.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from tickweave.llm.words import utf8
from tickweave.session import materialized

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside runs of ``width`` words that the text holds twice or more."""
    runs = list(zip(*(words[k:] for k in range(width))))
    often = Counter(runs)
    if len(often) == len(runs):
        return 0
    total = end = 0
    for start, run in enumerate(runs):
        if often[run] > 1:
            total += start + width - max(start, end)
            end = start + width
    return total


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The measures of one text, in the order of ``MEASURES``."""
    text = text or b""
    words = text.split()
    chars = len(b"".join(words).decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


@arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    columns = list(zip(*map(measure, utf8(texts)))) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior fitted to all hosts by moments.

    ``judged`` has ``host`` and ``failed``. Returns ``host``, ``n_docs``,
    ``n_failed`` and ``rate``. Documents without a host form one host. Where
    hosts differ no more than chance would make them, the prior is as strong as
    the whole corpus and every host gets about the common rate.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    own = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(
        F.sum("n_docs").alias("docs"),
        F.count("*").alias("hosts"),
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        (F.sum(F.col("n_docs") * own * own) / F.sum("n_docs")).alias("square"),
    ).first()
    docs, mean = fit["docs"] or 0, fit["mean"] or 0.0
    within = mean * (1 - mean)
    # Between-host variance is what the observed variance has above binomial noise.
    noise = within * fit["hosts"] / docs if docs else 0.0
    between = max(0.0, (fit["square"] or 0.0) - mean * mean - noise)
    strength = min(within / between - 1, float(docs)) if between > 0 else float(docs)
    strength = max(strength, 1.0)
    return hosts.withColumn("rate", (F.col("n_failed") + F.lit(strength * mean)) / (F.col("n_docs") + F.lit(strength)))


def judge(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    least_words: int = 50,
    most_repeated: float = 0.5,
    most_host_rate: float = 0.5,
) -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per input row: ``doc_id``, the measures, ``base_failed``
    (fewer than ``least_words`` words, or more than ``most_repeated`` of them in
    repeated runs), ``host_rate`` and ``kept`` (neither the document nor its
    host failed). A null text counts as empty and fails; a null host is a host
    of its own; repeated rows are judged alike; other columns are ignored.
    """
    measured = documents.select(
        F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), measures(F.col(text)).alias("m")
    ).select("doc_id", "host", "m.*")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    measured = materialized(measured.withColumn("failed", failed))
    rates = host_rates(measured).select(F.col("host").alias("rated_host"), F.col("rate").alias("host_rate"))
    return measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").select(
        "doc_id",
        *MEASURES,
        F.col("failed").alias("base_failed"),
        (~F.col("failed") & (F.col("host_rate") <= most_host_rate)).alias("kept"),
        "host_rate",
    )
