"""Score texts for toxicity with a linear classifier over character n-grams.

An n-gram counts once for each text that holds it, however often. Its value is the
naive Bayes log-count ratio: how much more common it is in texts of label 1 than in
those of label 0. A logistic regression then weighs these values, so that n-grams
which only go along with others lose their say. Counting runs on Spark; only the
chosen n-grams of a bounded number of texts reach the driver, one bit for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickweave.llm.words import utf8
from tickweave.session import materialized

SIZES = range(3, 7)
TEXTS_PER_LABEL = 5000
FEATURES = 1 << 13
LEAST_TEXTS = 5
COUNTED_AT_ONCE = 1 << 22  # n-grams held by a task before they are summed up
SLOTS = 20  # bits of an n-gram's hash that find its place in the table

_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def ngrams(text: bytes | None) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of the text in lower case, one array for each size."""
    letters = np.frombuffer((text or b"").decode().lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    hashes = letters
    for size in range(2, SIZES.stop):
        hashes = hashes[:-1] * _BASE + letters[size - 1 :]
        if size in SIZES:
            yield hashes * _SPREAD


class Classifier:
    """Weights of the chosen n-grams. Without any, every text scores the share of label 1."""

    def __init__(self, grams: np.ndarray, ratios: np.ndarray):
        self.grams, self.ratios = grams, ratios.astype(np.float32)
        self.weights, self.bias = np.zeros(len(grams), np.float32), 0.0
        self.table = np.zeros(1 << SLOTS, np.int32)
        # N-grams that share a slot with a more telling one, which comes first, are left out.
        self.table[self._slot(grams[::-1])] = np.arange(len(grams), 0, -1)

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - SLOTS)).astype(np.int64)

    def found(self, text: bytes | None) -> np.ndarray:
        """Numbers of the chosen n-grams that the text holds."""
        out = []
        for grams in ngrams(text):
            at = self.table[self._slot(grams)]
            some = np.flatnonzero(at)
            at = at[some] - 1
            out.append(at[self.grams[at] == grams[some]])
        return np.unique(np.concatenate(out))

    def learn(self, bits: np.ndarray, target: np.ndarray, rounds: int = 30, decay: float = 1e-4) -> None:
        """Fit the weights to texts, given as packed bits of their n-grams, by stochastic gradients (Adam)."""
        rng, size, step = np.random.default_rng(0), 64, 0
        weights = np.zeros(len(self.grams) + 1, np.float32)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for _ in range(rounds):
            order = rng.permutation(len(target))
            for first in range(0, len(order), size):
                some, step = order[first : first + size], step + 1
                x = np.unpackbits(bits[some], axis=1, count=len(self.grams)) * self.ratios
                x = np.concatenate([x, np.ones((len(some), 1), np.float32)], axis=1)
                error = sigmoid(x @ weights) - target[some]
                slope = error @ x / len(some) + decay * weights
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weights -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        self.weights, self.bias = weights[:-1] * self.ratios, float(weights[-1])

    def score(self, text: bytes | None) -> float:
        return float(sigmoid(self.bias + self.weights[self.found(text)].sum(dtype=np.float64)))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _drawn(labels: DataFrame, label: str, key: str, n: tuple[int, int], most: int) -> DataFrame:
    """About ``most`` rows of each label at most, drawn by the hash of ``key``, so that reruns agree."""
    place = F.pmod(F.xxhash64(F.col(key), F.lit(0)), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col(label) == 0, most / max(1, n[0])).when(F.col(label) == 1, most / max(1, n[1]))
    return labels.where(place < share).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams with the number of texts of either label that hold them, summed up now and then."""
    held, size = ([], []), 0

    def summed():
        both = [np.concatenate([np.zeros(0, np.uint64), *h]) for h in held]
        grams, at = np.unique(np.concatenate(both), return_inverse=True)
        of = [np.bincount(part, minlength=len(grams)) for part in np.split(at, [len(both[0])])]
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), *map(pa.array, of)], ["gram", "n0", "n1"])

    for batch in batches:
        for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
            held[label].append(np.unique(np.concatenate(list(ngrams(text)))))
            size += len(held[label][-1])
            if size > COUNTED_AT_ONCE:
                yield summed()
                held, size = ([], []), 0
    if size:
        yield summed()


def train(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_per_label: int = TEXTS_PER_LABEL,
) -> Classifier:
    """Fit a classifier to about ``most_per_label`` documents of label 0 and as many of label 1.

    ``labels`` gives documents a label by their ``key``; other labels than 0 and 1,
    null texts and documents without a label are left out. The ``FEATURES`` n-grams
    used are those whose ratio is furthest from 1, measured by its standard error.
    Scores are set for label 1 to be as common as in ``labels``.
    """
    n = tuple(labels.agg(*(F.count_if(F.col(label) == k) for k in (0, 1))).first())
    # At most twice most_per_label rows, so texts stay where they are.
    chosen = F.broadcast(_drawn(labels, label, key, n, most_per_label))
    rows = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = materialized(rows.join(chosen, "key").select("text", "label"))
    n0, n1 = rows.agg(*(F.count_if(F.col("label") == k) for k in (0, 1))).first()
    counted = rows.mapInArrow(_count, "gram long, n0 long, n1 long").groupBy("gram")
    counted = counted.agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).where(F.col("n0") + F.col("n1") >= LEAST_TEXTS)
    ratio = F.log((F.col("n1") + 1) / (n1 + 2)) - F.log((F.col("n0") + 1) / (n0 + 2))
    certainty = F.abs(ratio) / F.sqrt(1 / (F.col("n0") + 1) + 1 / (F.col("n1") + 1))
    best = counted.select("gram", ratio.alias("ratio"), certainty.alias("certainty"))
    best = best.orderBy(F.desc("certainty"), "gram").limit(FEATURES).toArrow()
    model = Classifier(best["gram"].to_numpy().view(np.uint64), best["ratio"].to_numpy())
    if n0 and n1 and len(model.grams):
        seen = rows.select(_marks(rows, model)("text").alias("marks"), "label").orderBy("marks", "label").toArrow()
        marks = np.frombuffer(b"".join(seen["marks"].to_pylist()), np.uint8).reshape(len(seen), -1)
        model.learn(marks, seen["label"].to_numpy())
        model.bias -= np.log(n1 / n0)
    model.bias += np.log((n[1] + 1) / (n[0] + 1))
    return model


def _marks(rows: DataFrame, model: Classifier):
    """A column function that gives one bit for each chosen n-gram."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("binary")
    def marks(texts: pa.Array) -> pa.Array:
        out = np.zeros((len(texts), len(shared.value.grams)), bool)
        for row, text in zip(out, utf8(texts)):
            row[shared.value.found(text)] = True
        return pa.array([row.tobytes() for row in np.packbits(out, axis=1)], pa.binary())

    return marks


def score_texts(documents: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """How likely every whole text has label 1.

    Returns one row per input row: ``row`` (the input columns as a struct) and
    ``score`` (0 to 1). A null text counts as empty; texts shorter than an n-gram get
    the score of an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in utf8(texts)], pa.float64())

    return documents.select(F.struct("*").alias("row"), score(F.col(text)).alias("score"))
