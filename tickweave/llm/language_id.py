"""Recognise the language of a text with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window; each keeps
its strongest response, and a softmax layer turns the responses into languages. The
network is trained here, in numpy, on a bounded number of labelled windows. A text is
cut into windows from end to end, and its languages are their average.

As a filter sees single bytes, its response is a sum of table entries, one for each
byte under it; no multiplication is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickweave.llm.words import utf8

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOWS_AT_ONCE = 256
DRAW_BUCKETS = 50
UNKNOWN = "und"


class ByteNet:
    """The network: ``tables[w][k]`` has the filter responses to byte ``k`` under a filter of width ``w``."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng, self.languages = np.random.default_rng(seed), languages
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def responses(self, windows: np.ndarray):
        """Strongest response of each filter in each window, one array per width, with its place if asked."""
        for table in self.tables:
            width = len(table)
            total = table[0][windows[:, : WINDOW - width + 1]]
            for k in range(1, width):
                total += table[k][windows[:, k : WINDOW - width + 1 + k]]
            yield total

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for k in range(0, len(windows), WINDOWS_AT_ONCE):
            strongest = [r.max(axis=1) for r in self.responses(windows[k : k + WINDOWS_AT_ONCE])]
            out.append(self._softmax(np.tanh(np.concatenate(strongest, axis=1))))
        return np.concatenate(out)

    def learn(self, windows: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One gradient step on windows and their languages' numbers."""
        rows = np.arange(len(windows))[:, None]
        strongest, places = [], []
        for response in self.responses(windows):
            places.append(at := response.argmax(axis=1))
            strongest.append(response[rows, at, np.arange(FILTERS)])
        features = np.tanh(np.concatenate(strongest, axis=1))
        error = self._softmax(features)
        error[rows[:, 0], target] -= 1
        error /= len(windows)
        back = (error @ self.weights.T) * (1 - features**2)
        self.weights -= rate * (features.T @ error)
        self.bias -= rate * error.sum(axis=0)
        for n, (table, at) in enumerate(zip(self.tables, places)):
            own = back[:, n * FILTERS : (n + 1) * FILTERS]
            for k in range(len(table)):
                np.subtract.at(table[k], (windows[rows, at + k], np.arange(FILTERS)), rate * own)


def windows_of(text: bytes) -> np.ndarray:
    """The whole text in windows, with A-Z in lower case; the last one is filled up with zeros."""
    count = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.lower().ljust(count * WINDOW, b"\0"), np.uint8).reshape(count, WINDOW)


def train(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    most_per_language: int = 2000,
    rounds: int = 12,
    seed: int = 0,
) -> ByteNet:
    """Fit the network to at most ``most_per_language`` windows of each language.

    Texts are drawn by hash, and one window from a hashed place in each, so that
    reruns give the same network. Each hash bucket gives an equal part of the
    windows: a language or a text that fills the corpus is cut down before it is
    shuffled. Rows without text or language are left out.
    """
    body, label = F.col(text), F.col(lang)
    place = F.pmod(F.xxhash64(body, F.lit(seed)), F.greatest(F.length(body) - WINDOW + 1, F.lit(1))) + 1
    rows = labelled.where(body.isNotNull() & label.isNotNull() & (F.trim(body) != "")).select(
        label.alias("lang"), F.substr(body, place.cast("int"), F.lit(WINDOW)).alias("part"), F.xxhash64(body).alias("at")
    )
    buckets = min(DRAW_BUCKETS, most_per_language)
    drawn = Window.partitionBy("lang", F.pmod("at", F.lit(buckets))).orderBy("at", "part")
    rows = rows.withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= most_per_language // buckets)
    rows = rows.orderBy("lang", "at", "part").select("lang", "part").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    net = ByteNet(languages, seed)
    if len(languages) < 2:
        return net
    windows = np.concatenate([windows_of(t.encode())[:1] for t in rows["part"].to_pylist()])
    target = np.searchsorted(languages, rows["lang"].to_pylist())
    rng, size = np.random.default_rng(seed), 32
    for k in range(rounds):
        order = rng.permutation(len(windows))
        for first in range(0, len(order), size):
            some = order[first : first + size]
            net.learn(windows[some], target[some], rate=0.5 / (1 + k / 4))
    return net


def identify(documents: DataFrame, net: ByteNet, text: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns one row per input row: ``row`` (the input columns as a struct),
    ``lang_pred`` (a language of the network, or ``und`` for a text that is null
    or has no letter) and ``score`` (0 to 1; 0 for ``und``). Only the text is
    looked at. A network without languages answers ``und``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    @arrow_udf("struct<lang:string,score:double>")
    def guess(texts: pa.Array) -> pa.Array:
        model, lang, score = shared.value, [], []
        for body in utf8(texts):
            mean = model.predict(windows_of(body or b"")).mean(axis=0) if model.languages else np.zeros(1)
            lang.append(model.languages[int(mean.argmax())] if model.languages else UNKNOWN)
            score.append(min(1.0, float(mean.max())))
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    out = documents.select(F.struct("*").alias("row"), letters.alias("letters"), guess(F.col(text)).alias("guess"))
    return out.select(
        "row",
        F.when(F.col("letters"), F.col("guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )


def with_language(documents: DataFrame, net: ByteNet, text: str = "text", least_score: float = 0.4) -> DataFrame:
    """The documents whose language is recognised with at least ``least_score``, unchanged."""
    found = identify(documents, net, text)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("row.*")
