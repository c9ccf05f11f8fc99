"""Group the words of a corpus with their misspellings.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Near words are looked up in a bit-sliced index: for each position and letter,
a bitset of the words that have this letter there. Reading a word letter by letter
narrows down two kinds of sets at once, 64 words to an operation: the words equal to
it so far, and those that differ in one letter so far. After an inserted or deleted
letter, the other word is read one position further on or back.

A vocabulary is indexed in shards. A single error leaves all parts of a word alone but
one, so words meet in the shard of what surrounds that part. A part has few letters,
and so the number of words that can share their surroundings is limited.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.session import materialized

LETTERS_PER_SHARD = 1 << 15
MOST_PARTS = 4
QUERIES_AT_ONCE = 512
COUNTED_AT_ONCE = 500_000  # words held by a task before their counts are passed on
LONG = 64  # words of this length or more are sharded alike

# Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are put in lower case.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def count_words(documents: DataFrame, text: str = "text", least_letters: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``least_letters``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()

        def summed():
            words = [w.decode("latin-1") for w in total]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for body in batch.column(0).to_pylist():
                # In Latin-1, a letter is one byte; everything beyond becomes a question mark.
                letters = (body or "").encode("latin-1", "replace").translate(_LETTERS)
                total.update(w for w in letters.split() if len(w) >= least_letters)
                if len(total) > COUNTED_AT_ONCE:
                    yield summed()
                    total.clear()
        if total:
            yield summed()

    return documents.select(F.col(text)).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """Bitsets of the words that have a letter at a position; beyond its end a word has the letter 0."""

    def __init__(self, words: list[str], size: int):
        self.letters = np.zeros((len(words), size + 2), np.uint8)
        for k, word in enumerate(words):
            self.letters[k, : len(word)] = np.frombuffer(word.encode("latin-1"), np.uint8)
        self.known, codes = np.unique(self.letters, return_inverse=True)
        self.codes = codes.reshape(self.letters.shape)
        room = -len(words) % 64
        self.bits = []
        for column in self.codes.T:
            has = np.pad(column == np.arange(len(self.known))[:, None], ((0, 0), (0, room)))
            self.bits.append(np.packbits(has, axis=1, bitorder="little").view(np.uint64))

    def near(self, queries: np.ndarray, size: int, start: int, end: int) -> np.ndarray:
        """Bitsets of the words with one error at ``start`` to ``end`` (exclusive) from indexed words.

        One of the two words has ``size`` letters, the other as many or one less. The
        error is where the words first differ, so each pair has it in one place only.
        """
        codes, bits = self.codes[queries], self.bits
        ended = np.flatnonzero(self.known == 0)[0]
        equal = np.full((len(queries), bits[0].shape[1]), ~np.uint64(0))
        full = codes[:, size - 1, None] != ended
        replaced, less, more = (np.zeros_like(equal) for _ in range(3))
        for j in range(size + 1):
            here = bits[j][codes[:, j]]
            if j > start:
                replaced &= here
                less &= bits[j - 1][codes[:, j]]
            if start <= j < end:
                differ = equal & ~here
                goes_on = differ & ~bits[j][ended]
                letter = codes[:, j, None] != ended
                replaced |= np.where(letter & full, goes_on, 0)
                less |= np.where(letter, differ, 0)
                more |= goes_on
            if j >= start:
                more &= bits[j + 1][codes[:, j]]
            if j < end:
                equal &= here
        return replaced | less | more


def _search(key: tuple, table: pa.Table) -> pa.Table:
    """Number of near words in the shard of each word, and the most frequent of them."""
    size, start, end = (k.as_py() for k in key[:3])
    count, words = table["n"].to_numpy(), table["word"].to_pylist()
    # The most frequent word comes first, so a bitset's first word is its best.
    order = sorted(range(len(words)), key=lambda k: (-count[k], words[k]))
    words, count = [words[k] for k in order], count[order]
    index, out = PositionIndex(words, size), []
    for first in range(0, len(words), QUERIES_AT_ONCE):
        queries = np.arange(first, min(len(words), first + QUERIES_AT_ONCE))
        near = index.near(queries, size, start, end)
        n_near = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(n_near)
        at = (near[some] != 0).argmax(axis=1)
        block = near[some, at]
        best = at * 64 + np.bitwise_count((block & (~block + np.uint64(1))) - np.uint64(1))
        out += zip(queries[some].tolist(), n_near[some].tolist(), best.tolist())
    own, n_near, best = zip(*out) if out else ((), (), ())
    return pa.table(
        {
            "word": pa.array([words[k] for k in own], pa.string()),
            "n_near": pa.array(n_near, pa.int64()),
            "form_n": pa.array(count[list(best)], pa.int64()),
            "form": pa.array([words[k] for k in best], pa.string()),
        }
    )


def near_words(counted: DataFrame) -> DataFrame:
    """For each ``word`` with near words: ``n_near``, and ``form`` and ``form_n``, the most frequent one.

    ``counted`` has each ``word`` once, with its count ``n``. Of equally frequent words
    the first in code-point order is taken. Words without near ones are left out.
    """
    # The longer word of a pair has as many letters or one more.
    sizes = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    rows = counted.select("word", "n", sizes)
    kind = F.least("size", F.lit(LONG))
    shards = rows.groupBy(kind.alias("kind")).agg(F.ceil(F.sum("size") / LETTERS_PER_SHARD).alias("shards"))
    # At most LONG rows.
    rows = rows.join(F.broadcast(shards), kind == F.col("kind"))
    parts = F.least(F.lit(MOST_PARTS), F.ceil(F.col("size") / 2)).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    border = lambda k: F.floor(k * F.col("size") / F.col("parts")).cast("int")
    rows = rows.withColumns({"start": border(F.col("part")), "end": border(F.col("part") + 1)})
    before, after = F.left("word", F.col("start")), F.right("word", F.col("size") - F.col("end"))
    shard = F.pmod(F.xxhash64(before, F.lit(0), after), F.col("shards"))
    rows = rows.select("word", "n", "size", "start", "end", shard.alias("shard"))
    found = rows.groupBy("size", "start", "end", "shard").applyInArrow(_search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word that following each ``word``'s ``form`` leads to.

    No word is its own form, over however many steps. The steps double each time.
    """
    links = materialized(forms.select("word", F.col("form").alias("root")))
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialized(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return forms.join(links.drop("moved"), "word")
        links = links.drop("moved")


def group_variants(counted: DataFrame, least_count: int = 3, times: int = 2) -> DataFrame:
    """The usual form of every word that occurs at least ``least_count`` times.

    A word's form is its most frequent near word, if that is at least ``times`` (2 or
    more) as frequent as the word itself. Returns ``word``, ``form`` (or null), ``root``
    (reached by following the forms; the word itself without one), ``n``, ``n_near``
    (number of near words) and ``form_n`` (or null). ``counted`` is a table as made by
    :func:`count_words`; an empty one gives an empty result.
    """
    counted = materialized(counted.where(F.col("n") >= least_count).select("word", "n"))
    found = materialized(counted.join(near_words(counted), "word", "left"))
    forms = with_roots(found.where(F.col("form_n") >= times * F.col("n")).select("word", "form", "form_n"))
    return found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")).join(forms, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
