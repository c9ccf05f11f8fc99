"""Write a corpus as token ids in compact binary blocks, and read it back.

Ids are renumbered by frequency, so that the commonest take one byte. Each block
keeps two streams: control bytes hold the lengths of four ids each, and data bytes
hold the ids without leading zeros. Lengths being apart from the data, a block is
decoded by table lookups over whole arrays.

Blocks are rows of Parquet files, so any store that Spark writes to will do and a
lost task leaves no partial file. They follow ascending document ids.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickweave.llm.words import utf8
from tickweave.session import materialized

BLOCK_IDS = 1 << 20
# Bytes of the four ids that a control byte describes, lowest bits first.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

# Latin letters of one code point in either case, and how byte-level tokenizers spell those beyond ASCII.
LATIN = {c for c in map(chr, range(0x41, 0xFF)) if c.isalpha() and c not in "ªµº"}
AS_BYTES = {ord(c): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0] for c in LATIN if c > "\x7f"}

# A comma or full stop that closes a word. Parted from it, fewer different words are left to encode.
CLOSING = re.compile(rb"[,.](?=\s)(?<=[A-Za-z].)")


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    parts = values.view(np.uint8).reshape(-1, 4)
    return control.tobytes(), parts[np.arange(4) < size[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The integers that :func:`pack` was given."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    padded = np.frombuffer(data + b"\0\0\0\0", np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(padded, 4)
    return windows[np.cumsum(size) - size].view("<u4").ravel() & MASKS[size]


class WordIds(dict):
    """Packed token ids of each word, remembered for the words seen lately.

    For tokenizers that lower-case, drop white space, cut words where letters end and
    work on bytes: a text's ids are those of its words in order, punctuation after a
    Latin letter has ids of its own, and a word of Latin letters is one piece for the
    model. Other letters can change in number when lower-cased, so their words are
    left to the tokenizer as a whole.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str, most: int = 600_000):
        super().__init__()
        self.tokenizer, self.code, self.most = tokenizer, np.dtype(kind).char, most

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        if word.isalpha():  # of bytes, true for ASCII letters only
            value = self[word] = self._packed([t.id for t in self.tokenizer.model.tokenize(word.lower().decode())])
            return value
        text = word.decode()
        letters = text.rstrip(",.")
        if letters != text and letters and letters[-1] in LATIN:
            value = self[letters.encode()] + self[text[len(letters) :].encode()]
        elif LATIN.issuperset(text):
            value = self._packed([t.id for t in self.tokenizer.model.tokenize(text.lower().translate(AS_BYTES))])
        else:
            value = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = value
        return value

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()


@cache
def word_ids(tokenizer_file: str, kind: str) -> WordIds:
    """The word ids of this process; tasks that it runs one after another share them."""
    return WordIds(Tokenizer.from_file(tokenizer_file), kind)


def _id_type(tokenizer_file: str) -> str:
    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def encoder(tokenizer_file: str, end_id: int, kind: str):
    """A column function from text to packed ids, closed by ``end_id``."""

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids, end = word_ids(tokenizer_file, kind).__getitem__, np.array([end_id], kind).tobytes()
        words = (CLOSING.sub(rb" \g<0>", t or b"").split() for t in utf8(texts))
        return pa.array([b"".join([*map(ids, doc), end]) for doc in words], pa.binary())

    return encode


def id_ranks(encoded: DataFrame, kind: str) -> np.ndarray:
    """All ids in use, the most frequent first."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for doc in batch.column(0).to_pylist():
                own = np.bincount(np.frombuffer(doc, kind))
                if len(own) > len(total):
                    own, total = total, own
                total[: len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "n"])

    counted = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counted.orderBy(F.desc("n"), "id").toArrow()["id"].to_numpy()


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write ``folder/blocks`` and ``folder/ids``.

    ``ids`` maps each rank to its token id. Documents are in ascending order of
    id, nulls first; those with equal ids are in the order of their texts. A null
    text counts as empty and has the end id alone. Other columns are not written.
    The tokenizer file must be readable on every executor.
    """
    spark, kind = documents.sparkSession, _id_type(tokenizer_file)
    key = documents.schema[doc_id].dataType.simpleString()
    encode = encoder(tokenizer_file, end_id, kind)
    encoded = materialized(
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", encode("text").alias("ids"))
    )
    used = id_ranks(encoded, kind)
    ranks = spark.sparkContext.broadcast(_ranks(used))

    def blocks(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            docs = [np.frombuffer(d, kind) for d in batch.column(1).to_pylist()]
            ends = np.cumsum([len(d) for d in docs])
            # A block ends with the document that fills it.
            cuts = np.flatnonzero(np.diff(ends // BLOCK_IDS, prepend=0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(docs)]):
                if a == b:
                    continue
                control, data = pack(ranks.value[np.concatenate(docs[a:b])])
                row = [part, start, control, data]
                columns = [pa.array([v]) for v in row]
                columns += [_one_list(batch.column(0)[a:b]), pa.array([[len(d) for d in docs[a:b]]], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "start", "control", "data", "doc_ids", "lengths"])
                start += sum(map(len, docs[a:b]))

    schema = f"part long, start long, control binary, data binary, doc_ids array<{key}>, lengths array<long>"
    encoded.mapInArrow(blocks, schema).write.parquet(f"{folder}/blocks")
    spark.createDataFrame(pa.table({"rank": np.arange(len(used)), "id": used})).write.parquet(f"{folder}/ids")


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _ranks(used: np.ndarray) -> np.ndarray:
    out = np.zeros(int(used.max(initial=0)) + 1, np.uint32)
    out[used] = np.arange(len(used))
    return out


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``ids`` (binary, little-endian unsigned 32-bit)."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    used = spark.read.parquet(f"{folder}/ids").orderBy("rank").toArrow()["id"].to_numpy().astype("<u4")
    shared = spark.sparkContext.broadcast(used)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before, offsets = 0, []
    for part, n in sorted(sizes.collect()):
        offsets.append((part, before))
        before += n
    offsets = spark.createDataFrame(offsets, "at long, before long")

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                count = sum(row["lengths"])
                ids = shared.value[unpack(row["control"], row["data"], count)]
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                docs = [x.tobytes() for x in np.split(ids, ends[:-1])]
                starts = row["before"] + row["start"] + ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(starts), pa.array(docs, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    placed = blocks.join(F.broadcast(offsets), F.col("part") == F.col("at"))
    return placed.mapInArrow(decode, f"doc_id {key}, start long, ids binary")
