"""Token ids of a corpus as a compact table of bytes.

Ids are replaced by their frequency rank, so that common tokens have small
numbers, and written with as many bytes as the rank needs.  The lengths stand
apart, two bits each, in control bytes; a reader turns those into positions by
table lookup and never parses the data byte by byte.

``<folder>/tokens`` has one row per document in ascending id order and
``<folder>/ranks`` the token id of each rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.text_arrays import Run, Spans, hashes, owners, text_runs, words
from wattline.sinks import fs

#: Words whose ids a Python worker remembers (about 40 bytes each), and bytes of text that it encodes at a time.
REMEMBERED_WORDS, TOKEN_RUN_BYTES = 3_000_000, 1 << 21
SLOTS = 1 << 23

#: For each control byte the number of data bytes of its four values.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.int64) + 1
_KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    lengths = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``pack`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    values = padded[starts]
    for k in range(1, 4):
        values |= padded[starts + k] << np.uint32(8 * k)
    return values & _KEEP[lengths]


#: Stands between words that are encoded together; a control character is a token of its own.
_MARK = "\x01"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True


def _pieces(run: Run, data: np.ndarray) -> Spans:
    """The words of a run, a full stop or comma after an ASCII letter apart, as the tokenizer splits it off anyway."""
    found = words(run)
    last = data[np.maximum(found.ends - 1, 0)]
    cut = np.flatnonzero(((last == 0x2E) | (last == 0x2C)) & (found.ends - found.starts > 1) & _LETTER[data[found.ends - 2]])
    marks = found.ends[cut] - 1
    starts = np.insert(found.starts, cut + 1, marks)
    ends = found.ends.copy()
    ends[cut] -= 1
    return Spans(starts, np.insert(ends, cut + 1, marks + 1), found.owner + np.searchsorted(cut, found.owner))


class _Encoder:
    """Ids of texts from a lower-casing tokenizer that splits at white space and punctuation.

    Text repeats few words very often.  Each word goes through the tokenizer
    once and gets a number.  Numbers are found by the word's 64-bit hash: they
    stand in the slot that its lower bits name, or the next free one.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        found = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        assert len(found) == 1, "the mark between words must be one token"
        self.mark = found[0]
        self.forget()

    def forget(self) -> None:
        self.slots = np.full(SLOTS, -1, np.int32)
        self.keys, self.places, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.filled = np.zeros(1 << 16, "<u4"), 0

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of words, -1 for new ones."""
        slot = (keys & np.uint64(SLOTS - 1)).astype(np.int64)
        found = self.slots[slot]
        if not len(self.keys):
            return found
        left = np.flatnonzero((self.keys[found] != keys) & (found >= 0))
        while len(left):
            slot[left] = (slot[left] + 1) % SLOTS
            found[left] = self.slots[slot[left]]
            left = left[(self.keys[found[left]] != keys[left]) & (found[left] >= 0)]
        return found

    def _number(self, keys: np.ndarray) -> None:
        """Give the next numbers to new words."""
        slot, numbers = (keys & np.uint64(SLOTS - 1)).astype(np.int64), len(self.keys) + np.arange(len(keys), dtype=np.int32)
        while len(slot):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = numbers[free]
            left = self.slots[slot] != numbers
            slot, numbers = (slot[left] + 1) % SLOTS, numbers[left]

    def _encoded(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after the other, and how many each has; many words go through the tokenizer as one text."""
        texts = [f" {_MARK} ".join(new[k:k + 1000]) for k in range(0, len(new), 1000)]
        ids = [np.array([*found.ids, self.mark], "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids)
        ends = np.flatnonzero(ids == self.mark)
        return ids[ids != self.mark], np.diff(ends, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, new: list[str]) -> None:
        odd = [k for k, word in enumerate(new) if _MARK in word]
        ids, sizes = self._encoded(["" if _MARK in word else word for word in new] if odd else new)
        for k in odd:
            own = self.tokenizer.encode(new[k], add_special_tokens=False).ids
            ids, sizes[k] = np.insert(ids, sizes[:k].sum(), own), len(own)
        places = self.filled + np.cumsum(sizes) - sizes
        if self.filled + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), "<u4")])
        self.ids[self.filled:self.filled + len(ids)] = ids
        self.filled += len(ids)
        self._number(keys)
        self.keys, self.places, self.sizes = (np.concatenate(x) for x in (
            (self.keys, keys), (self.places, places), (self.sizes, sizes)))

    def encode(self, run: Run, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a run, each with the end id, and their bounds."""
        # Special tokens such as <|endoftext|> count only in this very spelling, so case stays where one may stand.
        data = run.bytes if b"<|" in run.bytes.tobytes() else _LOWER[run.bytes]
        found = _pieces(run, data)
        keys = hashes(data, found)
        if len(self.keys) > REMEMBERED_WORDS:
            self.forget()
        at = self._numbers(keys)
        new = np.flatnonzero(at < 0)
        if len(new):
            fresh, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            at[new] = len(self.keys) + which
            text = data.tobytes()
            spots = zip(found.starts[new[first]].tolist(), found.ends[new[first]].tolist())
            self._learn(fresh, [text[a:b].decode() for a, b in spots])
        sizes = self.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.places[at] - before[:-1], sizes) + np.arange(before[-1])]
        bounds = before[found.owner] + np.arange(len(run.bounds))
        out = np.full(bounds[-1], end_id, "<u4")
        out[np.arange(len(ids)) + owners(before[found.owner])] = ids
        return out, bounds


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> _Encoder:
    return _Encoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of ``text`` and the end id as little-endian unsigned 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for run in text_runs(batch.column(1), TOKEN_RUN_BYTES):
                ids, bounds = encoder.encode(run, end_id)
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(run.first, len(column)), column.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def token_ranks(encoded: DataFrame) -> DataFrame:
    """``token_id`` and its ``rank`` by frequency over all rows of ``ids``, ties by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                ids = np.frombuffer(b"".join(batch.column(0).slice(start, 256).to_pylist()), "<u4")
                here = np.bincount(ids, minlength=len(found))
                here[:len(found)] += found
                found = here
        kept = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(found[kept])], ["token_id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))
    return counts.select("token_id", (F.row_number().over(Window.orderBy(F.desc("n"), "token_id")) - 1).alias("rank"))


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every ``text``, end it with ``end_id`` and write the files described above to a new ``folder``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null
    text is an empty one and has only the end id.  A null ``doc_id`` comes first;
    rows with equal ids all stay, in an order that their contents fix.
    """
    spark = docs.sparkSession
    encode_texts(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(f"{folder}/unranked")
    encoded = spark.read.parquet(f"{folder}/unranked")
    token_ranks(encoded).coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = _ranks(spark, folder)
    ranks = np.zeros(max(rank_of, default=0) + 1, np.uint32)
    ranks[list(rank_of)] = list(rank_of.values())

    @F.arrow_udf("struct<n_tokens:long,control:binary,data:binary>")
    def packed(ids: pa.Array) -> pa.Array:
        rows = [(len(x) // 4, *pack(ranks[np.frombuffer(x, "<u4")])) for x in ids.to_pylist()]
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = (pa.int64(), pa.binary(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["n_tokens", "control", "data"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = before + np.cumsum(batch.column(1).to_numpy())
            starts = np.concatenate([[before], ends[:-1]])
            before = ends[-1] if len(ends) else before
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), shard, np.int32)), pa.array(starts[:len(batch)]), *batch.columns],
                ["shard", "before", *batch.schema.names])

    rows = encoded.select("doc_id", packed("ids").alias("_packed")).select("doc_id", "_packed.*")
    rows = rows.repartitionByRange("doc_id", F.xxhash64("control", "data")).sortWithinPartitions("doc_id", F.xxhash64("control", "data"))
    schema = "shard int, before long, doc_id long, n_tokens long, control binary, data binary"
    rows.mapInArrow(place, schema).write.parquet(f"{folder}/tokens")
    fs.delete_own(spark, f"{folder}/unranked")


def _ranks(spark: SparkSession, folder: str) -> dict[int, int]:
    """Rank by token id; as many entries as the vocabulary has at most."""
    return {row["token_id"]: row["rank"] for row in spark.read.parquet(f"{folder}/ranks").collect()}


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each document.

    ``start`` is the number of ids of all documents before it, ``ids`` the
    token ids as little-endian unsigned 32-bit integers.
    """
    rank_of = _ranks(spark, folder)
    id_of = np.array(sorted(rank_of, key=rank_of.get), "<u4")

    @F.arrow_udf("binary")
    def decode(control: pa.Array, data: pa.Array, count: pa.Array) -> pa.Array:
        rows = zip(control, data, count.to_numpy())
        return pa.array([id_of[unpack(c.as_py(), d.as_py(), n)].tobytes() for c, d, n in rows], pa.binary())

    rows = spark.read.parquet(f"{folder}/tokens")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(shards, "shard").select(
        "doc_id", (F.col("_start") + F.col("before")).alias("start"), "n_tokens", decode("control", "data", "n_tokens").alias("ids"))
