"""Chat formatting as prefix trees: turns that conversations share are trained on once.

Conversations are sorted by their turns, which is the depth-first order of the
tree they form.  Each one then adds only the turns it does not share with the
one before.  Position ids continue from the shared part, and attention
intervals name the stretches of the sequence that hold a turn's ancestors, so
every conversation reads as if it stood alone.

A turn is ``<|start|>role<|text|>text<|end|>``.  Control strings inside roles and
texts, those of other common templates too, get a backslash after their first
character; reading takes it away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sequence is closed at this many tokens or conversations; the next one repeats the shared turns it needs.
SEQUENCE_TOKENS, SEQUENCE_CONVERSATIONS = 16_384, 4_096

#: Sequences in a Parquet row group.  Spark reads up to 4,096 rows of a group at once, and sequences are long.
ROW_GROUP_SEQUENCES = 64

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
_CONTROL = r"(?=\||/?s>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)

SEQUENCES = """input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start:int, stop:int, ancestors:array<struct<start:int, stop:int>>>>,
    conversations array<struct<conv_id:long, parts:array<struct<start:int, stop:int>>>>"""


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=1)
def _tokenizer(file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _joined(parts: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Stretches in order, those that touch as one."""
    found: list[dict[str, int]] = []
    for start, stop in parts:
        if found and found[-1]["stop"] == start:
            found[-1]["stop"] = stop
        else:
            found.append({"start": start, "stop": stop})
    return found


class _Sequence:
    """A training sequence under construction."""

    def __init__(self, encode):
        self.encode, self.ids, self.positions, self.mask = encode, [], [], []
        self.turns, self.conversations, self.path = [], [], []

    def add(self, number: int, path: list[bytes], turns: list[dict]) -> None:
        shared = 0
        while shared < min(len(path), len(self.path)) and path[shared] == self.path[shared][0]:
            shared += 1
        del self.path[shared:]
        for digest, turn in zip(path[shared:], turns[shared:]):
            pieces = (START + escape(turn["role"]) + TEXT, escape(turn["text"]), END)
            lengths = []
            start, place = len(self.ids), sum(stop - start for _, start, stop in self.path)
            for piece in pieces:
                ids = self.encode(piece)
                lengths.append(len(ids))
                self.ids += ids
            self.mask += [False] * lengths[0] + [turn["role"] == "assistant"] * lengths[1] + [False] * lengths[2]
            self.positions += range(place, place + sum(lengths))
            ancestors = _joined([(a, b) for _, a, b in self.path])
            self.turns.append({"start": start, "stop": len(self.ids), "ancestors": ancestors})
            self.path.append((digest, start, len(self.ids)))
        self.conversations.append({"conv_id": number, "parts": _joined([(a, b) for _, a, b in self.path])})

    def full(self) -> bool:
        return len(self.ids) >= SEQUENCE_TOKENS or len(self.conversations) >= SEQUENCE_CONVERSATIONS

    def row(self) -> dict:
        return {"input_ids": self.ids, "position_ids": self.positions, "loss_mask": self.mask, "turns": self.turns,
                "conversations": self.conversations}


def pack_conversations(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Training sequences with the columns of ``SEQUENCES`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns come in ascending order, a null one first, equal ones by role and
    text; repeated rows are turns of their own.  Null roles and texts are empty,
    and the rows of a null ``conv_id`` are one conversation.  The text of
    assistant turns is under the loss mask.  A conversation is never cut, so a
    long one makes a long sequence.  Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    digest = lambda t: F.unhex(F.md5(F.concat(t["role"], F.lit("\0"), t["text"])))
    whole = whole.withColumn("path", F.transform("turns", digest))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        encode = lru_cache(maxsize=64)(lambda text: tokenizer.encode(text, add_special_tokens=False).ids)
        sequence = _Sequence(encode)
        for batch in batches:
            for row in range(len(batch)):
                number, turns, path = (batch.column(k)[row].as_py() for k in range(3))
                sequence.add(number, path, turns)
                if sequence.full():
                    yield pa.RecordBatch.from_pylist([sequence.row()], schema)
                    sequence = _Sequence(encode)
        if sequence.conversations:
            yield pa.RecordBatch.from_pylist([sequence.row()], schema)

    stretch = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    schema = pa.schema([
        ("input_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
        ("turns", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("ancestors", stretch)]))),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("parts", stretch)])))])
    return ordered.select("conv_id", "turns", "path").mapInArrow(pack, SEQUENCES)


def write_sequences(sequences: DataFrame, folder: str) -> None:
    """Write training sequences as Parquet, in row groups that a task can read whatever the size of the files."""
    sequences.write.option("parquet.block.row.count.limit", ROW_GROUP_SEQUENCES).parquet(folder)


def read_conversations(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """The conversations in training sequences, each read through its own attention intervals.

    Returns ``conv_id``, ``turns`` (role and text), ``loss`` (the texts under the
    loss mask) and ``formatted``, the conversation in the template.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for row in range(len(batch)):
                ids, mask = (np.asarray(batch.column(k)[row].values.to_numpy(zero_copy_only=False)) for k in (0, 1))
                found, parts_before, last = [], None, None
                for conversation in batch.column(2)[row]:
                    conversation = conversation.as_py()
                    if conversation["parts"] != parts_before:  # copies of a conversation are neighbours
                        parts_before = conversation["parts"]
                        places = np.concatenate([np.arange(p["start"], p["stop"]) for p in parts_before])
                        own, trained = ids[places], mask[places]
                        text = tokenizer.decode(own.tolist(), skip_special_tokens=False)
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], trained, [False]]).astype(np.int8)))
                        last = {"turns": [{"role": unescape(a), "text": unescape(b)} for a, b in _TURN.findall(text)],
                                "loss": [unescape(tokenizer.decode(own[a:b].tolist(), skip_special_tokens=False))
                                         for a, b in edges.reshape(-1, 2)], "formatted": text}
                    found.append({"conv_id": conversation["conv_id"], **last})
                    if len(found) == 256:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("loss", pa.list_(pa.string())), ("formatted", pa.string())])
    return sequences.select("input_ids", "loss_mask", "conversations").mapInArrow(
        read, "conv_id long, turns array<struct<role:string, text:string>>, loss array<string>, formatted string")
