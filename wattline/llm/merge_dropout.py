"""SentencePiece merges with seeded dropout, and lossless decoding.

Encoding joins neighbouring symbols in the order of the vocabulary's scores.
With dropout each candidate merge is skipped with a fixed probability, so the
same word comes out in different pieces in different places, which makes models
robust to unusual spellings.  Whether a candidate is skipped is a keyed hash of
the seed, the document and the candidate's place, so reruns, retries and other
partitionings give the same pieces.

All words of a run of texts are merged together, one merge a word and step.
Very long words go through an agenda of their own, whose work does not grow
with the square of their length.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.llm.text_arrays import mix, text_runs

#: SentencePiece writes a space as this character.
SPACE = 0x2581
LONG_WORD = 200
_NONE = np.iinfo(np.int64).max
_SLOT_BITS = 18


class Merges:
    """Vocabulary of a SentencePiece BPE model with byte fallback, as lookup tables."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(k) for k in range(size)]
        whole = {p: k for k, p in enumerate(pieces) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
        self.of_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.of_character = np.full(0x110000, -1, np.int32)
        for piece, number in whole.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = number
        self.rank = np.empty(size, np.int64)
        self.rank[np.lexsort((np.arange(size), [-model.get_score(k) for k in range(size)]))] = np.arange(size)
        self.bytes = [p.replace(chr(SPACE), " ").encode() if p in whole else b"" for p in pieces]
        for value, number in enumerate(self.of_byte):
            self.bytes[number] = bytes([value])
        joins = [(whole[p[:k]], whole[p[k:]], number) for p, number in whole.items() for k in range(1, len(p)) if p[:k] in whole and p[k:] in whole]
        left, right, joined = np.array(joins, np.int64).reshape(-1, 3).T
        self.half = np.uint64(32) if size > 1 << 16 else np.uint32(16)
        self.none = np.iinfo(self.half.dtype).max  # two ids that no vocabulary has
        self.levels, keys = [], self._keys(left, right)
        while len(keys):  # pairs whose slot is taken go to the next table
            slots = self._slot(keys, len(self.levels))
            _, first = np.unique(slots, return_index=True)
            held, ids = np.full(1 << _SLOT_BITS, self.none), np.full(1 << _SLOT_BITS, -1, np.int32)
            held[slots[first]], ids[slots[first]] = keys[first], joined[first]
            self.levels.append((held, ids))
            keys, joined = np.delete(keys, first), np.delete(joined, first)

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(self.half.dtype) << self.half | right.astype(self.half.dtype)

    @staticmethod
    def _slot(keys: np.ndarray, level: int) -> np.ndarray:
        bits = 8 * keys.dtype.itemsize
        factor = (0x9E3779B97F4A7C15 >> 64 - bits | 1) * (2 * level + 1) % 2 ** bits
        return keys * keys.dtype.type(factor) >> keys.dtype.type(bits - _SLOT_BITS)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours make together, or -1."""
        found, open_ = np.full(len(left), -1, np.int32), np.flatnonzero((left | right) >= 0)
        keys = self._keys(left[open_], right[open_])
        for level, (held, ids) in enumerate(self.levels):
            slots = self._slot(keys, level)
            there = held[slots]
            hit = there == keys
            found[open_[hit]] = ids[slots[hit]]
            on = ~hit & (there != self.none)  # an empty slot ends the search
            open_, keys = open_[on], keys[on]
        return found


@lru_cache(maxsize=1)
def merges(model_file: str) -> Merges:
    return Merges(model_file)


class _Symbols:
    """Symbols of a run of texts as linked lists; a merge keeps the left one's place."""

    def __init__(self, table: Merges, ids: np.ndarray, ends: np.ndarray, salt: np.ndarray, dropout: float):
        self.table, self.ids, self.end, self.salt = table, ids, ends, salt
        self.joined = np.full(len(ids), -1, np.int32)  # what each symbol and the next one make
        self.next, self.before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        self.limit = np.uint32(min(int(dropout * 2 ** 32), 2 ** 32 - 1))

    def candidates(self, at: np.ndarray) -> np.ndarray:
        """Rank and place of the merge of each symbol with the next one; ``_NONE`` if there is none or it is skipped."""
        after = self.next[at]
        inside = after < self.end[at]
        found = np.full(len(at), _NONE)
        at, after = at[inside], after[inside]
        joined = self.table.join(self.ids[at], self.ids[after])
        real = joined >= 0
        inside[inside] = real
        at, after, joined = at[real], after[real], joined[real]
        self.joined[at] = joined
        keys = self.table.rank[joined] << 32 | at
        if self.limit:
            drawn = self.salt[at] + (after - at).astype(np.uint32) * np.uint32(0x85EBCA6B) + (self.next[after] - at).astype(np.uint32) * np.uint32(0xC2B2AE35)
            drawn ^= drawn >> np.uint32(16)
            drawn *= np.uint32(0x7FEB352D)
            drawn ^= drawn >> np.uint32(15)
            drawn *= np.uint32(0x846CA68B)
            keys[drawn < self.limit] = _NONE
        found[inside] = keys
        return found

    def merge(self, at: np.ndarray) -> np.ndarray:
        """Join symbols with their next ones; returns the symbols before them, or -1 at a word's start."""
        gone = self.next[at]
        self.ids[at] = self.joined[at]
        self.next[at] = self.next[gone]
        self.ids[gone] = -2
        follows = self.next[at][self.next[at] < len(self.ids)]
        self.before[follows] = at[self.next[at] < len(self.ids)]
        before = self.before[at]
        return np.where((before >= 0) & (self.end[before] == self.end[at]), before, -1)


def _by_agenda(symbols: _Symbols, start: int, end: int) -> None:
    """Merge one word with a heap of candidates."""
    agenda = [(key, int(symbols.next[key & 0xFFFFFFFF])) for key in symbols.candidates(np.arange(start, end)).tolist() if key != _NONE]
    widths = {key: int(symbols.next[after]) for key, after in agenda}
    heapq.heapify(agenda)
    while agenda:
        key, after = heapq.heappop(agenda)
        at = key & 0xFFFFFFFF
        if symbols.ids[at] == -2 or symbols.next[at] != after or symbols.next[after] != widths.get(key):
            continue  # one of the two has been merged since
        changed = np.array([at])
        changed = np.concatenate([changed, symbols.merge(changed)])
        for new in symbols.candidates(changed[changed >= 0]).tolist():
            if new != _NONE:
                after = int(symbols.next[new & 0xFFFFFFFF])
                widths[new] = int(symbols.next[after])
                heapq.heappush(agenda, (new, after))


def segment(table: Merges, texts: list[str], keys: np.ndarray, seed: int, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, and their bounds; ``keys`` tells equal texts apart."""
    spaced = [" " + text if text else "" for text in texts]
    points = np.frombuffer("".join(spaced).encode("utf-32-le"), np.uint32).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in spaced])]).astype(np.int64)
    if not len(points):
        return np.zeros(0, np.int32), bounds
    blank = points == 0x20
    ids = np.where(points == SPACE, -1, table.of_character[np.where(blank, SPACE, points)]).astype(np.int32)
    heads = blank.copy()  # a word starts at the first of its spaces
    heads[1:] &= ~blank[:-1]
    heads[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(heads)
    lengths = np.diff(np.append(starts, len(points)))
    salt = mix(keys.astype(np.uint64) + np.uint64(seed))
    # The salt of a symbol is that of its document and its place in it.
    salt = (salt >> np.uint64(32)).astype(np.uint32) - bounds[:-1].astype(np.uint32) * np.uint32(0x9E3779B1)
    salt = np.repeat(salt, np.diff(bounds)) + np.arange(len(points), dtype=np.uint32) * np.uint32(0x9E3779B1)
    symbols = _Symbols(table, ids, np.repeat(starts + lengths, lengths), salt, dropout)

    for k in np.flatnonzero(lengths > LONG_WORD):
        _by_agenda(symbols, starts[k], starts[k] + lengths[k])
    starts, lengths = starts[lengths <= LONG_WORD], lengths[lengths <= LONG_WORD]
    found = symbols.candidates(np.arange(len(points)))
    slots = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
    while len(slots):
        best = np.minimum.reduceat(found[slots], np.cumsum(lengths) - lengths)
        going = best != _NONE
        slots, lengths = slots[np.repeat(going, lengths)], lengths[going]
        at = best[going] & 0xFFFFFFFF
        if len(at):
            found[symbols.next[at]] = _NONE
            before = symbols.merge(at)
            changed = np.concatenate([at, before[before >= 0]])
            found[changed] = symbols.candidates(changed)

    left = np.flatnonzero(symbols.ids != -2)
    unknown = symbols.ids[left] == -1
    characters = points[left[unknown]]
    sizes = np.ones(len(left), np.int64)
    sizes[unknown] += (characters > 0x7F).astype(np.int64) + (characters > 0x7FF) + (characters > 0xFFFF)
    pieces = np.repeat(symbols.ids[left], sizes)
    spelled = np.frombuffer(characters.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
    pieces[pieces == -1] = table.of_byte[spelled]
    return pieces, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(left, bounds)]


def encode(text: Column, key: Column, model_file: str, seed: int = 0, dropout: float = 0.1) -> Column:
    """``array<int>`` of piece ids; none for null and empty text.

    ``key`` (a long, null as 0) tells equal texts apart.  Without dropout the
    pieces are those of the SentencePiece library.
    """

    @F.arrow_udf("array<int>")
    def pieces(texts: pa.Array, keys: pa.Array) -> pa.Array:
        table, values, ends = merges(model_file), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        numbers = keys.to_numpy(zero_copy_only=False).view(np.uint64)
        for run in text_runs(texts, 1 << 17):
            last = run.first + len(run.bounds) - 1
            here = [x or "" for x in texts.slice(run.first, last - run.first).to_pylist()]
            ids, bounds = segment(table, here, numbers[run.first:last], seed, dropout)
            values.append(ids)
            ends.append(bounds[1:] + ends[-1][-1])
        return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(values))

    return pieces(text, F.coalesce(key.cast("long"), F.lit(0)))


def decode(pieces: Column, model_file: str) -> Column:
    """The text that ``encode`` got, for any seed and dropout; empty for no pieces."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        spelled = merges(model_file).bytes
        sizes = np.array([len(x) for x in spelled])
        letters, starts = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(sizes) - sizes
        found: list[str] = []
        for first in range(0, len(lists), 64):
            part = lists.slice(first, 64).fill_null([])
            ids = part.flatten().to_numpy()
            lengths = sizes[ids]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            data = letters[np.repeat(starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
            cuts = ends[np.concatenate([[0], np.cumsum(part.value_lengths().to_numpy())])].tolist()
            found += [data[a + 1:b].decode() for a, b in zip(cuts, cuts[1:])]
        return pa.array(found, pa.string())

    return text(pieces)
