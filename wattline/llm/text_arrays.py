"""Vectorised views of text columns: UTF-8 bytes, words, lines and n-grams as numpy arrays.

The Python tasks of this package never loop over characters.  They take an
Arrow string column in runs of a few hundred KB, so that a task needs the same
memory whatever the batch or the table holds; only a single text longer than a
run is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 18

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Multiplier of the polynomial hash and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20250602)).integers(1, 1 << 63, 256, dtype=np.uint64)


class Run(NamedTuple):
    """Consecutive texts of a column: ``bytes[bounds[i]:bounds[i + 1]]`` is text ``first + i``."""

    first: int
    bytes: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Pieces of a run's texts; those of text ``i`` are ``owner[i]:owner[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray


def text_runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[Run]:
    """The column in runs of about ``size`` bytes; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    bounds = np.frombuffer(places, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield Run(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def spans(run: Run, outside: np.ndarray) -> Spans:
    """The longest stretches without a byte of ``outside`` that stay within one text."""
    inside = ~outside
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= outside[:-1]
    closes[:-1] &= outside[1:]
    cuts = run.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, run.bounds))


def words(run: Run) -> Spans:
    return spans(run, BLANK[run.bytes])


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(length, x, np.uint64) for x in (_BASE, _INVERSE))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hashes(data: np.ndarray, pieces: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each piece, the same wherever the piece stands."""
    up, down = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[pieces.ends] - sums[pieces.starts]) * down[pieces.starts])


def byte_ngrams(run: Run, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A bucket of 2^bits for every n-gram of up to 4 bytes within one text, and the bounds of each text's n-grams."""
    size = max(0, len(run.bytes) - n + 1)
    joined = np.zeros(size, np.uint32)
    for k in range(n):
        joined <<= np.uint32(8)
        joined |= run.bytes[k:size + k]
    joined *= np.uint32(0x9E3779B1)
    joined >>= np.uint32(32 - bits)
    within = np.ones(size, bool)
    for k in range(1, n):
        across = run.bounds[1:-1] - k
        within[across[(across >= 0) & (across < size)]] = False
    counts = np.maximum(np.diff(run.bounds) - n + 1, 0)
    return joined[within], np.concatenate([[0], np.cumsum(counts)])


def windows(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of ``values`` that stay within one text, and the owner bounds of those n-grams."""
    if len(values) < n:
        return np.zeros(0, np.uint64), np.zeros(len(owner), np.int64)
    joined = np.zeros(len(values) - n + 1, np.uint64)
    for k in range(n):
        joined = joined * np.uint64(_BASE) + values[k:len(values) - n + 1 + k]
    counts = np.maximum(np.diff(owner) - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if bounds[-1] < len(joined):
        places = np.arange(bounds[-1]) + np.repeat(owner[:-1] - bounds[:-1], counts)
        joined = joined[places]
    return mix(joined), bounds


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds (0 where there are none)."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each element the index of the text it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def repeated(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its text holds it twice or more, and whether it stood there before."""
    keys = mix(values + owners(bounds).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros((2, len(values)), bool)
    twice[order[1:]] = again[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again
