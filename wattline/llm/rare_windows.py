"""Document fingerprints from the improbable parts of a text.

Every stretch of 64 bytes has an entropy, and most text keeps to few entropy
levels.  Stretches at levels that are rare in the corpus and stand out among
their neighbours are features.  They go into a chain of Bloom filters, and two
documents are compared by the bits their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wattline.llm.text_arrays import Run, Spans, hashes, repeated, text_runs

WINDOW = 64
#: A feature is the rarest, leftmost on ties, in this many of the neighbourhoods of 64 windows around it.
LEAST_WINS = 16
LEVELS = 1024
#: Bits of a filter, bits set by a feature, and features a filter takes before the next is begun.
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160

_COUNTS = np.arange(1, WINDOW + 1)
_STEPS = np.diff(np.concatenate([[0], np.round(_COUNTS * np.log2(_COUNTS) * (1 << 20)).astype(np.int64)]))


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of the entropy of the ``WINDOW`` bytes from each place on, from 0 (all different) up.

    A window's entropy follows from that of the window before it and from how
    often the byte that leaves and the byte that enters occur in it.
    """
    later, earlier = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        later[:-lag] += same
        earlier[lag:] += same
    entered, left = np.cumsum(_STEPS[earlier]), np.cumsum(_STEPS[later])
    sums = entered[WINDOW - 1:].copy()
    sums[1:] -= left[:len(sums) - 1]
    return sums * (LEVELS - 1) // (WINDOW * 6 << 20)


def _window_starts(run: Run) -> np.ndarray:
    """Whether a window from each place on stays within one text."""
    rest = np.repeat(run.bounds[1:], np.diff(run.bounds)) - np.arange(len(run.bytes))
    return rest[:len(run.bytes) - WINDOW + 1] >= WINDOW


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how rare it is over the whole ``text`` column; the rarest is 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for run in text_runs(batch.column(0)):
                if len(run.bytes) >= WINDOW:
                    found += np.bincount(entropy_levels(run.bytes)[_window_starts(run)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(found)], ["level", "n"])

    rows = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for row in rows:  # LEVELS rows at most
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return ranks


def features(run: Run, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different features of each text in their order, and their bounds.

    A text in which nothing stands out, as one below 127 bytes, is one feature.
    """
    places = np.zeros(0, np.int64)
    size = len(run.bytes) - 2 * WINDOW + 2  # places with a whole neighbourhood of windows
    if size > 0:
        starts = _window_starts(run)
        rarest = ranks[entropy_levels(run.bytes)] << 32 | np.arange(len(starts))
        for width in (1, 2, 4, 8, 16, 32):
            rarest = np.minimum(rarest[:-width], rarest[width:])
        ends = np.repeat(run.bounds[1:], np.diff(run.bounds))[:size]
        whole = ends - np.arange(size) >= 2 * WINDOW - 1
        places = np.flatnonzero(np.bincount(rarest[:size][whole] & 0xFFFFFFFF, minlength=1) >= LEAST_WINS)
    counts = np.diff(np.searchsorted(places, run.bounds))
    plain = np.flatnonzero((counts == 0) & (np.diff(run.bounds) > 0))
    begins = np.concatenate([places, run.bounds[plain]])
    ends = np.concatenate([places + WINDOW, run.bounds[plain + 1]])
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], ends[order]
    bounds = np.searchsorted(begins, run.bounds)
    found = hashes(run.bytes, Spans(begins, ends, bounds))
    new = ~repeated(found, bounds)[1]
    return found[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The filters of a text in base64; empty for null and empty text, equal for equal texts."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        found: list[str] = []
        for run in text_runs(texts):
            values, bounds = features(run, ranks)
            counts = np.diff(bounds)
            filters = np.concatenate([[0], np.cumsum(-(-counts // FILTER_FEATURES))])
            number = np.repeat(filters[:-1], counts) + (np.arange(len(values)) - np.repeat(bounds[:-1], counts)) // FILTER_FEATURES
            bits = np.zeros(filters[-1] * FILTER_BITS, bool)
            for k in range(FEATURE_BITS):
                bits[number * FILTER_BITS + (values >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
            data, size = np.packbits(bits).tobytes(), FILTER_BITS // 8
            found += [base64.b64encode(data[a * size:b * size]).decode() for a, b in zip(filters, filters[1:])]
        return pa.array(found, pa.string())

    return digest(text)


def _overlap(one: str, other: str) -> float:
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    small, large = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other)), key=len)
    sizes = np.bitwise_count(large).sum(1, dtype=np.int64)
    best = []
    for filled in small:
        size = int(np.bitwise_count(filled).sum())
        chance = size * sizes / FILTER_BITS
        shared = np.bitwise_count(filled & large).sum(1, dtype=np.int64)
        best.append(((shared - chance) / np.maximum(np.minimum(size, sizes) - chance, 1)).max())
    return float(np.clip(np.mean(best), 0, 1))


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """How alike two fingerprints are, from 0 to 1.

    Each filter of the shorter one is held against the best of the other; bits
    shared by chance do not count.  Equal fingerprints have 1, an empty text and
    another 0.  A null fingerprint is that of an empty text.
    """
    return pa.array([_overlap(a or "", b or "") for a, b in zip(one.to_pylist(), other.to_pylist())], pa.float64())
