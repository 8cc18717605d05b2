"""Quality rules: word and line statistics, then a likelihood ratio against trusted text.

The verdict on a document compares two multinomials over hashed byte n-grams:
one counted over trusted documents, one over the whole corpus.  The mean log
ratio per n-gram says whether the text reads more like the trusted documents or
like the rest.  Both are counted over every document; a table of 2^16 buckets
is all that ever leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text_arrays import Run, Spans, byte_ngrams, hashes, repeated, spans, text_runs, totals, windows, words

NGRAM_BYTES = 4
BUCKET_BITS = 16
#: Weight of the corpus distribution in the trusted one, in n-grams: with no trusted text every ratio is 0.
PRIOR_NGRAMS = 10_000
#: N-grams added to a text's length, so that a few odd ones in a short text do not decide.
PRIOR_LENGTH = 40
#: Documents whose mean log ratio is below this read unlike the trusted ones.
THRESHOLD = -0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the ``text`` of all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for run in text_runs(batch.column(0)):
                found += np.bincount(byte_ngrams(run, NGRAM_BYTES, BUCKET_BITS)[0], minlength=len(found))
        kept = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(found[kept])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << BUCKET_BITS)
    table = rows.toArrow()  # at most one row a bucket
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def log_ratios(corpus: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Log of trusted over corpus probability for each bucket."""
    raw = (corpus + 0.5) / (corpus + 0.5).sum()
    return np.log((trusted + PRIOR_NGRAMS * raw) / (trusted.sum() + PRIOR_NGRAMS) / raw)


def word_statistics(run: Run) -> list[np.ndarray]:
    """The columns of ``STATISTICS`` for each text of the run."""
    found = words(run)
    letters = (run.bytes & 0xC0) != 0x80  # the first byte of each code point
    letters[run.bytes <= 0x20] &= ~np.isin(run.bytes[run.bytes <= 0x20], (0x20, 9, 10, 11, 12, 13))

    lines = spans(run, run.bytes == 0x0A)
    held = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    lines = Spans(lines.starts[held], lines.ends[held], np.concatenate([[0], np.cumsum(held)])[lines.owner])
    _, again = repeated(hashes(run.bytes, lines), lines.owner)

    triples, bounds = windows(hashes(run.bytes, found), found.owner, 3)
    twice, _ = repeated(triples, bounds)
    first = (np.arange(len(triples)) + np.repeat(found.owner[:-1] - bounds[:-1], np.diff(bounds)))[twice]
    covered = np.zeros(len(found.starts), bool)
    for k in range(3):
        covered[first + k] = True
    return [np.diff(found.owner), totals(letters, run.bounds), totals(SYMBOLS[run.bytes], run.bounds),
            totals(again, lines.owner), totals(covered, found.owner)]


def with_quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the columns of ``STATISTICS``, ``log_ratio``, ``base_failed`` and ``kept``.

    ``trusted`` holds the trusted documents' ``text``.  ``base_failed``: fewer
    than 50 words, or more than half of them in three-word windows that the text
    repeats.  ``kept``: not that, and a mean log ratio of ``threshold`` or more.
    A null or empty text has no words and fails.  Without trusted text the
    ratio is 0 and the base rules decide alone.  Existing columns of these
    names are replaced, all others are passed through.
    """
    names = [x.split()[0] for x in STATISTICS.split(", ")] + ["log_ratio"]
    ratios = log_ratios(ngram_counts(docs), ngram_counts(trusted))

    @F.arrow_udf(f"struct<{STATISTICS.replace(' ', ':').replace(',:', ',')},log_ratio:double>")
    def rules(texts: pa.Array) -> pa.Array:
        parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 5 + [np.zeros(0)]]
        for run in text_runs(texts):
            buckets, bounds = byte_ngrams(run, NGRAM_BYTES, BUCKET_BITS)
            ratio = totals(ratios[buckets], bounds) / (np.diff(bounds) + PRIOR_LENGTH)
            parts.append([*word_statistics(run), ratio])
        columns = [pa.array(np.concatenate(x)) for x in zip(*parts)]
        return pa.StructArray.from_arrays(columns, names)

    found = docs.withColumn("_rules", rules("text"))
    found = found.withColumns({name: F.col("_rules")[name] for name in names}).drop("_rules")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
