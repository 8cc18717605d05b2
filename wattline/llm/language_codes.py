"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits.  One binary classifier per bit
tells the languages with +1 from those with -1 by the n-grams of the text; the
prediction is the language whose codeword loses least against all margins, so
single wrong bits are corrected by the others.  The classifiers are log odds of
n-gram counts, counted over every labelled document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.text_arrays import byte_ngrams, text_runs, totals

NGRAM_BYTES = 3
BUCKET_BITS = 14
#: From so many n-grams on a text's evidence counts as a mean, as n-grams repeat each other.
FULL_EVIDENCE = 50
#: A best codeword whose loss is not at least this much below the second's is ambiguous.
LEAST_GAP = 0.1
UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language, no two rows alike and no column constant.

    Up to six languages get every way to split them in two.  More get the best
    of 100 drawn codes of 8 bits for each doubling of the languages, judged by
    the least distance between two rows.
    """
    if languages <= 6:
        splits = np.arange(1, 1 << max(0, languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    draw = np.random.default_rng(languages)
    bits, best, width = 8 * int(np.ceil(np.log2(languages))), -1, None
    for _ in range(100):
        code = np.where(draw.random((languages, bits)) < 0.5, 1, -1)
        nearest = (bits - (code @ code.T - 2 * bits * np.eye(languages, dtype=int)).max()) // 2
        if nearest > best and (np.abs(code.sum(0)) < languages).all():
            best, width = nearest, code
    return width


class LanguageCodes:
    """Bit classifiers and codewords of the languages found in labelled text."""

    def __init__(self, counts: dict[str, np.ndarray]):
        """``counts``: how often each n-gram bucket occurs in the text of each language."""
        self.languages = sorted(counts)
        self.code = codewords(len(counts)).astype(np.float64)
        shares = np.array([counts[x] for x in self.languages]).reshape(len(counts), 1 << BUCKET_BITS) + 0.5
        shares /= shares.sum(1, keepdims=True)
        sides = [np.maximum(self.code * sign, 0) for sign in (1, -1)]
        plus, minus = ((side / np.maximum(side.sum(0), 1)).T @ shares for side in sides)
        self.odds = (np.log(plus) - np.log(minus)).T if self.code.shape[1] else np.zeros((shares.shape[1], 0))
        expected = (shares @ self.odds) * self.code  # the margin each language's own text gives each bit
        weights = np.maximum(expected.min(0), 1e-3) if self.code.shape[1] else np.zeros(0)
        self.weights = weights / max(weights.mean(), 1e-9) if len(weights) else weights

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, score and ambiguity for each row of bit margins."""
        losses = np.stack([np.logaddexp(0, -margins * row) @ self.weights for row in self.code], 1)
        near = np.exp(losses.min(1, keepdims=True) - losses)
        best = losses.argmin(1)
        ordered = np.sort(losses, 1)
        gap = ordered[:, 1] - ordered[:, 0] if losses.shape[1] > 1 else np.full(len(losses), np.inf)
        return best, 1 / near.sum(1), gap < LEAST_GAP * max(1, len(self.weights))

    def identify(self, text: Column) -> Column:
        """``struct<lang_pred string, score double, ambiguous boolean>`` for a text column."""
        if not self.languages:
            return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))

        odds = list(np.ascontiguousarray(self.odds.T)) or [np.zeros(len(self.odds))]

        @F.arrow_udf("struct<lang_pred:string,score:double,ambiguous:boolean>")
        def nearest(texts: pa.Array) -> pa.Array:
            found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool))]
            for run in text_runs(texts):
                buckets, bounds = byte_ngrams(run, NGRAM_BYTES, BUCKET_BITS)
                sums = np.stack([totals(bit[buckets], bounds) for bit in odds], 1)
                found.append(self.decode(sums / (1 + np.diff(bounds)[:, None] / FULL_EVIDENCE)))
            best, score, unsure = (np.concatenate(x) for x in zip(*found))
            names = pa.array(self.languages).take(pa.array(best))
            return pa.StructArray.from_arrays([names, pa.array(score), pa.array(unsure)],
                                              ["lang_pred", "score", "ambiguous"])

        none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(F.lower(text))).otherwise(none)


def learn_languages(labelled: DataFrame) -> LanguageCodes:
    """Fit on the ``text`` and ``lang`` of all rows; rows without a language teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch.column(1).dictionary_encode()
            names, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            for run in text_runs(batch.column(0)):
                buckets, bounds = byte_ngrams(run, NGRAM_BYTES, BUCKET_BITS)
                here, which = np.unique(codes[run.first:run.first + len(bounds) - 1], return_inverse=True)
                cells = np.repeat(which.astype(np.uint32) << np.uint32(BUCKET_BITS), np.diff(bounds)) | buckets
                sums = np.bincount(cells, minlength=len(here) << BUCKET_BITS).reshape(len(here), -1)
                for k, row in zip(here, sums):
                    found[names[k]] = found.get(names[k], 0) + row
        for name, sums in found.items():
            kept = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(kept), pa.string()), pa.array(kept.astype(np.int32)),
                                              pa.array(sums[kept])], ["lang", "bucket", "n"])

    rows = labelled.filter("lang IS NOT NULL").select(F.lower("text"), "lang").mapInArrow(
        count, "lang string, bucket int, n long")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # languages x buckets rows at most
    counts = {}
    for name, part in table.groupby("lang"):
        counts[name] = np.zeros(1 << BUCKET_BITS)
        counts[name][part["bucket"]] = part["n"]
    return LanguageCodes(counts)


def with_language(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Only ``text`` is read.  Null text and text without a letter are ``und`` with
    score 0, and ambiguous.  Existing columns of these names are replaced.
    """
    found = docs.withColumn("_language", model.identify(F.col("text")))
    return found.withColumns({x: F.col("_language")[x] for x in ("lang_pred", "score", "ambiguous")}).drop("_language")
