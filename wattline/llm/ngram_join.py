"""Joining documents whose word n-gram sets have a Jaccard similarity of 0.8 or more.

Signatures of minimum hashes are cut into bands, and documents that agree in a
whole band are candidates.  Candidates are compared by their full n-gram sets.
Documents with equal sets are one class from the start, so exact copies cost a
count each.  What is left of a group of near copies is compared tile by tile: a
task sees two tiles of a few hundred texts and returns a count of links and a
root per text, never pairs, however large the group is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.components import components
from wattline.llm.text_arrays import Run, hashes, mix, repeated, text_runs, totals, windows, words
from wattline.session import fresh_location

NGRAM_WORDS = 5
SIMILARITY = 0.8
#: Chance that two documents at exactly the least similarity become candidates, and the hashes to spend on it.
RECALL, MOST_HASHES = 0.9999, 128
TILE = 256


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """The most selective banding that finds a pair of this similarity with this chance."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1) if similarity < 1 else (1, most)
    for rows in range(2, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows)) if similarity < 1 else 1
        if bands * rows <= most:
            best = (bands, rows)
    return best


def ngram_sets(run: Run, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different word n-grams of each text; one of fewer than n words has its whole word sequence."""
    found = words(run)
    values = hashes(run.bytes, found)
    joined, bounds = windows(values, found.owner, n)
    short = np.flatnonzero((np.diff(found.owner) > 0) & (np.diff(bounds) == 0))
    if len(short):
        whole = [windows(values[a:b], np.array([0, b - a]), b - a)[0][0] for a, b in zip(found.owner[short], found.owner[short + 1])]
        joined = np.insert(joined, bounds[short], np.array(whole, np.uint64))
        bounds = bounds + np.searchsorted(short, np.arange(len(bounds)))
    new = ~repeated(joined, bounds)[1]
    return joined[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``key``, ``same`` (a hash of the n-gram set) and ``bands`` of every row; null for texts without words."""
    draw = np.random.default_rng(5)
    factors = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    weights = draw.integers(0, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column(2)):
                sets, bounds = ngram_sets(run, n)
                held = np.flatnonzero(np.diff(bounds))
                starts = bounds[held]
                band_keys, same = np.zeros((bands, len(held)), np.uint64), np.zeros(0, np.uint64)
                if len(held):
                    for k, factor in enumerate(factors):
                        band_keys[k // rows] += np.minimum.reduceat(sets * factor, starts) * weights[k % rows]
                    same = mix(np.add.reduceat(mix(sets), starts))
                band_keys = mix(band_keys + np.arange(bands, dtype=np.uint64)[:, None])
                chosen = pa.array(run.first + held)
                lists = pa.ListArray.from_arrays(np.arange(len(held) + 1, dtype=np.int32) * bands, band_keys.T.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(chosen), batch.column(1).take(chosen),
                                                  pa.array(same.view(np.int64)), lists], ["doc_id", "key", "same", "bands"])

    return docs.select("doc_id", "key", "text").mapInArrow(sign, "doc_id long, key long, same long, bands array<long>")


def _compare(similarity: float, n: int):
    """Links and local roots among the texts of one or two tiles."""

    def compare(tiles: pa.Table) -> pa.Table:
        parts, sizes = [], []
        for run in text_runs(tiles["text"]):
            sets, bounds = ngram_sets(run, n)
            parts.append(sets)
            sizes.append(np.diff(bounds))
        sizes = np.concatenate(sizes)
        _, which, often = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(sizes)), sizes), often[which] > 1
        owner, column = owner[shared], (np.cumsum(often > 1) - 1)[which[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common, width = np.zeros((len(sizes), len(sizes)), np.float32), 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (start, start + width))
            held = np.zeros((len(sizes), width), np.float32)
            held[owner[a:b], column[a:b] - start] = 1
            common += held @ held.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
        keys, tile = tiles["key"].to_numpy(), tiles["tile"].to_numpy()
        one, other = tiles["one"][0].as_py(), tiles["other"][0].as_py()
        if one != other:  # what lies within a tile is counted by its own comparison
            linked &= tile[:, None] != tile
        np.fill_diagonal(linked, False)
        roots = keys.copy()
        while True:
            least = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(1))
            if (least == roots).all():
                break
            roots = least
        return pa.table([tiles["key"], linked @ tiles["copies"].to_numpy(), roots], ["key", "links", "root"])

    return compare


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, n: int = NGRAM_WORDS) -> DataFrame:
    """One row per document with its class, its group and its number of links.

    ``docs`` has ``doc_id`` and ``text``.  Returned: ``doc_id``, ``key`` (a hash of
    both), ``class_id`` (the smallest ``doc_id`` with the same n-gram set),
    ``group_id`` (the smallest that links lead to), ``n_links`` (other documents at
    ``similarity`` or more, copies included) and ``first``, true for one row of
    each group.  A text without words, null ones included, is a group of its own
    without links.  Repeated rows are copies of each other.
    """
    spark, folder = docs.sparkSession, fresh_location(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    signatures(docs, n, *bands_and_rows(similarity)).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    classes = signed.groupBy("same").agg(F.min("key").alias("key"), F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    banded = signed.join(classes.select("key"), "key", "left_semi").select("key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("key").alias("hub"), F.max("key").alias("last")).filter("hub <> last")
    candidates = components(banded.join(hubs, "band").select(F.col("key").alias("a"), F.col("hub").alias("b")))
    tiles = candidates.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = candidates.withColumnRenamed("node", "key").join(tiles, "root").join(classes, "key")
    members = members.withColumn("tile", F.pmod(F.xxhash64("key"), "tiles").cast("int")).select("key", "copies", "root", "tile", "tiles")
    texts = docs.select("key", "text").join(members.hint("shuffle_hash"), "key").dropDuplicates(["key"])
    texts = texts.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    texts = texts.withColumns({"one": F.least("tile", "with"), "other": F.greatest("tile", "with")})
    compared = texts.groupBy("root", "one", "other").applyInArrow(_compare(similarity, n), "key long, links long, root long")
    compared.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    groups = components(compared.select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
    classes = classes.withColumn("root", F.coalesce("root", "key"))
    ids = classes.groupBy("root").agg(F.min("class_id").alias("group_id"))
    classes = classes.join(ids, "root").select(
        "same", "class_id", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("key") == F.col("root")).alias("_leads"), F.col("key").alias("_first"))
    found = signed.select("doc_id", "key", "same").join(classes, "same")
    alone = docs.join(signed.select("key").distinct(), "key", "left_anti")
    return found.select("doc_id", "key", "class_id", "group_id", "n_links", (F.col("_leads") & (F.col("key") == F.col("_first"))).alias("first")).union(
        alone.select("doc_id", "key", F.col("doc_id").alias("class_id"), F.col("doc_id").alias("group_id"), F.lit(0), F.lit(True)))
