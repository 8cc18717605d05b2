"""Grouping spelling variants: words one edit apart, and the common form each rare one stands for.

Every word's possible edits are generated and looked up in Bloom filters of the
vocabulary, one for each word length, which every task holds.  Only edits that
the filters take for words are shuffled to the vocabulary itself, where an exact
join removes the false ones.

A filter is made of 64-bit blocks; a word sets a few bits of one block.  All
filters together have a fixed greatest size.  A larger vocabulary is looked up in
several rounds, each with its share of the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text_arrays import mix

#: How many times as frequent a form must be as its variant.
FORM_RATIO = 10
#: Bits of a filter for each word, bits a word sets, and blocks of 8 bytes that a task holds at a time (64 MB).
WORD_BITS, SET_BITS, ROUND_BLOCKS = 32, 5, 1 << 23
#: Words of this length and more share a filter.
LONGEST = 64
PAGE_BLOCKS = 1 << 13
#: Edits looked up at a time.
CHUNK = 1 << 20


def count_words(words: DataFrame, least: int = 2) -> DataFrame:
    """Each different ``word`` that occurs ``least`` times or more, with its count ``n``; nulls and empty words are left out."""
    return words.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _letters(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A random number for a letter at a place; a word's hash is the sum of its letters'."""
    return mix((place.astype(np.uint64) << np.uint64(21)) + letter.astype(np.uint64) + np.uint64(1))


class Filters:
    """Where the words of each length lie among the blocks."""

    def __init__(self, counts: dict[int, int]):
        lengths = sorted(counts)
        sizes = [-(-counts[n] * WORD_BITS // 64) for n in lengths]
        self.size, self.first = np.zeros((2, LONGEST + 1), np.uint64)
        self.size[lengths], self.first[lengths] = sizes, np.cumsum([0, *sizes])[:-1]
        self.blocks = int(sum(sizes))

    def block(self, hashes: np.ndarray, length: int) -> np.ndarray:
        shard = min(length, LONGEST)
        return (self.first[shard] + ((hashes >> np.uint64(32)) * self.size[shard] >> np.uint64(32))).astype(np.int64)


def _bits(hashes: np.ndarray) -> np.ndarray:
    found = np.zeros(hashes.shape, np.uint64)
    for k in range(SET_BITS):
        found |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return found


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the array of the words of each length, and their letters as a matrix."""
    held = words.to_pylist()
    letters = np.frombuffer("".join(held).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(word) for word in held], np.int64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, CHUNK // int(length))
        for k in range(0, len(places), step):
            yield places[k:k + step], letters[starts[places[k:k + step], None] + np.arange(length)]


def build_filters(vocabulary: DataFrame, filters: Filters, first: int) -> np.ndarray:
    """The blocks from ``first`` on of the filters of all words, ``ROUND_BLOCKS`` at most.

    Words are dealt out by page of blocks; each task fills its pages, and the
    driver only puts them side by side.
    """
    last = min(first + ROUND_BLOCKS, filters.blocks)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                hashes = mix(_letters(np.arange(letters.shape[1]), letters).sum(1))
                blocks = filters.block(hashes, letters.shape[1])
                here = (blocks >= first) & (blocks < last)
                blocks, bits = blocks[here] - first, _bits(hashes[here])
                yield pa.RecordBatch.from_arrays([pa.array(blocks // PAGE_BLOCKS), pa.array(blocks % PAGE_BLOCKS), pa.array(bits.view(np.int64))],
                                                 ["page", "block", "bits"])

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages: dict[int, np.ndarray] = {}
        for batch in batches:
            page, block, bits = (column.to_numpy() for column in batch.columns)
            for number in np.unique(page):
                own = page == number
                np.bitwise_or.at(pages.setdefault(int(number), np.zeros(PAGE_BLOCKS, np.int64)), block[own], bits[own])
        for number, blocks in pages.items():
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([blocks.tobytes()])], ["page", "blocks"])

    pages = vocabulary.select("word").mapInArrow(placed, "page long, block long, bits long").repartition("page").mapInArrow(
        filled, "page long, blocks binary").collect()
    found = np.zeros(-(-(last - first) // PAGE_BLOCKS) * PAGE_BLOCKS, np.uint64)
    for row in pages:
        found[row["page"] * PAGE_BLOCKS:(row["page"] + 1) * PAGE_BLOCKS] = np.frombuffer(row["blocks"], np.uint64)
    return found[:last - first]


def _taken(hashes: np.ndarray, length: int, filters: Filters, held: np.ndarray, first: int) -> np.ndarray:
    """Which of some summed hashes the filter of a length takes for words, as flat places."""
    if length < 1 or not filters.size[min(length, LONGEST)]:
        return np.zeros(0, np.int64)
    hashes = mix(hashes.ravel())
    blocks = filters.block(hashes, length) - first
    if first or len(held) < filters.blocks:
        here = np.flatnonzero((blocks >= 0) & (blocks < len(held)))
    else:
        here = np.arange(len(blocks))
    found = held[blocks[here]]
    likely = np.flatnonzero(found >> (hashes[here] & np.uint64(63)) & np.uint64(1))
    bits = _bits(hashes[here[likely]])
    return here[likely[found[likely] & bits == bits]]


def edited_words(vocabulary: DataFrame, filters: Filters, held: Broadcast, first: int, alphabet: np.ndarray) -> DataFrame:
    """``word`` and ``n`` with each ``near`` word, one letter replaced or deleted, that the filters take for one.

    A word with a letter more is found from its own side, by a deletion.
    """

    def probe(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Word, place and new letter (0 for a deletion) of the edits taken for words."""
        count, length = letters.shape
        places = np.arange(length)
        own = _letters(places, letters)
        total = own.sum(1)
        before, moved = np.cumsum(own, 1) - own, _letters(places - 1, letters)
        after = moved.sum(1)[:, None] - np.cumsum(moved, 1)
        word, place = np.divmod(_taken(before + after, length - 1, filters, held.value, first), length)
        # Of equal letters in a row only the first is deleted, as all give the same word.
        new = (place == 0) | (letters[word, place] != letters[word, place - 1])
        yield word[new], place[new], np.zeros(int(new.sum()), np.uint32)
        step = max(1, CHUNK // (count * len(alphabet)))
        for start in range(0, length, step):
            part = places[start:start + step]
            replaced = (total[:, None] - own[:, part])[:, :, None] + _letters(part[:, None], alphabet[None, :])
            found = _taken(replaced, length, filters, held.value, first)
            word, place, letter = np.unravel_index(found, replaced.shape)
            new = alphabet[letter] != letters[word, place + start]
            yield word[new], place[new] + start, alphabet[letter[new]]

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0)
            for rows, letters in _by_length(words):
                step = max(1, CHUNK // (letters.shape[1] * len(alphabet)))
                for k in range(0, len(rows), step):
                    for word, place, letter in probe(letters[k:k + step]):
                        source = pa.array(rows[k:k + step][word])
                        near = [w[:p] + (chr(c) if c else "") + w[p + 1:]
                                for w, p, c in zip(words.take(source).to_pylist(), place.tolist(), letter.tolist())]
                        yield pa.RecordBatch.from_arrays([words.take(source), batch.column(1).take(source), pa.array(near, pa.string())],
                                                         ["word", "n", "near"])

    return vocabulary.select("word", "n").mapInArrow(edits, "word string, n long, near string")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair of vocabulary words exactly one inserted, deleted or replaced letter apart: ``word``, ``near``, ``near_n``."""
    spark = vocabulary.sparkSession
    counts = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST)).alias("length")).count().collect()  # LONGEST rows at most
    filters = Filters({row["length"]: row["count"] for row in counts})
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(row["letter"]) for row in letters if row["letter"]), np.uint32)
    found = spark.createDataFrame([], "word string, n long, near string")
    for first in range(0, filters.blocks, ROUND_BLOCKS):
        held = spark.sparkContext.broadcast(build_filters(vocabulary, filters, first))
        found = found.unionByName(edited_words(vocabulary, filters, held, first, alphabet))
    known = found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    pair = lambda word, near, n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("near_n"))
    there, back = pair("word", "near", "near_n"), pair("near", "word", "n")
    shorter = F.length("near") < F.length("word")
    return known.select(F.explode(F.when(shorter, F.array(there, back)).otherwise(F.array(there))).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Each word's last form.  A form is far more frequent than its variant, so chains are short; every round halves them."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")).checkpoint()
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def spelling_groups(vocabulary: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The form and the group of each word of a vocabulary of different ``word`` and their counts ``n``.

    ``form`` is the most frequent near word (the first in code point order among
    equals) if it occurs ``ratio`` times as often as the word or more, else null.
    ``root`` is reached by following forms to the last; a word without a form is
    its own root.  ``n_near`` counts near words.  An empty vocabulary has no
    groups.  The session needs a checkpoint folder.
    """
    vocabulary = vocabulary.select("word", "n").checkpoint()
    near = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    best = -F.col("best.less")
    has_form = best >= ratio * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, best).alias("form_n")).checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
