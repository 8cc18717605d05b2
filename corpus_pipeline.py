"""From raw documents to training pieces: filter, remove near copies, mix the sources and encode.

Every stage takes the documents its predecessor kept, as ``stage(spark, docs,
folder)``, and returns those it keeps with the columns of ``documents``; the last
one returns their pieces.  Files are not read back in the order they were written
in, so from the source mix on every copy has a ``position``: training takes them
by ``position`` and ``doc_id``.  ``folder`` holds the table ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.curriculum import in_training_order, with_mix, word_count
from wattline.llm.merge_dropout import encode
from wattline.llm.ngram_join import near_duplicates
from wattline.llm.passage_attention import learn_quality, with_quality
from wattline.llm.quality_ratio import with_quality_rules
from wattline.llm.queries import trusted_documents
from wattline.session import fresh_location
from wattline.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what the quality classifier accepts."""
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return with_quality(docs.select(COLUMNS), model).filter("predicted = 1").select(COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what passes the word statistics and reads like trusted text."""
    trusted = trusted_documents(docs, read_table(spark, folder, "labels"))
    return with_quality_rules(docs.select(COLUMNS), trusted).filter("kept").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    first = near_duplicates(docs).filter("first").select("key").distinct()
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(first, "key").dropDuplicates(["key"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights; ``position`` is a copy's time in training."""
    sized = docs.select(*COLUMNS, word_count(F.col("text")).alias("size"))
    return in_training_order(with_mix(sized)).select(*COLUMNS, "position")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every copy, with merge dropout of its own, and its ``position``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = encode(F.col("text"), F.xxhash64("doc_id", "position"), model)
    return docs.select("doc_id", "lang", "source", "position", pieces.alias("pieces"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each result is written before the next stage reads it."""
    docs, written = read_table(spark, folder, "documents"), fresh_location(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
