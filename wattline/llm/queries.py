"""Named jobs over the tables ``documents`` and ``labels`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import backoff_lm, curriculum, language_codes, merge_dropout, ngram_join, passage_attention, quality_ratio, secret_scan, token_files
from wattline.session import checkpoint_root, fresh_location
from wattline.sources.tables import read_table

#: Closes every document in token files.
END_ID = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, fixed by the document's id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a label marks as good.

    Labels grow with the corpus, so they are never broadcast; a hash join spares sorting the texts.
    """
    return docs.join(labels.filter("quality = 1").select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_semi")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line statistics of every document, and whether the quality rules keep it."""
    docs = _documents(spark, folder).select("doc_id", "text")
    trusted = trusted_documents(docs, read_table(spark, folder, "labels"))
    return quality_ratio.with_quality_rules(docs, trusted).drop("text")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written from the corpus."""
    tokenizer, written = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), fresh_location(spark, "token-files")
    token_files.write_tokens(_documents(spark, folder), written, tokenizer, END_ID)
    return token_files.read_tokens(spark, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside fold 0."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(_fold() == 0, F.lit(False)))
    model = language_codes.learn_languages(docs.filter("NOT held_out"))
    return language_codes.with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class, group and number of links of every document at a 5-gram Jaccard similarity of 0.8."""
    return ngram_join.near_duplicates(_documents(spark, folder)).select("doc_id", "class_id", "group_id", "n_links")


def dropout_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document with merge dropout, and a digest of what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _documents(spark, folder).select("doc_id", merge_dropout.encode(F.col("text"), F.col("doc_id"), model).alias("pieces"))
    return docs.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                       F.sha2(merge_dropout.decode(F.col("pieces"), model), 256).alias("decoded_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a bigram model learnt outside fold 1."""
    docs = _documents(spark, folder).withColumn("training", F.coalesce(_fold() != 1, F.lit(True)))
    found = backoff_lm.score_documents(docs)
    return found.withColumn("held_out", F.coalesce(_fold() == 1, F.lit(False)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the training mix takes of every document, and when, in the order of training."""
    checkpoint_root(spark)
    sizes = _documents(spark, folder).select("doc_id", "source", curriculum.word_count(F.col("text")).alias("size")).checkpoint()
    return curriculum.with_mix(sizes).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside fold 0."""
    docs = _documents(spark, folder).select("doc_id", "text")
    model = passage_attention.learn_quality(docs, read_table(spark, folder, "labels").filter(_fold() != 0))
    found = passage_attention.with_quality(docs, model)
    return found.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the plain kinds, a digest of their places, and the places of all kinds."""
    found = _documents(spark, folder).select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    plain = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in plain], F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
