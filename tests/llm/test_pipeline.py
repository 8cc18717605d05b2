"""The corpus pipeline from documents to pieces."""

from __future__ import annotations

import corpus_pipeline
from wattline.session import fresh_location


def test_stages_keep_documents_and_drop_copies(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, odd)
        assert kept.columns == corpus_pipeline.COLUMNS
        assert 0 < kept.count() <= docs.count()
        docs = spark.createDataFrame(kept.toPandas(), docs.schema)
    assert docs.count() == docs.select("doc_id").distinct().count() == docs.select("text").distinct().count()
    assert corpus_pipeline.run(spark, odd).filter("size(pieces) > 0").count() > 0


def test_pieces_sort_into_training_order(spark, odd):
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{odd}/documents.parquet"), odd)
    order = [r["doc_id"] for r in mixed.collect()]
    written = fresh_location(spark, "mixed")
    mixed.repartition(5).write.parquet(written)
    pieces = corpus_pipeline.encode_pieces(spark, spark.read.parquet(written), odd)
    assert [r["doc_id"] for r in pieces.orderBy("position", "doc_id").collect()] == order


def test_copies_of_a_document_have_different_pieces(spark):
    text = " ".join(f"word{k} other{k}" for k in range(200))
    copies = spark.createDataFrame([(1, text, "en", "a", len(text), x) for x in (0.25, 0.75)],
                                   "doc_id long, text string, lang string, source string, n_chars int, position double")
    one, other = corpus_pipeline.encode_pieces(spark, copies, "").collect()
    assert one["pieces"] != other["pieces"]
