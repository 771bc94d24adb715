"""The corpus pipeline as a whole, on the small tables with more columns than it knows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = {"own_id": -1, "n_words": -5, "score": 7.5, "toxicity_score": 2, "others": "kept", "size": 3}


def test_stages_keep_every_column_and_all_run(spark, data_dir, tmp_path):
    base = str(tmp_path / "tables")
    for name in ("labels", "benchmark", "documents"):
        table = spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))
        added = {column: F.lit(value) for column, value in EXTRA.items()} if name == "documents" else {}
        table.withColumns(added).write.parquet(f"{base}/{name}.parquet") if added else table.write.parquet(f"{base}/{name}.parquet")
    given = spark.read.parquet(f"{base}/documents.parquet")
    docs = given
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        kept = stage(spark, docs, base)
        kept.write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        assert kept.columns == given.columns and kept.exceptAll(docs).isEmpty()
        docs = kept
    assert given.count() * 0.3 < docs.count() < given.count()
    made = corpus_pipeline.run(spark, base)
    ids = {row.doc_id for row in made.collect()}
    assert ids and ids <= {row.doc_id for row in docs.select("doc_id").collect()}


def test_empty_documents_give_empty_files(spark, data_dir, tmp_path):
    for name in ("labels", "benchmark", "documents"):
        table = spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))
        table.where(F.lit(name != "documents")).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
