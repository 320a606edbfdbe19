"""The corpus pipeline over a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns


def test_run_packs_what_is_left(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
