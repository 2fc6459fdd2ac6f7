"""The corpus pipeline over a folder of tables."""

import corpus_pipeline


def test_pipeline_keeps_documents_whole_until_they_are_packed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{root}/documents.parquet")
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, kept, root).checkpoint()
        assert found.columns == documents.columns, name
        ids = {r.doc_id for r in found.select("doc_id").collect()}
        assert 0 < len(ids) == found.count() and ids <= {r.doc_id for r in kept.select("doc_id").collect()}, name
        kept = found
    packed = corpus_pipeline.run(spark, root).collect()
    assert sorted(r.doc_id for r in packed) == sorted(r.doc_id for r in kept.select("doc_id").collect())
