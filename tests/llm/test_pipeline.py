import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents_until_packing(spark, root):
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).limit(150)
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0), (-2, "", "en", "s", 0)], docs.schema)
    docs = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema.names == docs.schema.names, name
        ids = [r.doc_id for r in kept.select("doc_id").collect()]
        assert {-1, -2} <= set(ids), name
        assert stage(spark, docs.limit(0), root).count() == 0, name


def test_the_whole_pipeline_runs_over_odd_tables(spark, odd_root):
    packed = corpus_pipeline.run(spark, odd_root)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
    assert packed.count() > 0
