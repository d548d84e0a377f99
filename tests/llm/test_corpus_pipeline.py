"""The stages run one after another on untidy documents and keep their columns."""

import corpus_pipeline


def test_stages_on_untidy_documents(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    before = docs.count()
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{k}")
        result = spark.read.parquet(f"{tmp_path}/{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns and 0 < result.count() <= before
            before = result.count()
        docs = result
    assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns) and docs.count() >= before


def test_run_packs_what_is_left_of_a_folder(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for name, table in (("some", docs), ("none", docs.limit(0))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} < {r.doc_id for r in docs.collect()}
    assert packed.count() > 0 and corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
