"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from pyspark.sql import functions as F

from streamtables.llm.toxicity import document_toxicity


def test_stages_keep_the_columns_and_take_effect(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        left[name] = docs.count()
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == first.columns
    assert left["toxicity"] < first.count() and left["near-duplicates"] < left["line dedup"]
    assert docs.where("n_tokens > 0").count() == docs.where(F.size("tokens") > 0).count() > 0


def test_empty_corpus(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.count() == 0


def test_no_document_marked_toxic_stays(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).select("doc_id")
    marked = document_toxicity(spark, folder)
    assert marked.where("score between 0.3 and 0.5").count() > 0
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in marked.where("predicted = 0").collect()}
