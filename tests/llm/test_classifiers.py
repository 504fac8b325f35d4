"""Accuracy on documents whose labels the models have not seen, and the pipeline on odd rows."""

import corpus_pipeline
import numpy as np
from roastery.llm.language_id import  predicted_languages
from roastery.llm.staging import staged


def test_languages(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = predicted_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(truth, "doc_id").toPandas()
    assert (held["lang"] == held["lang_pred"]).mean() > 0.97


def test_pipeline_on_odd_and_empty_tables(spark, data_dir, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, staged(stage(spark, docs, f"{data_dir}/sf0.001"), name)
            assert docs.columns == columns or name == "packing"
