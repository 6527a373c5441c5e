"""The corpus pipeline on made-up documents with known faults."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from countmix.session import shared_root
from tests.llm.rows import SCHEMA, documents, prose


def test_each_fault_is_mended_and_clean_texts_stay(spark, scratch):
    passage = prose(500, 60)
    texts = [prose(i, 80) for i in range(20)]
    texts += [texts[0] + " more", passage + " " + prose(21, 90), prose(22, 90) + " " + passage]
    texts += ["You are an idiot, you stupid moron. " + prose(23, 20), None]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    assert set(range(25)) - set(kept[0]) == {23}
    assert set(kept[0]) - set(kept[1]) == {20}
    changed = {i for i in kept[2] if kept[2][i] != texts[i]}
    assert changed == {22} and kept[2][22] == prose(22, 90)
    folder = f"{shared_root(spark).removeprefix('file:')}/countmix/steps"
    before = set(os.listdir(folder))
    result = corpus_pipeline.run(spark, scratch)
    assert result.count() and result.where("not decodes").count() == 0
    assert len(set(os.listdir(folder)) - before) == len(corpus_pipeline.STAGES)


def test_documents_keep_columns_that_stages_use_themselves(spark, scratch):
    own = ["score", "predicted", "n_words", "kept_words", "size", "target", "taken", "class_id"]
    docs = documents(spark, [prose(i, 30) for i in range(12)])
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in own})
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        rows = result.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in own)


def test_empty_corpus(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
