"""The corpus pipeline as a whole, on the smallest tables."""

import numpy as np

import corpus_pipeline
from basketry.llm import languages
from basketry.llm.similar_sets import similar_texts


def test_documents_become_full_sequences(spark, small_root):
    rows = corpus_pipeline.run(spark, small_root).collect()
    sizes = sorted(len(np.frombuffer(r.ids, "<u4")) for r in rows)
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    assert sizes[-1] <= 1024 and sum(sizes) > 0.95 * 1024 * (len(rows) - 1)
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    kept = {i for r in rows for i in r.doc_ids}
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id in kept}
    assert len(texts) == len(kept) > docs.count() // 2
    assert all(t and languages._LETTER.search(t) for t in texts.values())
    # Of equal and similar texts one stays.
    left = docs.where(docs["doc_id"].isin(list(kept)))
    assert similar_texts(left).where("component_id != doc_id").isEmpty()


def test_stages_take_empty_tables(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, small_root)
        assert found.isEmpty()
        assert name == "pack" or found.columns == docs.columns
