"""The corpus pipeline over small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import mixing


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        docs = docs.cache()
        kept.append(docs.select("doc_id").distinct().count())
    assert 0 < kept[2] <= kept[1] <= kept[0] and kept[3] == kept[2]
    assert corpus_pipeline.write_tokens(spark, docs, sf001).count() == docs.count()


def test_all_documents_stay_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * i) for i in range(50)], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)).count() == 50


def test_token_files_follow_the_mixture(spark, tmp_path):
    # Made up for this test: a large and a small source; two documents of the large one are repeated rows.
    rows = [(i, f"text {i} " * (i % 50), "large" if i % 9 else "small") for i in range(900)] + [(1, "text 1 ", "large")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    written = corpus_pipeline.write_tokens(spark, stored, "").orderBy("start").collect()
    order = ["mix_pass", "mix_block", F.xxhash64("doc_id")]
    expected = mixing.mix_sources(docs, max_repeats=2.0).orderBy(*order).collect()
    assert len(expected) > len(rows)
    assert [r.doc_id for r in written] == [r.doc_id for r in expected]
    unstored = corpus_pipeline.write_tokens(spark, spark.createDataFrame(rows, docs.schema), "").orderBy("start").collect()
    assert [r.doc_id for r in unstored] == sorted(r[0] for r in rows)
