"""Filtering stages on small made-up documents: own columns with the operators' names, NULL texts, empty tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    # Invented insults mark the toxic texts; the address is made up.
    rows = [(i, f"word{i % 7} some plain text number{i % 5} here" + (" blarg snork" if i % 5 == 0 else ""), 7.0, "own", "key") for i in range(600)]
    rows += [(1000, None, 7.0, "own", "key"), (1001, "write to anna@example.org", 7.0, "own", "key"), (1001, "write to anna@example.org", 7.0, "own", "key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double, introduced_places string, introduced_key string")
    docs.selectExpr("doc_id", "cast(text like '%blarg%' as int) AS toxic").where("doc_id < 600").write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    kept = clean.collect()
    assert clean.columns == docs.columns and {tuple(r)[2:] for r in kept} == {(7.0, "own", "key")}
    assert sorted(r.doc_id for r in kept) == [*(i for i in range(600) if i % 5), 1000, 1001, 1001]
    masked = corpus_pipeline.mask_personal_data(spark, clean, str(tmp_path))
    found = masked.where("doc_id >= 1000").collect()
    assert masked.columns == docs.columns and sorted((r.doc_id, r.text or "", *r[2:]) for r in found) == [(1000, "", 7.0, "own", "key"), *[(1001, "write to <EMAIL>", 7.0, "own", "key")] * 2]
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_personal_data):
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
