"""Stages from raw documents to training sequences, on small rows made up for the tests."""

import random

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(19)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, c), (8, d), (None, d), (7, d), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (7, c), (7, d)], key=str)


def test_stages_return_columns_named_like_their_own_unchanged(spark, scratch):
    rng = random.Random(23)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)), "en", "a", "b", "c", -1, "d") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, predicted string, kept string, n_words int, hits string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "none of these")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (corpus_pipeline.pass_quality_rules, corpus_pipeline.drop_contaminated):
        assert sorted(map(tuple, stage(spark, docs, scratch).collect())) == rows
    scored = corpus_pipeline.pass_quality_score(spark, docs, scratch)
    assert scored.columns == docs.columns and set(map(tuple, scored.collect())) <= set(rows)
