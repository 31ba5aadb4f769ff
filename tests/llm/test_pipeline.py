import corpus_pipeline

DOCS = "doc_id long, text string, source string"


def test_dedup_keeps_one_row_of_each_group(spark, rows):
    docs = rows(DOCS, (2, "first text", "x"), (1, "first text", "y"), (2, "second one", "x"), (None, "third", "x"), (None, "third", "x"),
                (None, "first text", "x"), (3, "fourth of all", "x"), (3, "fourth of all", "x"), (None, None, "x"), (5, "", None))
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert sorted(map(tuple, out.collect()), key=str) == sorted(
            [(1, "first text", "y"), (2, "second one", "x"), (None, "third", "x"), (3, "fourth of all", "x"), (5, "", None)], key=str)
        assert stage(spark, docs.limit(0), "").collect() == []


def test_classifier_and_mix_keep_the_columns_of_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    kept = corpus_pipeline.good_documents(spark, docs, sf001)
    assert kept.columns == docs.columns
    judged = labels.join(kept.selectExpr("doc_id", "1 AS kept"), "doc_id", "left").groupBy("quality").agg({"kept": "count", "*": "count"}).collect()
    share = {r["quality"]: r["count(kept)"] / r["count(1)"] for r in judged}
    assert share[1] > 0.95 and share[0] < 0.2
    mixed = corpus_pipeline.mixed_sources(spark, docs, sf001)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs.union(docs).union(docs)).isEmpty()      # no document more than three times


def test_all_stages_in_turn(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == ["doc_id", "ids", "decoded"]
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    n = out.select("doc_id").distinct().count()
    assert 0 < n < docs.count() and out.join(docs, "doc_id", "left_anti").isEmpty()
    again = corpus_pipeline.tokens(spark, docs.join(out.select("doc_id").distinct(), "doc_id"), odd)
    assert out.distinct().exceptAll(again).isEmpty()
