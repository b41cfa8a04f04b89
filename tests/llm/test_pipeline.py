"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline


def test_unlabelled_documents_stay(spark):
    rows = [(1, "river stone", None), (2, "123 ...", None), (3, None, None), (4, "\u0440\u0435\u043a\u0430", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {1, 4}


def test_rows_are_judged_by_themselves(spark, scratch_dir):
    # Made-up credentials.
    first, second = "password = hunter2hunter2 river", "a quiet stone token: abcdefgh"
    item = "amber cloud north maple signal winter copper harbor meadow lantern orbit velvet"
    rows = [(1, first), (1, second), (1, "clean river and stone"), (None, first), (None, "a letter from the harbor"), (2, f"so {item}"), (2, "more"), (2, "more"), (None, "1 2 3"), (2, "...")]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in docs.collect()), key=str) == sorted(
        [(i, t, len(t)) for i, t in [
            (1, "[assign] river"), (1, "a quiet stone [assign]"), (1, "clean river and stone"),
            (None, "a letter from the harbor"), (2, "more"),
        ]], key=str)


def test_all_stages_run_over_empty_tables_and_clashing_columns(spark, scratch_dir):
    names = ["lang_pred", "score", "component_id", "blob", "spans", "id", "_blob", "key"]
    rows = [(i, f"river stone {w} quiet", "en", 1) for i, w in enumerate(["amber", "amber", "cloud 7", "north maple orbit"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    docs = docs.selectExpr("*", *[f"'x' AS {n}" for n in names])
    spark.createDataFrame([(1, "an item of some other words")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, table in (("full", docs), ("empty", docs.limit(0))):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, scratch_dir)
            assert kept.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, kept, scratch_dir)
        assert {r.doc_id for r in packed.collect()} == ({0, 2, 3} if name == "full" else set())
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == {0, 2, 3}
