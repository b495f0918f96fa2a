"""The stages one after another over a small table."""

import os

import corpus_pipeline


def test_stages_keep_what_they_should(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert 0.6 * before < docs.count() <= before, name
        before = docs.count()
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {"doc_id", "pass", "place"} <= set(mixed.columns) and mixed.count() > 0.5 * before


def test_null_and_repeated_ids(spark, tmp_path):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    leak = text("asked", 40)
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, text("twice")), (1, text("twice")), (None, text("unnamed")), (None, text("unnamed")), (None, text("other")),
            (2, text("a")), (2, text("b")), (3, text("near")), (4, text("near") + " end"), (None, f"{text('c')} {leak}"),
            (5, f"{text('d')} {leak} so"), (5, text("clean"))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id int, text string, n_chars long")
    once = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).checkpoint()
    assert sorted(r.text for r in once.collect()) == sorted({t for _, t in rows} - {text("near") + " end"})
    clean = corpus_pipeline.drop_benchmark_leaks(spark, once, str(tmp_path))
    assert {r.text for r in clean.collect()} == {t for _, t in rows if leak not in t} - {text("near") + " end"}
    wordless = spark.createDataFrame([(None, None, 0), (1, " ", 1), (1, " ", 1)], docs.schema)
    assert corpus_pipeline.keep_one_of_each_group(spark, wordless, str(tmp_path)).count() == 3


def test_columns_named_like_results_stay_as_they_are(spark):
    texts = [f"The river town number {i} has a market with apples, bread and cheese on day {i * 7}" for i in range(30)]
    docs = spark.createDataFrame([(i, t, "en", 7.5, "x", -i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, score double, `a.b` string, n_words long")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.cut_repeated_passages):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, docs.collect()))
