"""The document pipeline on odd rows: each stage keeps clean documents and the columns it was given."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    clean = " ".join(f"w{i}" for i in range(120))
    passage = " ".join(f"b{i}" for i in range(30))
    rows = [(1, clean, "en", "a", 1), (2, clean + " more", "en", "a", 1), (3, f"x {passage} y", None, None, None),
            (4, None, "en", "a", 0), (None, "no id", "en", "a", 5), (5, "", "en", "a", 0), (4, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append(sorted((r["doc_id"] or 0) for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 4, 4, 5], [0, 1, 3, 4, 5], [0, 1, 4, 5]]
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0) for r in found) == [0, 1, 4, 5]
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in found)


def test_near_copies_from_four_fifths_are_dropped(spark, tmp_path):
    text = [f"w{i}" for i in range(120)]
    # Each changed word changes five of 116 shingles: similarities of 106/126 and 101/131.
    near, far = ([f"x{i}" if i in at else word for i, word in enumerate(text)] for at in ((40, 80), (30, 60, 90)))
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(near)), (3, " ".join(far))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()) == [1, 3]


def test_each_text_is_judged_on_its_own(spark, tmp_path):
    text, other, passage = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "wob")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, text), (5, text + " more"), (5, other), (None, text), (7, passage), (7, "clean"), (None, passage + " more")]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, row_key string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(1, text, "own"), (5, other, "own"), (7, passage, "own"), (7, "clean", "own")}
    found = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == {(*row, "own") for row in rows[:4]} | {(7, "clean", "own")}
