import os

import corpus_pipeline

# Text made up for the tests; the credential is none.
ENGLISH = "the quick brown fox jumps over the lazy dog near the old river bank while many other animals look on and wonder what comes next in this story"
ITEM = "which of these seven ancient cities was built first by people who came from the far eastern mountains long ago"


def test_stages_keep_clean_documents(spark, tmp_path):
    other = "completely different words about cooking fresh vegetables with garlic onions and olive oil in a large pan until they turn golden and soft"
    rows = [
        (1, ENGLISH, "en", "s", 1), (2, ENGLISH + " again", "en", "s", 1), (3, ITEM, "en", "s", 1),
        (4, other + " token=abcdefghijkl", "en", None, 1), (5, None, None, None, None), (6, "12 34", None, "s", 5),
        (7, "das ist ein ganz anderer satz ueber einen hund und eine katze die im garten hinter dem haus miteinander spielen", "de", "s", 1), (None, other.upper()[:90], "en", "s", 1),
    ]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(*r, 0) for r in rows], columns + ", passages int")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), after.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language"]) == {1, 2, 3, 4, 7, None}
    assert set(kept["near_duplicates"]) == {1, 3, 4, 7, None}
    assert set(kept["decontamination"]) == {1, 4, 7, None}
    assert kept["secrets"] == kept["decontamination"] | {4: other + " [secret]"}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {1, 4, 7, None}


def test_stages_of_no_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).collect() == []


def test_whole_run(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).count() > 50
