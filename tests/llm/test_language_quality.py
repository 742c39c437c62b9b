import os

import numpy as np
import zstandard
from pyspark.sql import functions as F

from spanload.llm import jobs, language, quality


def learnt(spark):
    # Two made-up languages with few words in common.
    rows = [(i, "the house and the garden were green", "x") for i in range(30)] + [(i, "das haus und der garten waren gruen", "y") for i in range(30, 50)]
    return language.learn_dictionaries(spark.createDataFrame([*rows, (99, None, "x"), (98, "zzz", None)], "doc_id long, text string, lang string"))


def test_language_of_odd_texts(spark, texts):
    known = learnt(spark)
    assert list(known) == ["x", "y"]
    docs = texts([(1, "Das Haus und der Garten"), (2, "THE HOUSE AND THE GARDEN WERE GREEN"), (3, None), (4, ""), (5, "12 + 3"), (6, "q"), (7, "das haus und der garten " * 20000)], extra=True)
    got = {r.doc_id: r.g for r in docs.select("doc_id", language.identify(F.col("text"), known).alias("g")).collect()}
    assert {k: g.lang for k, g in got.items()} == {1: "y", 2: "x", 3: "und", 4: "und", 5: "und", 6: "x", 7: "y"}
    assert {k for k, g in got.items() if g.accepted} == {1, 2, 7}
    assert all(0 <= g.score <= 1 for g in got.values())


def test_smallest_compressed_size_wins(spark, texts):
    """Against compressing each text with each dictionary anew."""
    known = learnt(spark)
    rows = [(i, t) for i, t in enumerate(["the garden", "haus und garten", "green house and garten", "the the the haus", "waren gruen the"])]
    got = {r[0]: r[1] for r in texts(rows).select("doc_id", language.identify(F.col("text"), known)["lang"]).collect()}
    for i, text in rows:
        sizes = {}
        for name, words in known.items():
            content = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sizes[name] = len(zstandard.ZstdCompressor(level=language.LEVEL, dict_data=content, write_content_size=False).compress(text.encode()))
        assert sizes[got[i]] == min(sizes.values())


def test_dictionaries_learn_from_whole_texts(spark):
    rows = [(i, "common " * 3000 + "lastword", "x") for i in range(5)]
    assert b"lastword" in language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["x"]


def test_nothing_learnt_names_no_language(spark, texts):
    none = language.learn_dictionaries(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert texts([(1, "text")]).select(language.identify(F.col("text"), none)["lang"]).first()[0] == "und"


def test_languages_of_unseen_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = jobs.document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.98


def test_quality_of_unseen_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = jobs.document_quality(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.97


def test_ranking_puts_preferred_documents_first():
    x = np.array([[1.0, 0.0], [0.9, 1.0], [0.1, 0.0], [0.0, 1.0]])
    ranking = quality.fit(x, np.array([1, 1, 0, 0]), pairs=500)
    worth = x @ np.array(ranking.weights)
    assert min(worth[:2]) > ranking.cutoff > max(worth[2:])


def test_quality_of_odd_texts(spark, texts):
    docs = texts([(1, None), (2, ""), (3, "Good text. " * 20000), (4, "One."), (4, "One.")], extra=True)
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, 1), (None, 1), (1, None)], "doc_id long, quality int")
    ranking = quality.learn_ranking(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.score(F.col("text"), ranking)).collect()}
    assert scores[1] == scores[2] and scores[3] > scores[4] and all(0 <= s <= 1 for s in scores.values())


def test_every_label_teaches(spark):
    """One bad document among 30,000 is enough to tell bad from good."""
    docs = spark.range(30_000).selectExpr("id as doc_id", "if(id = 8, '||| ### |||', 'Some good text.') as text")
    ranking = quality.learn_ranking(docs, docs.selectExpr("doc_id", "int(doc_id != 8) as quality"))
    scores = {r[0]: r[1] for r in docs.where("doc_id in (1, 8)").select("doc_id", quality.score(F.col("text"), ranking)).collect()}
    assert scores[8] < quality.CUTOFF_SCORE < scores[1]


def test_quality_without_labels(spark, texts):
    docs = texts([(1, "a"), (2, None)])
    ranking = quality.learn_ranking(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert len({r[0] for r in docs.select(quality.score(F.col("text"), ranking)).collect()}) == 1
    assert texts([]).select(quality.score(F.col("text"), ranking)).collect() == []
