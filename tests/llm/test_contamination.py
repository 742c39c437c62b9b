import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spanload.llm import contamination as c

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in text or ""))


def brute(text, items, window):
    doc, hit, names = words(text), set(), set()
    for item, body in items:
        w = words(body)
        n = min(window, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            for b in range(len(doc) - n + 1):
                if doc[b : b + n] == w[a : a + n]:
                    hit.update(range(b, b + n))
                    names.add(item)
    return len(doc), len(hit), sorted(str(x) for x in names if x is not None)


SMALL = st.lists(st.sampled_from(["a", "b", "C", "é", "9"]), max_size=12).map(" ".join)


@given(text=SMALL, bodies=st.lists(SMALL, max_size=4), window=st.integers(1, 5))
def test_search_equals_comparing_everywhere(text, bodies, window):
    items = [(str(i), b) for i, b in enumerate(bodies)]
    found, doc = [], c.words_of(text)
    for s in c.searches(items, window):
        found += [(end - s.length, end, names) for end, names in s.find(doc)]
    hit = sum(b - a for a, b in c.merged([f[:2] for f in found]))
    assert (len(doc), hit, sorted({n for f in found for n in f[2]})) == brute(text, items, window)


@pytest.mark.parametrize("block_chars", [c.BLOCK_CHARS, 5])
def test_passages_of_a_table(spark, texts, monkeypatch, block_chars):
    monkeypatch.setattr(c, "BLOCK_CHARS", block_chars)
    items = [(10, "one two three four five"), (9, "six SEVEN"), (9, "eight nine ten"), (None, "nine ten"), (3, None), (4, ""), (5, "--")]
    docs = [(1, "One, two; three four. X six seven"), (2, None), (3, ""), (4, "x " * 5000 + "eight nine ten"), (5, "two three"), (5, "two three"), (6, "nine ten")]
    found = c.find_passages(texts(docs, extra=True), spark.createDataFrame(items, "item_id long, text string"), 3, name="f")
    assert found.columns == ["doc_id", "text", "start", "ids", "f"]
    rows = found.select("doc_id", "f.n_words", c.hit_words(F.col("f.runs")), "f.items", c.is_contaminated(F.col("f"))).collect()
    got = sorted((r[0], tuple(r[1:4])) for r in rows)
    assert got == sorted((d, brute(t, items, 3)) for d, t in docs)
    assert {r[0]: r[4] for r in rows} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True}


def test_no_items_hit_nothing(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    found = c.find_passages(texts([(1, "a b")]), none).select("passages.*").first()
    assert (found.n_words, found.runs, found["items"]) == (2, [], [])


def test_overlapping_passages_of_several_blocks_are_joined(spark, texts, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_CHARS", 1)
    items = spark.createDataFrame([("x", "a b c"), ("y", "c d e"), ("z", "b c d")], "item_id string, text string")
    docs = texts([(1, "a b c d e f a b c"), (None, "q"), (1, "a b c d e f a b c")]).withColumn("passages", F.lit(0))
    found = c.find_passages(docs, items, 3).select("doc_id", "passages.*").orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r["items"]) for r in found] == [(None, 1, [], [])] + [(1, 9, [(0, 5), (6, 9)], ["x", "y", "z"])] * 2
