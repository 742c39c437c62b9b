import random

import pytest
from pyspark.sql import functions as F

from spanload.llm import periodic_runs as pr


def plain_runs(words):
    """All runs, by trying every period at every place."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            shorter = any(words[i + p : i + length] == words[i : i + length - p] for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not shorter:
                runs.append((i, length, q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive(draw):
    words = []
    for _ in range(draw.randrange(6)):
        stretch = draw.choices([b"a", b"b", b"cd", b"e"], k=draw.choice([1, 1, 2, 3, 5, 8, 13, 30]))
        words += (stretch * 9)[: draw.randrange(1, 9 * len(stretch))]
    return words


@pytest.mark.parametrize("largest", [pr.LARGEST, 8])
def test_runs_equal_trying_every_period(monkeypatch, largest):
    """Also with transforms too short for the longer periods, which then take several."""
    monkeypatch.setattr(pr, "LARGEST", largest)
    draw = random.Random(4)
    for _ in range(60):
        texts = [repetitive(draw) for _ in range(draw.choice([1, 2, 7]))]
        for words, (runs, kept) in zip(texts, pr._search(texts)):
            want = plain_runs(words)
            gone = {i for s, n, q in want for i in range(s + q, s + n)}
            assert [tuple(r) for r in runs] == want
            assert kept == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_transform_of_a_block_finds_it_again():
    draw = random.Random(1)
    x = pr.np.array([draw.randrange(1, 3) for _ in range(200)])
    for scale in (1, 4, 16):
        distance, block, size = pr.repeats(x, scale)
        same = lambda b, d: len(x[b * size + d : (b + 1) * size + d]) == size and (x[b * size :][:size] == x[b * size + d :][:size]).all()
        assert set(zip(block, distance)) == {(b, d) for b in range(-(-len(x) // size)) for d in range(scale, 2 * scale) if same(b, d)}


def test_texts_of_a_table(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, "so so so so so so it is"), (2, None), (3, ""), (4, " \n "), (5, f"{long} " * 5 + "end"), (1, "so so so so so so it is"), (6, "a\vb\x1cc " * 5)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = docs.select("doc_id", pr.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*", pr.strongest(F.col("f.runs")).alias("best")).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    assert tuple(by_id[1].best) == (0, 6, 1) and by_id[1].collapsed == "so it is"
    assert tuple(by_id[5].best) == (0, 15000, 3000) and by_id[5].collapsed == long + " end"
    assert by_id[6].collapsed == "a b\x1cc"
    assert all(by_id[i].runs == [] and by_id[i].collapsed == "" and by_id[i].best is None for i in (2, 3, 4))
    assert docs.limit(0).select(pr.periodic_runs(F.col("text"))).collect() == []


def test_the_strongest_run_is_found_exactly(spark):
    runs = [(5, 10**9 + 1, 10**8), (7, 10**9 + 2, 10**8), (9, 2 * 10**9 + 4, 2 * 10**8), (11, 4, 1)]
    row = spark.createDataFrame([(runs,)], "runs array<struct<start:long,length:long,period:long>>").select(pr.strongest(F.col("runs")).alias("best")).first()
    assert row.best.start == 7
