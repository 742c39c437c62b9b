import random
from collections import Counter, defaultdict

import numpy as np

from spanload.llm import near_duplicates as nd


def plain(a, b):
    """The probability Jaccard similarity, by its definition."""
    a, b = Counter(a), Counter(b)
    v, w = ({k: n / sum(c.values()) for k, n in c.items()} for c in (a, b))
    every = set(v) | set(w)
    return sum(1 / sum(max(v.get(e, 0) / v[d], w.get(e, 0) / w[d]) for e in every) for d in set(v) & set(w))


def runs(text):
    words = text.lower().split()
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def test_similarity_and_its_estimate():
    rnd = random.Random(3)
    for _ in range(40):
        pool = [f"w{i}".encode() for i in range(rnd.choice([8, 300]))]
        a = rnd.choices(pool, k=120)
        b = a[: rnd.randrange(10, 120)] + rnd.choices(pool, k=rnd.randrange(1, 60))
        x, y = nd.shingles(a, 1), nd.shingles(b, 1)
        assert abs(nd.similarity(*x, *y) - plain(a, b)) < 1e-9
        slots = nd.signatures(np.concatenate([x[0], y[0]]), np.concatenate([x[1], y[1]]), np.repeat([0, 1], [len(x[0]), len(y[0])]), 2, 4096)
        assert abs((slots[0] == slots[1]).mean() - plain(a, b)) < 0.04


def edited(rnd, words, n):
    words = list(words)
    for i in rnd.sample(range(len(words)), n):
        words[i] = f"new{rnd.randrange(10**9)}"
    return " ".join(words)


def test_classes_equal_comparing_all_pairs(texts):
    rnd = random.Random(5)
    docs, word = [], lambda: f"w{rnd.randrange(5000)}"
    for group in range(25):
        base = [word() for _ in range(rnd.choice([30, 120, 400]))]
        docs += [edited(rnd, base, rnd.randrange(0, 2 + len(base) // 60)) for _ in range(rnd.choice([1, 2, 3, 12]))]
    docs += ["", None, "  ", "One.", "one", "two", docs[0].upper(), "a b c " * 4000, "a b c " * 4000 + "d"]
    rnd.shuffle(docs)
    rows = [(1000 - i, t) for i, t in enumerate(docs)]
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(texts(rows, extra=True)).collect()}
    want = {i: i for i, _ in rows}

    def top(i):
        while want[i] != i:
            i = want[i]
        return i

    sets = [(i, runs((t or "").replace(".", ""))) for i, t in rows]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and set(a) & set(b) and plain(a, b) >= 0.8:
                x, y = sorted((top(i), top(j)))
                want[y] = x
    assert got == {i: top(i) for i in want}


def test_a_large_group_of_near_copies_is_one_class(texts):
    rnd = random.Random(7)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, edited(rnd, base, 2)) for i in range(600)] + [(1000 + i, edited(rnd, base, 150)) for i in range(30)]
    classes = defaultdict(set)
    for r in nd.duplicate_classes(texts(rows)).collect():
        classes[r.class_id].add(r.doc_id)
    assert classes.pop(0) == set(range(600)) and all(len(v) == 1 for v in classes.values())


def test_no_documents_and_null_ids(texts):
    assert nd.duplicate_classes(texts([])).collect() == []
    got = nd.duplicate_classes(texts([(None, "a b"), (4, "a b"), (None, None), (4, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (100, 102), (-5, 102)]
    got = {r.node: r.label for r in nd.components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: -5 for i in (100, 101, 102, -5)}


def alike(rows):
    """Pairs of texts without repeated shingles that are similar, by comparing all."""
    sets = [(i, set(runs(t))) for i, t in rows]
    return [(i, j) for k, (i, a) in enumerate(sets) for j, b in sets[:k] if len(a & b) >= 0.8 * len(a | b)]


def described(spark, rows):
    """Texts of one family with their signatures and shingles, as the comparison inside buckets takes them."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    nodes = nd.describe(docs, "doc_id", "text").checkpoint()
    shared = nd.buckets(nodes)
    sets = nd.profiles(docs, nodes, nodes.select("node"), "doc_id", "text")
    alone = nodes.select("node", nodes["node"].alias("label"))
    return nodes, sets, nd.members(nodes, shared, alone)


def test_blocks_join_the_classes_that_all_pairs_join(spark, monkeypatch):
    """Texts with few changes to a common one, most pairs just below the threshold, in many small blocks."""
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 20)
    nd.scratch_root(spark)
    rnd = random.Random(11)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, edited(rnd, base, rnd.choice([3, 4, 4, 4]))) for i in range(120)]
    nodes, sets, inside = described(spark, rows)
    node = {r.id: r.node for r in nodes.collect()}
    links = [tuple(r) for r in nd.joining_links(inside, sets, 0.8).collect()]
    want = {(min(node[i], node[j]), max(node[i], node[j])) for i, j in alike(rows)}
    assert 50 < len(want) < 7000 and set(links) <= want

    def classes(pairs):
        of = {n: n for n in node.values()}
        for a, b in pairs:
            old, new = of[a], of[b]
            of = {k: new if v == old else v for k, v in of.items()}
        return {frozenset(k for k in of if of[k] == v) for v in of.values()}

    assert classes(links) == classes(want)


def test_a_block_passes_on_no_more_links_than_classes(spark):
    nd.scratch_root(spark)
    rnd = random.Random(12)
    base = [f"w{i}" for i in range(300)]
    _, sets, inside = described(spark, [(i, edited(rnd, base, 2)) for i in range(300)])
    found = nd.joining_links(inside, sets, 0.8)
    assert found.count() < 16 * 300


def test_most_similar_pairs_of_a_large_loose_family_end_in_one_class(spark, texts):
    """Recall of pairs of similarity 0.8 or more among many that are less alike."""
    rnd = random.Random(13)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, edited(rnd, base, rnd.choice([3, 4, 4, 4]))) for i in range(500)]
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(texts(rows)).collect()}
    pairs = alike(rows)
    assert len(pairs) > 500 and sum(got[i] == got[j] for i, j in pairs) >= 0.99 * len(pairs)
