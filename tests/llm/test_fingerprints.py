import random

from pyspark.sql import functions as F

from spanload.llm import fingerprints as fp


def test_anchors_do_not_depend_on_context(texts):
    passage = " ".join(f"w{i * 7 % 31}" for i in range(40))
    rows = texts([(1, passage), (2, "some other words before " + passage)]).select("doc_id", fp.anchors(F.col("text")).alias("a")).collect()
    a, b = ([(x["at"], x["hash"]) for x in r.a] for r in sorted(rows))
    assert len(a) >= 15 and {(at + 4, h) for at, h in a} <= set(b)


def test_every_window_of_anchors_is_chosen_by_its_edges(texts):
    row = texts([(1, "one two three four five six seven")]).select(
        F.transform(F.split("text", " "), lambda w: F.xxhash64(w)).alias("h"), fp.anchors(F.col("text"), 4)["at"].alias("at")
    ).first()
    assert row["at"] == [i for i in range(4) if min(row.h[i : i + 4]) in (row.h[i], row.h[i + 3])]


def plain_likeness(a, b):
    """Common anchors that follow the same one in both, by walking through them."""
    a, b = list(dict.fromkeys(a)), list(dict.fromkeys(b))
    common = set(a) & set(b)
    x, y = [h for h in a if h in common], [h for h in b if h in common]
    before = dict(zip(y[1:], y))
    n = sum(i == 0 or before.get(h) == x[i - 1] for i, h in enumerate(x))
    return n / max(1, len(a) + len(b) - n)


def test_likeness_equals_walking_through_all_anchors(spark, texts):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    passage = [f"p{i}" for i in range(500)]
    long = lambda name: [f"{name}{i}" for i in range(5000)]
    bodies = [words, words[:260] + ["x"] + words[260:], words[200:] + words[:200], draw.sample(words, 400), ["q"] * 50, [], draw.choices(words[:20], k=300),
              long("a") + passage + long("b"), long("c") + passage + long("d")]
    docs = texts([(i, " ".join(b)) for i, b in enumerate(bodies)] + [(90, None)], extra=True)
    found = docs.select("doc_id", fp.sketch(F.col("text")).alias("s"), F.transform(fp.anchors(F.col("text")), lambda a: a["hash"]).alias("all")).collect()
    anchors = {r.doc_id: r.all for r in found}
    pairs = [(r.doc_id, q.doc_id, r.s, q.s) for r in found for q in found]
    got = spark.createDataFrame(pairs, "i long, j long, a array<long>, b array<long>").select("i", "j", fp.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    near = {(r.i, r.j): r.near for r in got}
    assert all(abs(v - plain_likeness(anchors[i], anchors[j])) < 1e-12 for (i, j), v in near.items())
    assert all(near[i, i] == 1 for i in range(9)) and near[5, 90] == 1
    assert near[0, 1] > 0.9 and near[0, 2] > 0.9 and near[0, 3] < 0.1 and near[7, 8] > 0.02


def test_one_document_follows_itself_and_none_follow_nothing(texts):
    assert fp.with_next(texts([(1, "a")]), "doc_id", ["text"]).first().next_text == "a"
    assert fp.with_next(texts([]), "doc_id", ["text"]).collect() == []
    rows = fp.with_next(texts([(2, "a"), (2, "a"), (None, "n")]), "doc_id", ["text"]).collect()
    assert sorted((r.text, r.next_text) for r in rows if r.doc_id) == [("a", "a"), ("a", "a")] and len(rows) == 3
