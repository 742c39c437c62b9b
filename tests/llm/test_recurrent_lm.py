import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spanload.llm import recurrent_lm as lm


def sentences(draw, n):
    """Words in a fixed order from a random one on, so what comes next follows from what came before."""
    out = []
    for _ in range(n):
        start = draw.randrange(40)
        out.append(" ".join(f"W{(start + i) % 40}" for i in range(draw.randrange(5, 60))))
    return out


@pytest.fixture
def network():
    return lm.Network(np.array([50, 900, 400, 300, 200, 100, 5, 5, 1]), state=4, classes=3)


def test_untrained_network_expects_words_as_often_as_they_occur(network):
    network.classes[:-1] = network.words[:, :-1] = 0
    states = np.ones((9, 5), np.float32)
    shares = np.exp(network.rate(states, np.arange(9)))
    assert np.allclose(shares, np.array([50, 900, 400, 300, 200, 100, 5, 5, 1]) / 1961, rtol=1e-4)


def test_probabilities_of_all_next_words_sum_to_one(network):
    draw = np.random.default_rng(1)
    network.weights[:] = draw.normal(0, 1, len(network.weights))
    text = np.array([4, 2, 7])
    before = network.log_probabilities([text])[0]
    after = np.array([network.log_probabilities([np.append(text, w)])[0] for w in range(9)])
    assert math.isclose(np.exp(after - before).sum(), 1, rel_tol=1e-4)


def test_windows_and_neighbours_make_no_difference(network, monkeypatch):
    draw = np.random.default_rng(2)
    network.weights[:] = draw.normal(0, 1, len(network.weights))
    texts = [np.append(draw.integers(1, 9, n), 0) for n in (70, 0, 3, 33, 200)]
    together = network.log_probabilities(texts)
    monkeypatch.setattr(lm, "LANES", 1)
    assert np.allclose(together, [network.log_probabilities([t])[0] for t in texts], rtol=1e-4)


def test_gradient_equals_small_changes(monkeypatch):
    """Backpropagation against the change of the loss when one weight is moved."""
    draw = np.random.default_rng(3)
    before, words = draw.integers(0, 9, (2, 5, 3))
    entries = np.array([50, 900, 400, 300, 200, 100, 5, 5, 1])
    start = draw.normal(0, 0.5, len(lm.Network(entries, 4, 3).weights)).astype(np.float32)
    state = np.append(draw.normal(0, 0.5, (3, 4)), np.ones((3, 1)), axis=1).astype(np.float32)
    gradients = {}

    def note(self, name, gradient, rows=slice(None)):
        gradients.setdefault(name, np.zeros(getattr(self, name).shape))[rows] += gradient

    monkeypatch.setattr(lm.Network, "learn", note)
    network = lm.Network(entries, 4, 3)
    network.weights[:] = start
    network.train_window(before, words, state)

    def loss():
        return -network.rate(network.read(before, state).reshape(-1, 5), words.ravel()).astype(float).mean()

    for name, gradient in gradients.items():
        weights = getattr(network, name)
        for at in [tuple(draw.integers(0, s) for s in weights.shape) for _ in range(12)]:
            old = weights[at]
            weights[at] = old + 0.01
            up = loss()
            weights[at] = old - 0.01
            down = loss()
            weights[at] = old
            assert abs((up - down) / 0.02 - gradient[at]) < 2e-3, name


def test_documents_of_a_table(spark, monkeypatch):
    """Counts equal plain ones, and the network expects held-out texts better than counts do."""
    monkeypatch.setattr(lm, "HEAD_WORDS", 30)
    monkeypatch.setattr(lm, "LEARNT_WORDS", 25)
    monkeypatch.setattr(lm, "BRANCHES", 2)
    draw = random.Random(6)
    learnt = [*sentences(draw, 800), None, "", "rare\x1cword é É", "a " * 5000]
    docs = spark.createDataFrame([(t,) for t in learnt], "text string").repartition(3)
    model = lm.learn_model(docs)
    rows = [(i, t, "x", 1) for i, t in enumerate([*sentences(draw, 100), None, "", "never seen", "rare\x1cword w1", "never seen"])]
    got = lm.score(spark.createDataFrame(rows, "id long, text string, word string, score long"), model)
    assert got.columns == ["id", "text", "word", "n_tokens", "n_known", "base_score", "score"]
    words = lambda t: [*re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    counts = Counter(w for t in learnt for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (total, distinct)
    base = score = 0
    for r in got.collect():
        plain = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words(r.text))
        assert r.n_tokens == len(words(r.text)) and r.n_known == sum(w in counts for w in words(r.text))
        assert math.isclose(r.base_score, plain, rel_tol=1e-9) and r.score < 0
        base, score = (base + plain, score + r.score) if r.id < 100 else (base, score)
    assert score > 0.9 * base


def test_only_kept_columns_are_written_and_joined(spark, monkeypatch):
    """The text goes to disk only if it's returned, and the words whose counts are joined meet no other rows."""
    monkeypatch.setattr(lm, "HEAD_WORDS", 1)
    docs = spark.createDataFrame([(1, "a a b"), (2, "b c"), (3, None)], "id long, text string")
    model = lm.learn_model(docs)
    whole, slim = lm.score(docs, model), lm.score(docs, model, keep=["id"])
    assert whole.columns == ["id", "text", *slim.columns[1:]] and slim.columns[0] == "id"
    assert sorted(whole.drop("text").collect()) == sorted(slim.collect())
    written = [f for f in slim.inputFiles() if "language-model-scores" in f]
    assert spark.read.parquet(*written).select("doc.*").columns == ["id"]
    for scored in (whole, slim):
        joined = scored._jdf.queryExecution().optimizedPlan().children().head()
        assert joined.nodeName() == "Join" and "binary" not in joined.schema().simpleString()


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string")
    model = lm.learn_model(none)
    assert lm.score(none, model).collect() == []
    row = lm.score(spark.createDataFrame([("a b",)], "text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
