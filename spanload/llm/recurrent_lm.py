"""Log-likelihood of whole documents by a gated recurrent network.

The network reads a text word by word. Its state says which class the next word belongs to
and which word of the class it is, so a word costs two short softmaxes instead of one over
the vocabulary. Frequent words are learnt; all others share one entry of the network, and
their counts in the training texts tell them apart. It learns by backpropagation through
windows of words, with the state carried from window to window. Many learners train on
their shares of the texts at once, and after each round the mean of their weights is the
start of the next.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanload.workspace import new_location

#: Words that the network tells apart, and words whose counts every task knows; the counts of others are joined.
LEARNT_WORDS, HEAD_WORDS = 2000, 65_000
CLASSES, STATE = 24, 12
WINDOW, LANES = 12, 512
ROUNDS, RATE = 4, 0.3
#: Words that a task holds at once, unless one text has more.
GROUP_WORDS = 1_000_000
#: Sets of weights that are added up at once.
BRANCHES = 32
#: What is added to each count, so that words never seen have a probability.
PRIOR = 0.1

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END, RARE = 0, 1


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


class Vocabulary(NamedTuple):
    """The most frequent words with their counts, how many ``tokens`` and ``distinct`` ones the texts have, ends included.

    The entries of the network are the end of a text, all words that aren't learnt, and the
    first ``learnt`` words.
    """

    words: list[bytes]
    counts: np.ndarray
    learnt: int
    tokens: int
    distinct: int
    texts: int

    def entries(self) -> np.ndarray:
        """How often each entry of the network occurs."""
        known = self.counts[: self.learnt]
        return np.concatenate([[self.texts, self.tokens - self.texts - known.sum()], known]).astype(float)

    def all_mass(self) -> float:
        return self.tokens + PRIOR * (self.distinct + 1)

    def rare_mass(self) -> float:
        """The counts of all words that aren't learnt, with the prior of each and of a word never seen."""
        return self.entries()[RARE] + PRIOR * max(1, self.distinct - self.learnt)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) of the column ``text``, summed within tasks first."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(words_of(text.as_py()))
                if len(held) >= GROUP_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(held.values())], schema=schema)
                    held.clear()
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(held.values())], schema=schema)

    return texts.select("text").mapInArrow(rows, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """``texts`` is the number of texts, each of which has an end besides its words."""
    total = counts.agg(F.sum("n"), F.count("n")).first()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    known = head["n"].to_numpy().astype(np.int64)
    return Vocabulary(head["word"].to_pylist(), known, min(LEARNT_WORDS, len(known)), (total[0] or 0) + texts, total[1] + (texts > 0), texts)


def _sorted_places(numbers: np.ndarray) -> np.ndarray:
    """A stable order of numbers from 0 on; numpy sorts those of 16 bits in linear time."""
    return np.argsort(numbers.astype(np.min_scalar_type(numbers.max(initial=0))), kind="stable")


class Network:
    """A gated recurrent unit below two softmaxes. All weights are views of one vector.

    States have a constant one at their end, so the last weight of each output is its bias.
    """

    def __init__(self, entries: np.ndarray, state: int = STATE, classes: int = CLASSES):
        """``entries`` counts how often each entry occurs; untrained, the network expects just that."""
        n, self.state = len(entries), state
        share = np.maximum(entries, 0.5) / np.maximum(entries, 0.5).sum()
        # Ends and rare words are classes of their own. The rest has classes of about equal weight, a word weighing the root of its share.
        place = np.cumsum(np.sqrt(share[2:]))
        cuts = np.flatnonzero(np.diff(np.minimum(place * (classes / place[-1] if n > 2 else 0), classes - 1).astype(int), prepend=-1))
        self.first = np.concatenate([[0, 1], cuts + 2, [n]]).astype(np.int64)[: n + 1]
        self.of = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        shapes = {"inputs": (n, 3 * state), "turn": (state, 3 * state), "classes": (state + 1, len(self.first) - 1), "words": (n, state + 1)}
        sizes = np.cumsum([np.prod(s) for s in shapes.values()])
        self.weights, self.moved = np.zeros(sizes[-1], np.float32), np.full(sizes[-1], 1e-3, np.float32)
        view = lambda vector: {k: part.reshape(s) for (k, s), part in zip(shapes.items(), np.split(vector, sizes[:-1]))}
        self.gradients = view(self.moved)  # their squares, summed up
        self.inputs, self.turn, self.classes, self.words = view(self.weights).values()
        draw = np.random.default_rng(0)
        self.inputs[:] = draw.normal(0, 0.3, self.inputs.shape)
        self.turn[:] = draw.normal(0, state**-0.5, self.turn.shape)
        of_class = np.add.reduceat(share, self.first[:-1])
        self.classes[-1] = np.log(of_class)
        self.words[:, -1] = np.log(share / of_class[self.of])

    def read(self, before: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states after each row of ``before``, the words read; an end starts afresh."""
        k = self.state
        out = np.ones((*before.shape, k + 1), np.float32)
        going_on = (before != END).astype(np.float32)[..., None]
        # The two gates and the new state are arrays of their own, as numpy is slow on slices with short rows.
        turns = [np.ascontiguousarray(part) for part in np.split(self.turn, 3, axis=1)]
        read = [np.ascontiguousarray(part).take(before, axis=0) for part in np.split(self.inputs, 3, axis=1)]
        state = state[:, :k]
        for t in range(len(before)):
            old = state * going_on[t]
            reset, keep, turned = (old @ turn for turn in turns)
            for gate, given in ((reset, read[0][t]), (keep, read[1][t])):
                gate += given
                np.negative(gate, out=gate)
                np.exp(gate, out=gate)
                gate += 1
                np.reciprocal(gate, out=gate)
            new = reset * turned
            new += read[2][t]
            np.tanh(new, out=new)
            state = old - new
            state *= keep
            state += new
            out[t, :, :k] = state
            if trace is not None:
                trace.append((old, turned, reset, keep, new))
        return out

    def learn(self, name: str, gradient: np.ndarray, rows: slice | np.ndarray = slice(None)) -> None:
        """A step against the gradient, shorter for weights that moved much already."""
        moved = self.gradients[name][rows] + gradient * gradient
        self.gradients[name][rows] = moved
        getattr(self, name)[rows] -= RATE * gradient / np.sqrt(moved)

    def _choose(self, states: np.ndarray, outputs: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-probabilities of the chosen outputs, and the odds of all with their sums."""
        odds = states @ outputs
        np.minimum(odds, 60, out=odds)
        picked = odds[np.arange(len(chosen)), chosen]
        np.exp(odds, out=odds)
        total = odds @ np.ones(odds.shape[1], np.float32)
        return picked - np.log(total), odds, total

    def _error(self, odds: np.ndarray, total: np.ndarray, chosen: np.ndarray, count: int) -> np.ndarray:
        """The gradient of the mean loss of ``count`` words at the outputs."""
        odds *= (1 / (count * total))[:, None]
        odds[np.arange(len(chosen)), chosen] -= 1 / count
        return odds

    def rate(self, states: np.ndarray, words: np.ndarray, pull: np.ndarray | None = None) -> np.ndarray:
        """The log-probability of each next word. With ``pull``, learns and puts the gradient of the states there."""
        kinds, n = self.of[words], len(words)
        out, *odds = self._choose(states, self.classes, kinds)
        if pull is not None:
            error = self._error(*odds, kinds, n)
            np.matmul(error, self.classes[:-1].T, out=pull)
            self.learn("classes", states.T @ error)
        order = _sorted_places(kinds)
        bounds = np.searchsorted(kinds[order], np.arange(len(self.first)))
        for c in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(self.first) > 1)):
            at, members = order[bounds[c] : bounds[c + 1]], slice(self.first[c], self.first[c + 1])
            own, here = words[at] - members.start, states[at]
            log, *odds = self._choose(here, self.words[members].T, own)
            out[at] += log
            if pull is not None:
                error = self._error(*odds, own, n)
                pull[at] += error @ self.words[members, :-1]
                self.learn("words", error.T @ here, members)
        return out

    def train(self, stream: np.ndarray) -> None:
        """Learns from texts that lie one after another, each with its end, in parallel lanes."""
        lanes = min(LANES, max(1, len(stream) // (4 * WINDOW)))
        words = stream[: len(stream) // lanes * lanes].reshape(lanes, -1).T
        before = np.concatenate([np.full((1, lanes), END), words[:-1]])
        before[0, 1:] = words[-1, :-1]
        state = np.zeros((lanes, self.state + 1), np.float32)
        for at in range(0, len(words), WINDOW):
            state = self.train_window(before[at : at + WINDOW], words[at : at + WINDOW], state)

    def train_window(self, before: np.ndarray, words: np.ndarray, state: np.ndarray) -> np.ndarray:
        """One step of learning from the next words of each lane; returns the state after them."""
        trace: list = []
        states, k = self.read(before, state, trace), self.state
        pull = np.empty((words.size, k), np.float32)
        self.rate(states.reshape(-1, k + 1), words.ravel(), pull)
        pull = pull.reshape(*before.shape, k)
        back = np.zeros_like(pull[0])
        # What reaches the new state, both gates and the turned state, side by side: neighbours are used together.
        errors = np.empty((*before.shape, 4 * k), np.float32)
        for t in reversed(range(len(before))):
            old, turned, reset, keep, new = trace[t]
            back += pull[t]
            fresh = back * (1 - keep) * (1 - new * new)
            errors[t, :, :k] = fresh
            errors[t, :, k : 2 * k] = fresh * turned * reset * (1 - reset)
            errors[t, :, 2 * k : 3 * k] = back * (old - new) * keep * (1 - keep)
            errors[t, :, 3 * k :] = fresh * reset
            back = (back * keep + errors[t, :, k:] @ self.turn.T) * (before[t] != END)[:, None]
        olds = np.stack([x[0] for x in trace]).reshape(-1, k)
        self.learn("turn", olds.T @ errors.reshape(-1, 4 * k)[:, k:])
        read = before.ravel()
        order = _sorted_places(read)
        starts = np.flatnonzero(np.diff(read[order], prepend=-1))
        into_inputs = np.add.reduceat(errors.reshape(-1, 4 * k)[order, : 3 * k], starts)
        self.learn("inputs", np.roll(into_inputs, -k, axis=1), read[order[starts]])
        return states[-1]

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log-probability of each whole text, given as its words and its end."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        stream = np.concatenate([[END], *[texts[i] for i in order]])  # each word comes after the one it follows
        out, state, at = np.zeros(len(texts)), np.zeros((len(texts), self.state + 1), np.float32), 0
        while at < lengths[0]:
            going = int(np.searchsorted(-lengths, -at))  # texts with words left
            size = min(int(lengths[0]) - at, max(WINDOW, WINDOW * LANES // going))
            place = at + np.arange(size)[:, None]
            inside = place < lengths[:going]
            place = np.where(inside, place + starts[:going], 0)
            states = self.read(stream[place], state[:going])
            rated = np.zeros(inside.shape)
            rated[inside] = self.rate(states[inside], stream[place + 1][inside])
            out[order[:going]] += rated.sum(axis=0)
            state, at = states[-1], at + size
        return out


class Model(NamedTuple):
    vocabulary: Vocabulary
    weights: np.ndarray
    counts: DataFrame

    def network(self) -> Network:
        network = Network(self.vocabulary.entries())
        network.weights[:] = self.weights
        return network


def numbered(vocabulary: Vocabulary) -> dict[bytes, int]:
    """The place of each frequent word, from 2 on; those of learnt words are their entries."""
    return {w: i for i, w in enumerate(vocabulary.words, 2)}


def _sums(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """(weights, words): the sums over each partition."""
    schema = pa.schema([("weights", pa.binary()), ("words", pa.int64())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, words = None, 0
        for batch in batches:
            for weights, n in zip(batch.column(0), batch.column(1).to_pylist()):
                part = np.frombuffer(weights.as_buffer())
                total, words = part + (0 if total is None else total), words + n
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([words])], schema=schema)

    return (rows.repartition(partitions) if partitions else rows).mapInArrow(add, "weights binary, words long")


def train_round(texts: DataFrame, vocabulary: Vocabulary, start: np.ndarray) -> np.ndarray:
    """The mean of the weights that each partition of ``texts`` comes to from the same start, by its number of words."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary._replace(words=vocabulary.words[: vocabulary.learnt]), start))
    schema = pa.schema([("weights", pa.binary()), ("words", pa.int64())])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        network, number, seen, held = Model(known, weights, None).network(), numbered(known).get, 0, []
        for batch in batches:
            for text in batch.column(0):
                held += map(number, words_of(text.as_py()), repeat(RARE))
                held.append(END)
                if len(held) >= GROUP_WORDS:
                    network.train(np.array(held))
                    seen, held = seen + len(held), []
        if held:
            network.train(np.array(held))
        seen += len(held)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([(network.weights.astype(float) * seen).tobytes()], pa.binary()), pa.array([seen])], schema=schema)

    at = new_location(spark, "language-model-weights")
    texts.select("text").mapInArrow(learn, "weights binary, words long").write.parquet(at)
    sums = spark.read.parquet(at)
    learners = sums.count()
    while learners > BRANCHES:
        learners = -(-learners // BRANCHES)
        sums = _sums(sums, learners)
    total = [(np.frombuffer(r.weights), r.words) for r in sums.toLocalIterator()]
    return (sum(w for w, _ in total) / sum(n for _, n in total)).astype(np.float32) if total else start


def learn_model(docs: DataFrame, text: str = "text", rounds: int = ROUNDS) -> Model:
    """Learns from all whole texts: word counts first, then the network, a share of the texts in each round.

    Words are parted by ASCII white space, and letters A-Z count as small ones. A null is an
    empty text, which only has an end.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    at = new_location(docs.sparkSession, "language-model-counts")
    count_words(texts).write.parquet(at)
    counts = docs.sparkSession.read.parquet(at)
    vocabulary = learn_vocabulary(counts, texts.count())
    weights = Network(vocabulary.entries()).weights
    for i in range(rounds):
        weights = train_round(texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i), vocabulary, weights)
    return Model(vocabulary, weights, counts)


RATED = "struct<n_tokens:long,n_known:long,base_score:double,score:double,others:array<binary>>"


def _rate(texts: list[str | None], vocabulary: Vocabulary, number: dict[bytes, int], network: Network) -> list[tuple]:
    logs = np.log10(np.concatenate([[vocabulary.texts, 1 - PRIOR], vocabulary.counts]) + PRIOR)  # of a word that isn't here: 0 for now
    split = [words_of(t) for t in texts]
    places = [np.array([*map(number.get, words, repeat(RARE)), END]) for words in split]
    learnt = vocabulary.learnt + 2
    scores = network.log_probabilities([np.where(p < learnt, p, RARE) for p in places]) / np.log(10)
    all_mass, rare_mass = np.log10([vocabulary.all_mass(), vocabulary.rare_mass()])
    rows = []
    for words, p, score in zip(split, places, scores):
        rare = (p >= learnt) | (p == RARE)
        others = [words[i] for i in np.flatnonzero(p == RARE).tolist()]
        known = len(p) - len(others) - (vocabulary.texts == 0)
        rows.append((len(p), known, logs[p].sum() - len(p) * all_mass, score + logs[p[rare]].sum() - rare.sum() * rare_mass, others))
    return rows


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with the log-likelihood of its whole text as

    * n_tokens: its words and its end; n_known: those that the training texts have;
    * base_score: the decimal logarithm of its probability by word counts alone;
    * score: the same by the network.

    Columns of these names are replaced. Repeated rows give repeated results. All other
    columns of ``docs`` are returned, or only those in ``keep``: leaving out the texts saves
    writing them to disk.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.vocabulary, model.weights))

    @F.pandas_udf(RATED)
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, weights = shared.value
        number, network = numbered(vocabulary), Model(vocabulary, weights, None).network()
        for texts in batches:
            rows, start, held = [], 0, 0
            for i, size in enumerate(texts.str.len().fillna(0), 1):
                held += size
                if held >= 6 * GROUP_WORDS or i == len(texts):
                    rows += _rate(list(texts[start:i]), vocabulary, number, network)
                    start, held = i, 0
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score", "others"])

    results = ["n_tokens", "n_known", "base_score", "score"]
    at = new_location(spark, "language-model-scores")
    columns = [F.col(c) for c in (docs.columns if keep is None else keep) if c not in results]
    kept = docs.select(F.struct(*columns).alias("doc"), rate(F.col(text)).alias("rated"))
    kept.withColumn("row", F.monotonically_increasing_id()).write.parquet(at)
    rated = spark.read.parquet(at)
    others = rated.select("row", F.explode("rated.others").alias("word")).join(model.counts.select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    sums = others.groupBy("row").agg(F.sum(F.log10(n + PRIOR)).alias("logs"), F.count("n").alias("found"))
    # The words themselves stay behind: only numbers meet the sums.
    both = rated.select("row", "doc", *[f"rated.{c}" for c in results]).join(sums, "row", "left")
    logs = F.coalesce("logs", F.lit(0.0))
    return both.select(
        "doc.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
