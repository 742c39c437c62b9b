"""Document quality by pairwise ranking.

A Bradley-Terry model gives each document a worth, and the odds that one is better than
another are the difference of their worths. Worth is a weighted sum of simple features,
so the weights follow from preference pairs (a good document before a bad one) by
logistic loss on feature differences. A quantile of the labelled documents' worths,
at the share of bad ones among them, parts good from bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanload.sinks.tables import write_side_table

#: Documents whose worth lies at the cutoff have this score.
CUTOFF_SCORE = 0.3

#: Characters whose share of a text is a feature, each class by its bytes in UTF-8.
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "breaks": b"\n",
    "stops": b".,;:?",
    "exclamations": b"!",
    "bars": b"|/\\<>{}[]_~=^",
    "signs": b"#$%&*@+",
}


def features_of(text: str | None) -> list[float]:
    """Shares of character classes, of repeated word pairs and of distinct words, and the length."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words = data.split()
    pairs = max(1, len(words) - 1)
    shares = [counts[np.frombuffer(c, np.uint8)].sum() / size for c in CLASSES.values()]
    return [
        *np.sqrt(shares),
        1 - len(set(zip(words, words[1:]))) / pairs,
        sum(map(bytes.__eq__, words, words[1:])) / pairs,
        np.log1p(len(words)) / 10,
        min(1.0, size / max(1, len(words)) / 20),
        float(not words),
    ]


class Ranking(NamedTuple):
    """weights of the features, and the worth that parts good from bad"""

    weights: list[float]
    cutoff: float


def fit(features: np.ndarray, good: np.ndarray, pairs: int = 200_000, ridge: float = 1e-3, rounds: int = 30, seed: int = 0) -> Ranking:
    """Learns from preference pairs of a good and a bad row, drawn at random, by Newton's method.

    Without pairs, as all rows are good or all bad, every document has the same worth.
    """
    width = features.shape[1] if features.ndim == 2 else len(features_of(""))
    better, worse = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    if not len(better) or not len(worse):
        return _all_alike(width, len(better), len(worse))
    draw = np.random.default_rng(seed)
    scale = features.std(axis=0) + 1e-6
    gaps = (features[draw.choice(better, pairs)] - features[draw.choice(worse, pairs)]) / scale
    weights = _newton(lambda weights: _slopes(gaps, weights), pairs, width, ridge, rounds) / scale
    return Ranking(weights.tolist(), float(np.quantile(features @ weights, len(worse) / len(good))))


def _all_alike(width: int, good: int, bad: int) -> Ranking:
    return Ranking([0.0] * width, 0.0 if good or not bad else np.inf)


def _slopes(gaps: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the logistic loss, summed over pairs with these feature differences."""
    lost = 1 / (1 + np.exp(np.clip(gaps @ weights, -50, 50)))
    return gaps.T @ lost, (gaps * (lost * (1 - lost))[:, None]).T @ gaps


def _newton(slopes: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], pairs: int, width: int, ridge: float, rounds: int) -> np.ndarray:
    weights = np.zeros(width)
    for _ in range(rounds):
        slope, curve = slopes(weights)
        step = np.linalg.solve(curve / pairs + ridge * np.eye(width), slope / pairs - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_ranking(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", ridge: float = 1e-3, rounds: int = 30) -> Ranking:
    """Learns from all documents labelled 1 (good) or 0; rows without a label teach nothing.

    Labelled documents are dealt into groups of a few hundred by a hash of the id, and each
    good one is compared with each bad one of its group. If one kind is rare, its documents
    join several groups, so that every group has both. Tasks add up the groups' derivatives;
    only these sums come to the driver.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_labelled"), F.col(label).alias("_label"))
    rated = docs.select(F.col(doc_id).alias("_id"), features(F.col(text)).alias("_features")).join(known, F.col("_id") == F.col("_labelled"))
    rated = write_side_table(spark, rated.select("_id", "_label", "_features"), "labelled_features")
    width = len(features_of(""))
    feature = [F.col("_features")[i] for i in range(width)]
    good, bad, *spread = rated.agg(F.count_if(F.col("_label") == 1), F.count_if(F.col("_label") == 0), *map(F.stddev_pop, feature)).first()
    if not good or not bad:
        return _all_alike(width, good, bad)
    scale = np.array(spread) + 1e-6
    blocks = write_side_table(spark, _comparisons(rated, good, bad), "quality_comparisons")
    pairs = blocks.agg(F.sum(F.size("good").cast("long") * F.size("bad"))).first()[0]

    def slopes(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            slope, curve = np.zeros(width), np.zeros((width, width))
            for batch in batches:
                for better, worse in zip(batch["good"], batch["bad"]):
                    gaps = (np.stack(better)[:, None] - np.stack(worse)[None]).reshape(-1, width) / scale
                    first, second = _slopes(gaps, weights)
                    slope, curve = slope + first, curve + second
            yield pd.DataFrame({"slope": [slope], "curve": [curve.ravel()]})

        sums = blocks.mapInPandas(add, "slope array<double>, curve array<double>").collect()
        return np.sum([r[0] for r in sums], axis=0), np.sum([r[1] for r in sums], axis=0).reshape(width, width)

    weights = _newton(slopes, pairs, width, ridge, rounds) / scale
    worth = reduce(Column.__add__, [f * float(w) for f, w in zip(feature, weights)])
    around = [(bad - 0.5) / (good + bad), (bad + 0.5) / (good + bad)]
    below, above = rated.agg(F.percentile_approx(worth, around, 100_000)).first()[0]
    return Ranking(weights.tolist(), below + (above - below) * good / (good + bad))


def _comparisons(rated: DataFrame, good: int, bad: int, size: int = 256, least: int = 64) -> DataFrame:
    """(good, bad): the features of the documents of each group, about ``size`` of the common kind
    and ``least`` or more of the rare one, or all if there are fewer."""
    groups = -(-max(good, bad) // size)
    apart = max(1, min(groups, min(good, bad) // least))
    place = lambda n: F.pmod(F.xxhash64("_id"), F.lit(n))
    rare = F.col("_label") == int(good < bad)
    dealt = rated.withColumn("_group", F.explode(F.when(rare, F.sequence(place(apart), F.lit(groups - 1).cast("long"), F.lit(apart).cast("long"))).otherwise(F.array(place(groups)))))
    of = lambda kind: F.array_sort(F.collect_list(F.when(F.col("_label") == kind, F.col("_features"))))
    return dealt.groupBy("_group").agg(of(1).alias("good"), of(0).alias("bad")).where("size(good) > 0 and size(bad) > 0")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    return pd.Series([features_of(t) for t in texts])


def score(text: Column, ranking: Ranking) -> Column:
    """The quality of each whole text from 0 to 1, 0.3 at the cutoff; nulls count as empty."""
    weights, shift = np.array(ranking.weights), np.log(CUTOFF_SCORE / (1 - CUTOFF_SCORE)) - ranking.cutoff

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            worth = np.array([features_of(t) for t in texts]).reshape(len(texts), -1) @ weights if len(texts) else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(worth + shift, -50, 50))))

    return rate(text)
