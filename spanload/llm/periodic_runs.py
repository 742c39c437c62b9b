"""Stretches of text that repeat a few words over and over.

Periods are looked for at dyadic scales. At the scale of B words, the text is cut into blocks
of B words, and a number-theoretic transform gives, for each block, the sum of squared
differences to the text at every distance from B to 2B at once. Where it is zero the block
occurs again, and that distance is the period of a run if the text around goes on repeating
for long enough, which comparing the words settles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_PERIODS, LEAST_WORDS = 4, 6
#: A prime just above 11 * 2**21, small enough for products to be exact in doubles, with a root of unity for transforms of up to 2**21 numbers.
PRIME, ROOT, LARGEST = 23068673, 3, 1 << 21
#: Words that are searched together; they bound a task's memory unless one text has more.
GROUP_WORDS = 1 << 16

RESULT = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


class Run(NamedTuple):
    start: int
    length: int
    period: int


def reduced(x: np.ndarray) -> np.ndarray:
    """Whole numbers modulo the prime, the nearest to zero."""
    q = x * (1 / PRIME)
    np.rint(q, out=q)
    q *= PRIME
    return np.subtract(x, q, out=q)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    step = pow(ROOT, (PRIME - 1) // size * (PRIME - 2 if inverse else 1), PRIME)
    out = np.ones(1)
    while len(out) < size // 2:
        out = np.concatenate([out, reduced(out * float((pow(step, len(out), PRIME) + PRIME // 2) % PRIME - PRIME // 2))])
    return out


def forward(a: np.ndarray) -> np.ndarray:
    """Transforms each column in place, leaving frequencies in bit-reversed order."""
    half, stage, root = len(a) // 2, 0, powers(len(a))
    while half:
        low, high = a.reshape(-1, 2, half, a.shape[1]).swapaxes(0, 1)
        gap = low - high
        low += high
        high[...] = reduced(gap * root[:: len(root) // half][:, None])
        stage += 1
        if stage % 3 == 0:  # sums double at each stage and products must stay below 2**53
            low[...] = reduced(low)
        half //= 2
    return reduced(a)


def backward(a: np.ndarray) -> np.ndarray:
    """Undoes ``forward``, times the length."""
    half, root = 1, powers(len(a), inverse=True)
    while half < len(a):
        low, high = a.reshape(-1, 2, half, a.shape[1]).swapaxes(0, 1)
        turned = reduced(high * root[:: len(root) // half][:, None])
        np.subtract(low, turned, out=high)
        low += turned
        half *= 2
    return reduced(a)


def opposite(size: int) -> np.ndarray:
    """For each place in bit-reversed order, the place of the frequency with the other sign."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    return place[-order % size]


def repeats(x: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Distances from ``scale`` to twice that at which blocks occur again, the blocks, by distance
    and block, and the words in a block. Sums that are zero by chance, modulo the prime, are included."""
    size = min(scale, LARGEST // 2)
    n, ahead = -(-len(x) // size), scale // size
    padded = np.zeros((n + 2 * ahead + 1) * size)
    padded[: len(x)] = x
    blocks = np.zeros((2 * size, n + 2 * ahead + 1))
    blocks[:size] = padded.reshape(-1, size).T
    sums = np.concatenate([[0], np.cumsum(reduced(padded * padded))])
    squares = reduced(sums[size:] - sums[:-size])  # of the block of words from each place on
    waves = forward(blocks)
    mirrored = waves[opposite(2 * size), :n]
    found = []
    for step in range(ahead, 2 * ahead):
        window = waves[:, step : step + n].copy()
        window[:size] += waves[:size, step + 1 : step + 1 + n]
        window[size:] -= waves[size:, step + 1 : step + 1 + n]
        products = backward(reduced(window * mirrored))[:size]
        there = squares[step * size : (step + n) * size].reshape(n, size).T
        differences = (squares[: n * size : size] + there) * size - products  # times size: the transforms multiplied by twice that
        distance, block = np.nonzero(reduced(differences) == 0)
        found.append((distance + step * size, block))
    return np.concatenate([d for d, _ in found]), np.concatenate([b for _, b in found]), size


def equal_before(x: np.ndarray, at: int, distance: int, most: int) -> int:
    """How many words before a place equal those at a distance, up to ``most``."""
    start = max(0, at - most)
    differ = np.flatnonzero(x[start:at] != x[start + distance : at + distance])
    return at - start - (int(differ[-1]) + 1 if len(differ) else 0)


def equal_from(x: np.ndarray, at: int, distance: int, most: int) -> int:
    stop = min(len(x) - distance, at + most)
    differ = np.flatnonzero(x[at:stop] != x[at + distance : stop + distance])
    return int(differ[0]) if len(differ) else max(0, stop - at)


def find_runs(x: np.ndarray, lengths: list[int]) -> list[Run]:
    """The runs in texts that lie one after another in ``x``, longest first, each followed by a
    number of its own. Words are numbers from 1 to below the prime."""
    runs: list[Run] = []
    reach = np.zeros(len(x) + 1, np.int64)  # how far runs go that begin at a place or before
    ends = np.cumsum(np.array(lengths) + 1)
    scale = 1
    while lengths and lengths[0] >= LEAST_PERIODS * scale:
        part = x[: ends[sum(n >= LEAST_PERIODS * scale for n in lengths) - 1]]
        distance, block, size = repeats(part, scale)
        first = np.flatnonzero(np.diff(distance, prepend=0) | (np.diff(block, prepend=-2) != 1))
        blocks = np.diff(first, append=len(distance))
        d, start = distance[first], block[first] * size
        stop = np.minimum(start + blocks * size, len(part))
        enough = stop - start + 2 * size - 2 >= np.maximum((LEAST_PERIODS - 1) * d, LEAST_WORDS - d)
        fresh = enough & (reach[np.minimum(start, len(x))] < stop + d)  # else a shorter period explains it
        new = set()
        for period, at, end in zip(d[fresh].tolist(), start[fresh].tolist(), stop[fresh].tolist()):
            at -= equal_before(part, at, period, size)
            while at < end:  # again only if a sum was zero by chance
                length = equal_from(part, at, period, end + size - at) + period
                if length >= max(LEAST_PERIODS * period, LEAST_WORDS):
                    new.add(Run(at, length, period))
                at += length - period + 1
        for run in new:
            reach[run.start] = max(reach[run.start], run.start + run.length)
        if new:
            np.maximum.accumulate(reach, out=reach)
            runs += new
        scale *= 2
    return runs


def _search(texts: list[list[bytes]]) -> list[tuple[list[Run], str]]:
    """The runs of each text, by start and period, and its words without the repetitions."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    numbers: defaultdict[bytes | int, int] = defaultdict(count(1).__next__)
    x = np.fromiter((numbers[w] for i in order for w in (*texts[i], i)), np.int64)
    runs = sorted(find_runs(x, [len(texts[i]) for i in order]))
    edges = np.zeros(len(x) + 1, np.int64)
    for r in runs:
        edges[r.start + r.period] += 1
        edges[r.start + r.length] -= 1
    repeated = np.cumsum(edges) > 0
    out: list = [None] * len(texts)
    offset = at = 0
    for i in order:
        words, own = texts[i], []
        while at < len(runs) and runs[at].start < offset + len(words):
            own.append(runs[at]._replace(start=runs[at].start - offset))
            at += 1
        kept = [w for w, gone in zip(words, repeated[offset:].tolist()) if not gone] if own else words
        out[i] = (sorted(own, key=lambda r: (r.start, r.period)), b" ".join(kept).decode())
        offset += len(words) + 1
    return out


def periodic_runs(text: Column) -> Column:
    """The runs of each whole text, and the text without their repetitions, as a struct.

    A run is a stretch of consecutive words that equal those one period later, with the
    smallest such period, at least 4 periods and 6 words long, which no neighbouring word
    prolongs. Runs may overlap; they are listed by start, then period. Words are parted by
    ASCII white space. ``collapsed`` keeps the words that lie in no run after its first period,
    joined by single blanks. Nulls and texts without words have no runs and collapse to "".
    """

    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, group, held = [], [], 0
            for body in texts:
                group.append((body or "").encode().split())
                held += len(group[-1])
                if held >= GROUP_WORDS:
                    rows += _search(group)
                    group, held = [], 0
            rows += _search(group) if group else []
            yield pd.DataFrame([([r._asdict() for r in runs], kept) for runs, kept in rows], columns=["runs", "collapsed"])

    return search(text)


def strongest(runs: Column) -> Column:
    """The run with most periods, compared exactly; of equal ones the first. Null if there is none."""

    def better(best: Column, r: Column) -> Column:
        return F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)
