import random
import re
from collections import Counter, defaultdict

import pytest

from spanload.llm import collocations as co


def plain_counts(rows, longest=4):
    """How often every phrase occurs in each language, by looking at every place."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang or "und"][" ".join(words[i : i + k])] += 1
    return counts


def plain_collocations(counts, least, most):
    out = []
    for lang, n in counts.items():
        kept = []
        phrases = [p for p in n if " " in p and n[p] >= least]
        for phrase in phrases:
            a, words = n[phrase], phrase.split(" ")
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * n[p] >= 80 * a for p in phrases):
                continue
            cuts = [(n[" ".join(words[:k])], n[" ".join(words[k:])]) for k in range(1, len(words))]
            scores = [2_000_000 * a // (x + y) for x, y in cuts]
            kept.append((-min(scores), -a, phrase.encode(), *cuts[scores.index(min(scores))]))
        out += [(lang, i, p.decode(), -a, x, y, -s) for i, (s, a, p, x, y) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


@pytest.fixture
def rows():
    draw = random.Random(2)
    words = ["New", "york", "of", "the", "é", "x\x1cy", "b\x01", "b", "|"]
    rows = []
    for _ in range(150):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r"]) for _ in range(draw.randrange(40)))
        rows.append((draw.choice(["en", "en", "en", "de", None]), text))
    return rows + [("en", None), (None, ""), ("fr", " . "), ("en", "new york of the " * 500), ("en", "one two three four five " * 30)] * 2


def found(spark, rows, least, most):
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, text string, n long, phrase string")
    counts, words = co.count_phrases(docs.repartition(5), least)
    got = [tuple(r) for r in co.collocations(counts, most).select("lang", "rank", "phrase", "a", "l", "r", "score").collect()]
    return counts, {r.lang: r.words for r in words.collect()}, sorted(got)


def test_counts_and_collocations_equal_looking_at_every_place(spark, rows):
    counts, words, got = found(spark, rows, 5, 40)
    plain = plain_counts(rows)
    assert {(r.lang, r.phrase): r.n for r in counts.collect()} == {(k, p): n for k, c in plain.items() for p, n in c.items() if n >= 5}
    assert words == {k: sum(n for p, n in c.items() if " " not in p) for k, c in plain.items() if c}
    assert got == plain_collocations(plain, 5, 40)


def test_prefixes_spread_over_many_groups_give_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(co, "GROUP_OCCURRENCES", 200)
    monkeypatch.setattr(co, "FILTER_BITS", 64)
    assert found(spark, rows, 5, 40)[2] == plain_collocations(plain_counts(rows), 5, 40)


def test_large_counts_are_exact(spark):
    n = 3 * 10**17
    rows = [("en", "a b", n), ("en", "a", n + 1), ("en", "b", n + 1), ("en", "a b c", n * 8 // 10), ("en", "b c", n), ("en", "c", n)]
    got = co.collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert [(r.phrase, r.score) for r in got] == [("a b c", 2_000_000 * (n * 8 // 10) // (2 * n + 1))]


def test_no_documents(spark):
    counts, words = co.count_phrases(spark.createDataFrame([], "lang string, text string"))
    assert counts.collect() == words.collect() == co.collocations(counts).collect() == []
