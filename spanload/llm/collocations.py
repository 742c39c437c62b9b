"""Collocations: phrases whose words occur together far more often than apart.

All phrases are counted in suffix trees that are cut off at the longest phrase and built
piecewise. A first pass counts words, a second the pairs of frequent words, which are the
prefixes that the trees hang from. A third sends each longer suffix to the group of its
prefix; groups are sized by a memory budget, a prefix too frequent for one group is spread over
all, and each group builds its own subtrees from sorted suffixes. A node's count is the sum of
its leaves.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from spanload.workspace import new_location

LONGEST = 4
LEAST = 30
#: What parts pieces becomes a line break; letters A-Z become small; tabs become blanks.
PIECE_BYTES = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words that a task holds as numbers before it counts them and passes the counts on.
HELD_WORDS = 3_000_000
#: Bytes of text that are parted into words at once.
BLOCK_BYTES = 1 << 22
#: Occurrences whose suffixes form one group.
GROUP_OCCURRENCES = 5_000_000
#: A prefix with more than this share of all occurrences is spread over all groups, so there are at most 1,000.
SPREAD_SHARE = 0.001
#: Bits of a table that tells rare words or pairs; it errs only by taking some for frequent.
FILTER_BITS = 1 << 26

UNKNOWN = "und"


class Vocabulary(dict):
    """Numbers words as they come. 0 is the end of a piece, 1 the empty word between two blanks."""

    def __init__(self) -> None:
        super().__init__({b"\n": 0, b"": 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, texts: list[bytes]) -> np.ndarray:
        """The words of the texts, with a 0 after each piece."""
        words = b"\n".join([*texts, b""]).translate(PIECE_BYTES).replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return numbers[numbers != 1]


def _text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of a batch by language, some megabytes at a time."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        waiting[lang].append(text.as_py())
        size[lang] += len(waiting[lang][-1])
        if size[lang] >= BLOCK_BYTES:
            yield lang, waiting.pop(lang)
            del size[lang]
    yield from waiting.items()


def _distinct(phrases: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a table of word numbers below ``words``, and how often each occurs."""
    code = phrases[:, 0]
    for at in range(1, phrases.shape[1]):
        if at > 1:  # three numbers side by side may not fit 64 bits, a rank and a number do
            code = np.unique(code, return_inverse=True)[1]
        code = code * words + phrases[:, at]
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    return phrases[first], n


def _slot(lang: str, *checksums: np.ndarray, slots: int) -> np.ndarray:
    """Where the phrases with these checksums of their words lie in a filter."""
    at = zlib.crc32(lang.encode())
    for checksum in checksums:
        at = at * 31 + checksum
    return at % slots


def frequency_filter(frequent: DataFrame) -> np.ndarray:
    """Whether some frequent phrase (lang, phrase) has a slot, for each slot; the size does not depend on the data."""
    checksum = F.aggregate(F.split("phrase", " "), F.crc32("lang"), lambda at, word: at * 31 + F.crc32(word))
    slots = frequent.select((checksum % FILTER_BITS).cast("int").alias("slot"))
    filled = slots.groupBy(F.expr("slot div 8").alias("at")).agg(F.bit_or(F.expr("shiftleft(1, slot % 8)")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return table


def _may_be_frequent(table: np.ndarray, lang: str, *checksums: np.ndarray) -> np.ndarray:
    slot = _slot(lang, *checksums, slots=8 * len(table))
    return (table[slot >> 3] >> (slot & 7) & 1).astype(bool)


def _counted(docs: DataFrame, names: dict[str, slice], find: Callable[[str, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(lang, *names, n): how often each phrase that ``find`` gives occurs, summed within tasks.

    ``find`` takes a language, word numbers with a 0 after each piece, and the checksum of
    each numbered word; it gives a row of word numbers for each occurrence, filled up with
    0. Each name takes its slice of the row as text.
    """
    schema = T.StructType([T.StructField("lang", T.StringType()), *[T.StructField(c, T.StringType()) for c in names], T.StructField("n", T.LongType())])
    arrow = to_arrow_schema(schema)

    def count(vocabulary: Vocabulary, held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
        words = pa.array(vocabulary, pa.binary()).cast(pa.string())
        for lang, numbers in held.items():
            phrases, n = _distinct(find(lang, np.concatenate(numbers), checksums), len(vocabulary))
            parts = [words.take(pa.array(column, mask=column == 0)) for column in phrases.T]
            texts = [pc.binary_join_element_wise(*parts[part], " ", null_handling="skip") for part in names.values()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *texts, pa.array(n, pa.int64())], schema=arrow)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held, size = Vocabulary(), defaultdict(list), 0
        for batch in batches:
            for lang, texts in _text_blocks(batch):
                held[lang].append(vocabulary.numbers(texts))
                size += len(held[lang][-1])
                if size >= HELD_WORDS:
                    yield from count(vocabulary, held)
                    vocabulary, held, size = Vocabulary(), defaultdict(list), 0
        yield from count(vocabulary, held)

    counted = docs.select("lang", F.col("text").cast("binary")).mapInArrow(rows, schema)
    return counted.groupBy("lang", *names).agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n): how often each word occurs."""
    return _counted(docs, {"phrase": slice(0, 1)}, lambda lang, numbers, checksums: numbers[numbers > 0][:, None])


def count_pairs(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """(lang, phrase, n): how often each word that may be frequent is followed by each other such word."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(lang: str, numbers: np.ndarray, checksums: np.ndarray) -> np.ndarray:
        good = (_may_be_frequent(shared.value, lang, checksums) & (np.arange(len(checksums)) > 0))[numbers]
        at = np.flatnonzero(good[:-1] & good[1:])
        return np.stack([numbers[at], numbers[at + 1]], axis=1)

    return _counted(docs, {"phrase": slice(0, 2)}, find)


def count_suffixes(docs: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """(lang, prefix, rest, n): suffixes of 3 to ``longest`` words, the first two apart from the rest.
    They end before the first rare pair, since no frequent phrase goes beyond it."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(lang: str, numbers: np.ndarray, checksums: np.ndarray) -> np.ndarray:
        numbers = np.concatenate([numbers, np.zeros(longest, np.int64)])
        word = checksums[numbers]
        good = _may_be_frequent(shared.value, lang, word[:-1], word[1:]) & (numbers[:-1] > 0) & (numbers[1:] > 0)
        at = np.flatnonzero(good[:-1] & good[1:])
        columns, on = [numbers[at], numbers[at + 1], numbers[at + 2]], np.ones(len(at), bool)
        for k in range(3, longest):
            on = on & good[at + k - 1]
            columns.append(np.where(on, numbers[at + k], 0))
        return np.stack(columns, axis=1)

    return _counted(docs, {"prefix": slice(0, 2), "rest": slice(2, longest)}, find)


def subtrees(suffixes: DataFrame) -> DataFrame:
    """(lang, phrase, n): the nodes below the prefixes, from suffixes that are sorted within each partition.

    The open branch is all that is held: when the next suffix leaves it, the nodes left
    behind have all their leaves and add their counts to the nodes above.
    """
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("phrase", T.StringType()), T.StructField("n", T.LongType())])
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[str] = []  # language and prefix, then a word for each node of the open branch
        totals: list[int] = []
        done: list[tuple[str, str, int]] = []

        def close(depth: int) -> None:
            while len(path) > depth:
                if len(path) > 2:
                    done.append((path[0], " ".join(path[1:]), totals[-1]))
                path.pop()
                total = totals.pop()
                if totals:
                    totals[-1] += total

        for batch in batches:
            for lang, prefix, rest, n in zip(*[c.to_pylist() for c in batch.columns]):
                branch = [lang, prefix, *rest.split(" ")]
                same = 0
                while same < min(len(path), len(branch)) and path[same] == branch[same]:
                    same += 1
                close(same)
                path += branch[same:]
                totals += [0] * (len(branch) - same)
                totals[-1] += n
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), arrow.types)], schema=arrow)
                done.clear()
        close(0)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), arrow.types)], schema=arrow)

    return suffixes.mapInArrow(rows, schema)


def count_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The phrases of up to ``longest`` words that occur at least ``least`` times in a language,
    as (lang, phrase, n), and all words of each language, as (lang, words).

    Letters A-Z count as small ones, and phrases lie within pieces between ``.,;:!?`` and
    line breaks. Texts without a language form one named ``und``; nulls and empty texts
    have no words. Occurrences may overlap, and repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    at = {part: new_location(spark, f"phrase-{part}") for part in ("words", "pairs", "counts")}
    count_words(texts).write.parquet(at["words"])
    words = spark.read.parquet(at["words"])
    found = words.where(F.col("n") >= least)
    if longest > 1:
        count_pairs(texts, frequency_filter(found)).where(F.col("n") >= least).write.parquet(at["pairs"])
        pairs = spark.read.parquet(at["pairs"])
        found = found.union(pairs)
    if longest > 2:
        total = pairs.agg(F.sum("n")).first()[0] or 0
        groups = 1 + total // GROUP_OCCURRENCES
        hot = pairs.where(F.col("n") > total * SPREAD_SHARE).select("lang", F.col("phrase").alias("prefix"), F.lit(True).alias("hot"))
        suffixes = count_suffixes(texts, frequency_filter(pairs), longest).join(F.broadcast(hot), ["lang", "prefix"], "left")
        group = F.when(F.col("hot"), F.xxhash64("prefix", "rest")).otherwise(F.xxhash64("prefix"))
        grouped = suffixes.withColumn("group", group).repartition(groups, "lang", "group").select("lang", "prefix", "rest", "n")
        nodes = subtrees(grouped.sortWithinPartitions("lang", "prefix", F.split("rest", " ")))
        found = found.union(nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    found.write.parquet(at["counts"])
    return spark.read.parquet(at["counts"]), words.groupBy("lang").agg(F.sum("n").alias("words"))


def _top(rows: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first rows of each group with their rank, chosen first within shares of the group."""
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(64))
    some = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(group, share).orderBy(*order))).where(F.col("_rank") <= most)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")).where(F.col("rank") <= most).drop("_rank")


def collocations(counts: DataFrame, most: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The strongest collocations of each language among counted phrases of several words, as
    (lang, rank, phrase, a, l, r, score).

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times, where
    the score, 2,000,000 a / (l + r) rounded down, is lowest; of equal cuts the first. A phrase is
    left out if a longer one that contains it occurs at least ``absorbed_percent`` as often. Equal
    scores rank by ``a``, then by phrase.
    """
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("w")).where(F.size("w") > 1)
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")

    cut = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w")).alias("right"))
    of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cut = cut.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    score = F.expr("cast((cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r) as long)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = phrases.where(F.size("w") > 2).select("lang", "a", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("length"))
    inner = inner.select("lang", "a", "w", "length", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)).alias("start"))
    longer = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * {absorbed_percent}"))
    ranked = _top(kept.drop("longer"), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "score")
