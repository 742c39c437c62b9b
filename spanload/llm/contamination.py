"""Passages of benchmark items in documents, by a Wu-Manber search over words.

The strings sought are all windows of consecutive words of an item. A table of word
pairs says how far the search may move on when a pair ends no window; most pairs occur
in none, so it looks at about one word in twelve. A pair that does end a window selects
a bucket of windows, and comparing the words themselves confirms the occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanload.workspace import new_location

WINDOW_WORDS = 13
#: Item texts that are searched for at once; larger benchmarks take several searches.
BLOCK_CHARS = 1 << 20
#: Letters A-Z in lower case, digits, small letters and all bytes of other characters; all else parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

RESULT = "struct<n_words:long,runs:array<struct<start:long,end:long>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class Search:
    """Finds windows that all have the same number of words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = {}

    def add(self, window: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            pair = window[end - self.block : end]
            self.shifts[pair] = min(self.shifts.get(pair, self.length), self.length - end)
        self.buckets.setdefault(window[-self.block :], {}).setdefault(window, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """The place after each occurrence, and the items that hold the window."""
        shift, block, length = self.shifts.get, self.block, self.length
        end, past, most = length, len(words), length - block + 1
        while end <= past:
            pair = tuple(words[end - block : end])
            step = shift(pair, most)
            if step:
                end += step
                continue
            items = self.buckets[pair].get(tuple(words[end - length : end]))
            if items:
                yield end, items
            end += 1


def searches(items: Iterable[tuple[str | None, str | None]], window: int) -> list[Search]:
    """One search for whole windows, and one for each length of items too short for one."""
    by_length: dict[int, Search] = {}
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        if length:
            search = by_length.setdefault(length, Search(length))
            for at in range(len(words) - length + 1):
                search.add(words[at : at + length], item)
    return list(by_length.values())


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs of words joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    block, chars = [], 0
    for item, body in items.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        block.append((item, body))
        chars += len(body)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _search_block(block: Broadcast, window: int) -> Callable[[Column], Column]:
    """A function that finds a block's items in a text."""

    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finders = searches(block.value, window)
        for texts in batches:
            rows = []
            for body in texts:
                words, hits, names = words_of(body), [], set()
                for finder in finders:
                    for end, holders in finder.find(words):
                        hits.append((end - finder.length, end))
                        names |= holders
                rows.append((len(words), [{"start": a, "end": b} for a, b in merged(hits)], sorted(names - {None})))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "items"])

    return search


def _merged_runs(found: pd.Series) -> pd.Series:
    return found.map(lambda runs: [{"start": a, "end": b} for a, b in merged([(r["start"], r["end"]) for r in runs])])


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text: str = "text", name: str = "passages", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The documents with what each whole text shares with the items, as a struct ``name`` of

    * n_words: its words; none for a null;
    * runs: the stretches of words, end exclusive, that lie in an occurrence of a window;
    * items: the ids of the items with such windows, as sorted distinct strings.

    An item of fewer than ``window`` words is one window, one without words is none, and
    one without an id marks words but is not listed. Repeated documents are each searched.

    Items are searched for in blocks of bounded size. If there are several, each has a job of
    its own that reads the texts and writes what it found to the shared folder, so the driver
    and the executors hold a few blocks at most, however large the benchmark.
    """
    spark = docs.sparkSession
    parts = blocks(items, item_id, item_text)
    held = list(islice(parts, 2))
    if len(held) == 1:
        return docs.withColumn(name, _search_block(spark.sparkContext.broadcast(held[0]), window)(F.col(text)))

    at, hits = new_location(spark, "searched-texts"), new_location(spark, "passages")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(at)
    numbered = spark.read.parquet(at)
    for i, block in enumerate(chain(held, parts)):
        shared = spark.sparkContext.broadcast(block)
        search = _search_block(shared, window).asNondeterministic()  # so that the filter doesn't search again
        found = numbered.select("row", search(F.col("doc")[text]).alias("f")).select("row", "f.*")
        # All rows of the first block stay, for their number of words.
        (found.where(F.size("runs") > 0) if i else found).write.parquet(f"{hits}/block={i}")
        shared.destroy()
    joined = lambda column: F.flatten(F.collect_list(column)).alias(column)
    found = spark.read.parquet(hits).groupBy("row").agg(F.max("n_words").alias("n_words"), joined("runs"), joined("items"))
    merge_runs = F.pandas_udf(_merged_runs, "array<struct<start:long,end:long>>")
    result = F.struct("n_words", merge_runs("runs").alias("runs"), F.array_sort(F.array_distinct("items")).alias("items"))
    rest = [F.col("doc")[c].alias(c) for c in docs.columns if c != name]
    return numbered.join(found.select("row", result.alias("found")), "row").select(*rest, F.col("found").alias(name))


def hit_words(runs: Column) -> Column:
    """The number of words in the runs."""
    return F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def is_contaminated(found: Column) -> Column:
    """Whether at least one word in twenty lies in a benchmark passage."""
    hit = hit_words(found["runs"])
    return (hit > 0) & (hit * 20 >= found["n_words"])
