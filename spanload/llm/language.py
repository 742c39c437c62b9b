"""Language identification by compression.

Text compresses best against a dictionary of its own language. Each language has a raw
zstandard dictionary of words from texts known to be in it, the frequent ones nearest.
A text's words are compressed against every dictionary; the smallest result names the language, and a narrow lead over the runner-up means that none is accepted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LEVEL = 9
#: ASCII letters and every byte of other letters stay, all else parts words.
LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

RESULT = "lang string, score double, margin double, accepted boolean"


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(LETTERS).split()


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) of the columns lang and text, summed within tasks first."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words.setdefault(lang, Counter()).update(words_of(text.as_py()))
            for lang, counts in words.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], schema=schema)

    return docs.select("lang", "text").mapInArrow(rows, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn_dictionaries(
    docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text", documents: int = 300, dictionary_bytes: int = 64_000
) -> dict[str, bytes]:
    """A dictionary for each value of ``lang`` in the given documents, languages with most documents first.

    Learns from about ``documents`` whole texts of each language, chosen by a hash of
    ``doc_id``. Only as many of their most frequent words as a dictionary can hold reach the
    driver. Rows without a language or a text teach nothing.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, documents / n))])
    chosen = known.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) < share[F.col(lang)] * (1 << 20))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), F.desc("word")))
    frequent = count_words(chosen.select(F.col(lang).alias("lang"), F.col(text).alias("text"))).withColumn("place", place)
    words: dict[str, list[bytes]] = {}
    for r in frequent.where(F.col("place") <= dictionary_bytes // 2).orderBy("place").collect():
        words.setdefault(r["lang"], []).append(bytes(r["word"]))
    by_count = sorted(words, key=lambda k: (-counts[k], k))
    return {k: b" ".join(reversed(words[k]))[-dictionary_bytes:] for k in by_count}


class Guess(NamedTuple):
    lang: str
    score: float
    margin: float
    accepted: bool


class Classifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self.min_margin = min_margin
        self.compressors = {k: self._compressor(v) for k, v in dictionaries.items()}

    @staticmethod
    def _compressor(words: bytes) -> zstandard.ZstdCompressor:
        content = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)

    def __call__(self, text: str | None) -> Guess:
        if not text or not any(map(str.isalpha, text)) or not self.compressors:
            return Guess(UNDETERMINED, 0.0, 0.0, False)
        words = b" ".join(words_of(text))
        sizes = sorted(((len(c.compress(words)), k) for k, c in self.compressors.items()), key=lambda x: x[0])
        best = sizes[0][0]
        margin = (sizes[1][0] - best) / sizes[1][0] if len(sizes) > 1 else 1.0
        return Guess(sizes[0][1], 1 / sum(2.0 ** (best - n) for n, _ in sizes), margin, margin >= self.min_margin)


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.005) -> Column:
    """The language of each whole text, as a struct of

    * lang: the language whose dictionary compresses it best (ties: the first in ``dictionaries``);
      ``und`` if the text is null, empty or has no letter, or no language was learnt;
    * score: its share of the odds, halved for each byte that a language needs more;
    * margin: how much smaller it is than the runner-up, as a share;
    * accepted: whether the margin is at least ``min_margin``.
    """

    @F.pandas_udf(RESULT)
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = Classifier(dictionaries, min_margin)
        for texts in batches:
            yield pd.DataFrame([classify(t) for t in texts], columns=Guess._fields)

    return guess(text)
