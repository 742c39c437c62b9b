"""Cost-balanced packing of documents into training sequences.

A sequence costs its tokens (all layers but attention) plus, for each document in it,
the square of its length (attention within the document). Documents are dealt in
descending order of length, each to the cheapest sequence that has room for it, so
sequences of one length also take about equal time. What fits nowhere is cut over the
remaining gaps, and no sequence is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from spanload.llm.tokens import encoder

#: Ids that a task packs at a time; they bound its memory, not what it packs.
GROUP_IDS = 1 << 20
#: Attention within a document costs as much as everything else at this many tokens.
EVEN_LENGTH = 6144


def sizes_of(total: int, length: int) -> list[int]:
    """Sequence sizes that hold ``total`` ids exactly: full ones, then powers of two for the rest."""
    rest = total % length
    return [length] * (total // length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def deal(pieces: list[tuple[int, int, int]], sizes: list[int], even_length: int = EVEN_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Deals pieces (document, start, length) to sequences of the given sizes, which hold
    them exactly; gives (document, start, length, sequence, offset)."""
    room, cost = np.array(sizes, np.int64), np.zeros(len(sizes))
    left, out = sorted(pieces, key=lambda p: (p[2], -p[0], -p[1])), []
    while left:
        doc, start, n = left.pop()
        fits = room >= n
        if fits.any():
            k, take = int(np.where(fits, cost, np.inf).argmin()), n
        else:
            k = int(room.argmax())
            take = int(room[k])
            left.append((doc, start + take, n - take))
        out.append((doc, start, take, k, sizes[k] - int(room[k])))
        room[k] -= take
        cost[k] += take + take * take / even_length
    return out


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = 2048,
    even_length: int = EVEN_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Packs the ids of every whole text into sequences of at most ``length`` ids.

    One row per piece: the document's id, start (its ids before the piece), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens (with the end id), sequence_id
    and offset (the piece's place there). Every id lies in one piece, and pieces fill a
    sequence without gaps. Each task packs its own documents, so nothing is shuffled; its
    last few sequences are shorter, each a power of two, and none needs padding.

    A null or empty text is its end id alone. Repeated rows are packed as often as they
    occur, a null id stays null, and other columns are ignored.
    """
    schema = T.StructType([
        T.StructField(doc_id, docs.schema[doc_id].dataType),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer), TaskContext.get().partitionId() << 36
        held: list[tuple[object, int, int, bytes]] = []  # document, start, doc_tokens, ids

        def packed(last: bool) -> pa.RecordBatch:
            """Packs what is held; before the end, ids that fill no whole sequence stay held."""
            nonlocal first, held
            total, kept = sum(len(h[3]) // 4 for h in held), []
            spare = 0 if last else total % length
            while spare:
                name, start, n, ids = held.pop()
                cut = max(0, len(ids) - 4 * spare)
                kept.append((name, start + cut // 4, n, ids[cut:]))
                spare -= (len(ids) - cut) // 4
                if cut:
                    held.append((name, start, n, ids[:cut]))
            whole = [(i, a, min(length, len(h[3]) // 4 - a)) for i, h in enumerate(held) for a in range(0, len(h[3]) // 4, length)]
            sizes = sizes_of(sum(p[2] for p in whole), length)
            rows = [
                (held[i][0], held[i][1] + a, n, held[i][3][4 * a : 4 * (a + n)], held[i][2], first + k, at)
                for i, a, n, k, at in deal(whole, sizes, even_length)
            ]
            first, held = first + len(sizes), kept[::-1]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), arrow)], schema=arrow)

        waiting = 0
        for batch in batches:
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(body) + end
                held.append((name, 0, len(ids) // 4, ids))
                waiting += len(ids) // 4
                if waiting >= max(GROUP_IDS, length):
                    yield packed(last=False)
                    waiting = sum(len(h[3]) // 4 for h in held)
        if held:
            yield packed(last=True)

    return docs.select(doc_id, text).mapInArrow(sequences, schema)
