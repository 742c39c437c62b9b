"""Near-duplicate documents by ProbMinHash, banding and verification.

The probability Jaccard similarity compares texts by their shingles of five words,
weighted by how often they occur. ProbMinHash estimates it: each shingle is a Poisson
process whose arrivals, faster for larger weights, land in random slots, and the first
arrival in a slot stays there; a shingle is dropped as soon as its next arrival comes
too late for every slot. Texts with four equal slots in a row share a bucket. Each
text is first compared with one or two others of its buckets, which links most of what belongs
together. Only texts of a bucket that are still apart are then compared with each other, in
blocks, and a block passes on no more links than it takes to join the classes that belong together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from spanload.llm.contamination import words_of
from spanload.workspace import new_location, scratch_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 16, 4
#: Shingles that are hashed together; they bound a task's memory.
GROUP_SHINGLES = 400_000
#: Texts of a bucket that are compared at once with as many others.
BLOCK_TEXTS = 2000
#: Their shingles, unless one text has more.
BLOCK_SHINGLES = 400_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``size`` words, ascending, and how often each occurs.
    Fewer words are one run; none have none."""
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = mixed(out + hashes[i : i + len(out)])
    return np.unique(out, return_counts=True)


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """The ProbMinHash signatures of ``n`` weighted sets; ``owner`` says whose each element is."""
    first, kept = np.full(n * slots, np.inf), np.zeros(n * slots, np.uint64)
    time, turn = np.zeros(len(elements)), 0
    while len(elements):
        turn += 1
        with np.errstate(over="ignore"):
            draw = mixed(elements + np.uint64(turn) * np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weights
        slot = owner * slots + (mixed(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        kept[slot[won]] = elements[won]
        alive = time < first.reshape(n, slots).max(axis=1)[owner]
        elements, weights, owner, time = elements[alive], weights[alive], owner[alive], time[alive]
    return kept.reshape(n, slots)


def bands_of(signature: np.ndarray) -> np.ndarray:
    """One hash for each run of slots, different for each place in the signature."""
    parts = signature.reshape(len(signature), BANDS, BAND_SLOTS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_SLOTS):
        with np.errstate(over="ignore"):
            out = mixed(out * np.uint64(31) + parts[:, :, i])
    return out


def similarity(a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray) -> float:
    """The probability Jaccard similarity of two weighted sets, given as ascending hashes and counts."""
    both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    if a_counts.max() == 1 == b_counts.max():
        return len(both) / (len(a) + len(b) - len(both))
    v, w = a_counts / a_counts.sum(), b_counts / b_counts.sum()
    only_a, only_b = v.sum() - v[i].sum(), w.sum() - w[j].sum()
    v, w = v[i], w[j]
    order = np.argsort(v / w, kind="stable")
    v, w = v[order], w[order]
    above = only_a + v[::-1].cumsum()[::-1]
    below = only_b + np.concatenate([[0.0], w.cumsum()[:-1]])
    return float((1 / (above / v + below / w)).sum())


def _schema(*fields: tuple[str, T.DataType]) -> tuple[T.StructType, pa.Schema]:
    schema = T.StructType([T.StructField(*f) for f in fields])
    return schema, to_arrow_schema(schema)


def describe(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, node, bands, slots) of each document: node is a 64-bit hash of its words, equal
    for copies, and slots its signature, 16 bits a slot; a text without words has neither
    node nor bands."""
    long = T.LongType()
    schema, arrow = _schema(("id", docs.schema[doc_id].dataType), ("node", long), ("bands", T.ArrayType(long)), ("slots", T.BinaryType()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, at = batch.column(0), batch.column(1), 0
            while at < batch.num_rows:
                start, nodes, sets, held = at, [], [], 0
                while at < batch.num_rows and held < GROUP_SHINGLES:
                    words = words_of(texts[at].as_py())
                    nodes.append(xxhash.xxh3_64_intdigest(b" ".join(words)) if words else None)
                    sets.append(shingles(words))
                    held += len(words)
                    at += 1
                owner = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
                signature = signatures(np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets]), owner, len(sets))
                bands = bands_of(signature).view(np.int64)
                signed = [None if x is None else x - (1 << 64) * (x >> 63) for x in nodes]
                slots = [row.tobytes() for row in signature.astype(np.uint16)]
                columns = [ids.slice(start, len(sets)), pa.array(signed, pa.int64()), pa.array([b if s is not None else None for b, s in zip(bands, signed)], arrow[2].type), pa.array(slots, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(doc_id, text).mapInArrow(rows, schema)


def _texts(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("node").isNotNull()).dropDuplicates(["node"])


def buckets(nodes: DataFrame) -> DataFrame:
    """(band, low, high, texts) of each bucket with several texts: how many they are, and the
    first and last in an order that differs from band to band."""
    rank = F.col("node").bitwiseXOR(F.xxhash64("band"))
    spread = _texts(nodes).select("node", F.explode("bands").alias("band"))
    return spread.groupBy("band").agg(F.min(rank).alias("low"), F.max(rank).alias("high"), F.count("node").alias("texts")).where("low <> high")


def candidates(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs (node, other, whole) to compare first: in each bucket every text with the first and
    the last. These are all pairs of a bucket with up to three texts, and ``whole`` marks them."""
    spread = _texts(nodes).select("node", F.explode("bands").alias("band"))
    other = F.explode(F.array("low", "high")).alias("rank")
    pairs = spread.join(shared, "band").select("node", "band", "texts", other).select("node", "texts", F.col("rank").bitwiseXOR(F.xxhash64("band")).alias("other"))
    ordered = [F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")]
    return pairs.where("node <> other").groupBy(*ordered).agg((F.min("texts") <= 3).alias("whole"))


def one_for_each(pairs: DataFrame) -> DataFrame:
    """(node, other): of all pairs of larger buckets only enough for each text to be in one."""
    larger = pairs.where("not whole")
    first = larger.groupBy("other").agg(F.min("node").alias("node")).select("node", "other")
    second = larger.groupBy("node").agg(F.min("other").alias("other"))
    return pairs.where("whole").select("node", "other").union(first).union(second).distinct()


def members(nodes: DataFrame, shared: DataFrame, labels: DataFrame) -> DataFrame:
    """(band, node, label, slots, bands) of the texts in buckets where some were not compared yet."""
    texts = _texts(nodes).join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"), "slots", "bands", F.explode("bands").alias("band"))
    return texts.join(shared.where("texts > 3").select("band"), "band")


class Block:
    """Texts of a bucket that are compared with each other, each with its class so far."""

    def __init__(self, rows: pa.Table):
        self.node, self.minor = (rows.column(c).to_numpy() for c in ("node", "minor"))
        self.label = rows.column("label").to_numpy().copy()
        self.slots = np.frombuffer(b"".join(rows.column("slots").to_pylist()), np.uint16).reshape(len(rows), -1)
        self.bands = np.array(rows.column("bands").to_pylist(), np.int64)
        self.band = rows.column("band")[0].as_py()
        hashes, counts = ([np.frombuffer(x.as_buffer(), np.uint32) for x in rows.column(c)] for c in ("hashes", "counts"))
        self.sets = list(zip(hashes, counts))
        self.size = np.array([len(h) for h in hashes], np.int32)
        self.single = np.array([c.max() == 1 for c in counts])
        self.start = np.concatenate([[0], np.cumsum(self.size)]).astype(np.int32)
        self.shingles = np.unique(np.concatenate(hashes), return_inverse=True)[1].astype(np.int32)
        self.marked = np.zeros(len(self.shingles), bool)

    def similar(self, k: int, near: np.ndarray, least: float) -> np.ndarray:
        """Those of ``near`` that are at least that similar to text ``k``."""
        own = self.shingles[self.start[k] : self.start[k + 1]]
        self.marked[own] = True
        ends = np.cumsum(self.size[near], dtype=np.int32)
        places = np.arange(ends[-1], dtype=np.int32) + np.repeat(self.start[near] - ends + self.size[near], self.size[near])
        both = np.add.reduceat(self.marked[self.shingles[places]], ends - self.size[near], dtype=np.int32)
        self.marked[own] = False
        exact = self.single[near] & self.single[k]
        found = exact & (both >= (least - 1e-9) * (self.size[near] + self.size[k] - both))
        for i in np.flatnonzero(~exact & (both > 0)):
            found[i] = similarity(*self.sets[k], *self.sets[near[i]]) >= least - 1e-9
        return near[found]

    def joins(self, least: float, enough: int) -> list[tuple[int, int]]:
        """Links between texts of different classes, one for each two classes that become one."""
        every, out = np.flatnonzero(~self.minor), []
        slots, bands = self.slots[every], self.bands[every]
        for k in np.flatnonzero(self.minor):
            near = (self.label[every] != self.label[k]) & ((slots == self.slots[k]).sum(axis=1) >= enough)
            near = np.flatnonzero(near)
            common = bands[near] == self.bands[k]  # a pair is compared in the first bucket that it shares
            near = every[near[self.bands[k][common.argmax(axis=1)] == self.band]]
            for i in self.similar(k, near, least) if len(near) else ():
                if self.label[i] != self.label[k]:
                    out.append((min(self.node[i], self.node[k]), max(self.node[i], self.node[k])))
                    self.label[self.label == self.label[i]] = self.label[k]
        return out


def joining_links(inside: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links (node, other) between texts of the same bucket with different labels, as many as join their classes.

    Such a pair has a text outside the largest class of its bucket. Those texts, in blocks,
    meet all texts, in blocks, so neither a task nor a group grows with the bucket. Texts with
    fewer equal slots than those of similarity ``least`` have in all but one case in ten
    thousand are passed over, all others compared by their shingles, which come with the text.
    """
    schema, arrow = _schema(("node", T.LongType()), ("other", T.LongType()))
    n = BANDS * BAND_SLOTS
    enough = int(n * least - 4 * (n * least * (1 - least)) ** 0.5)

    def compare(group: pa.Table) -> pa.Table:
        found = Block(group).joins(least, enough)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))], schema=arrow)

    weighed = inside.join(sets.select("node", (F.length("hashes") / 4).alias("size")), "node")
    weight = F.sum(F.greatest(F.lit(1 / BLOCK_TEXTS), F.col("size") / BLOCK_SHINGLES))
    sizes = weighed.groupBy("band", "label").agg(F.count("node").alias("count"), weight.alias("weight")).groupBy("band")
    sizes = sizes.agg(F.max_by("label", "count").alias("main"), F.sum("weight").alias("texts"), (F.sum("weight") - F.max_by("weight", "count")).alias("others"), F.count("label").alias("classes"))
    placed = inside.join(sizes.where("classes > 1"), "band").join(sets, "node")
    blocks = lambda weight: F.greatest(F.ceil(weight), F.lit(1))
    own = lambda weight: F.pmod(F.xxhash64("node"), blocks(weight))
    each = lambda weight: F.explode(F.sequence(F.lit(0).cast("long"), blocks(weight) - 1))
    text = ["node", "label", "slots", "bands", "hashes", "counts"]
    every = placed.select("band", own("texts").alias("i"), each("others").alias("j"), F.lit(False).alias("minor"), *text)
    minor = placed.where("label <> main").select("band", each("texts").alias("i"), own("others").alias("j"), F.lit(True).alias("minor"), *text)
    return every.union(minor).groupBy("band", "i", "j").applyInArrow(compare, schema).distinct()


def profiles(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(node, hashes, counts): the shingles of one document for each wanted node, as 32-bit integers."""
    schema, arrow = _schema(("node", T.LongType()), ("hashes", T.BinaryType()), ("counts", T.BinaryType()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for body in batch.column(1):
                hashes, counts = shingles(words_of(body.as_py()))
                short, first = np.unique(hashes.astype(np.uint32), return_index=True)
                sets.append((short.tobytes(), counts[first].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.binary()) for c in zip(*sets)]], schema=arrow) if sets else pa.RecordBatch.from_pylist([], arrow)

    chosen = nodes.where(F.col("node").isNotNull() & F.col("id").isNotNull()).groupBy("node").agg(F.min("id").alias("_chosen")).join(wanted, "node", "left_semi")
    texts = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).join(chosen, F.col("_doc") == F.col("_chosen"))
    return texts.select("node", "_text").mapInArrow(rows, schema)


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts are at least that similar."""
    schema, arrow = _schema(("node", T.LongType()), ("other", T.LongType()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.frombuffer(x.as_buffer(), np.uint32) for c in range(2, 6) for x in batch.column(c)]
            n = batch.num_rows
            keep = [similarity(*data[i::n]) >= least - 1e-9 for i in range(n)]
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep, pa.bool_())) for c in (0, 1)], schema=arrow)

    one = sets.select("node", F.col("hashes").alias("a"), F.col("counts").alias("a_counts"))
    two = sets.select(F.col("node").alias("other"), F.col("hashes").alias("b"), F.col("counts").alias("b_counts"))
    return pairs.join(one, "node").join(two, "other").select("node", "other", "a", "a_counts", "b", "b_counts").mapInArrow(rows, schema)


def components(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each linked node is connected with.

    Each round a node takes the smallest label around it, and then the label of that
    label, so distances halve; every round is checkpointed.
    """
    scratch_root(links.sparkSession)
    both = links.select("node", "other").union(links.select("other", "node")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("near")).select("node", F.least("node", "near").alias("label")).checkpoint()
    while True:
        around = both.join(labels.select(F.col("node").alias("other"), F.col("label").alias("near")), "other").groupBy("node").agg(F.min("near").alias("near"))
        closer = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("new"))
        further = closer.select(F.col("node").alias("new"), F.col("new").alias("next"))
        moved = closer.join(further, "new", "left").select("node", "label", F.least("new", F.coalesce("next", "new")).alias("new")).checkpoint()
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where("new <> label").isEmpty():
            return labels


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``doc_id`` with class_id, the smallest id among the documents that it
    is connected with by links of similarity ``least`` or more.

    Copies, which have the same words, count as one text from the start, however many
    there are. Each text is first compared with one other of its buckets, and with a second
    one if that leaves them apart; of all other pairs that share a bucket only those are
    compared that do not yet belong together. Documents without
    words (nulls, empty texts) and those without a partner are classes of their own.
    Repeated rows give repeated results. Ids may be of any type that has an order.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, label: str) -> DataFrame:
        path = new_location(spark, label)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    nodes = written(describe(docs, doc_id, text), "near-duplicate-nodes")
    shared = written(buckets(nodes), "near-duplicate-buckets")
    pairs = written(candidates(nodes, shared), "near-duplicate-pairs")
    wanted = pairs.select("node").union(pairs.select("other")).distinct()
    sets = written(profiles(docs, nodes, wanted, doc_id, text), "near-duplicate-shingles")
    one_each = pairs.groupBy("other").agg(F.min("node").alias("node")).select("node", "other")
    links = written(similar(one_each, sets, least), "near-duplicate-links")
    labels = components(links)
    of = lambda side, name: labels.select(F.col("node").alias(side), F.col("label").alias(name))
    apart = pairs.join(one_each, ["node", "other"], "left_anti").join(of("node", "_a"), "node", "left").join(of("other", "_b"), "other", "left")
    apart = one_for_each(apart.where("_a is null or _b is null or _a <> _b").select("node", "other", "whole"))
    links = links.union(written(similar(apart, sets, least), "near-duplicate-links"))
    inside = written(members(nodes, shared, components(links)), "near-duplicate-members")
    labels = components(links.union(written(joining_links(inside, sets, least), "near-duplicate-links")))

    smallest = nodes.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("id").alias("least_id")).join(labels, "node", "left")
    smallest = smallest.select("node", F.coalesce("label", "node").alias("label"), "least_id")
    classes = smallest.groupBy("label").agg(F.min("least_id").alias("class_id"))
    by_node = smallest.join(classes, "label").select("node", "class_id")
    return nodes.join(by_node, "node", "left").select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"))
