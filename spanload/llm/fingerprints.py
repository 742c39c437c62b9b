"""Document fingerprints from closed syncmers.

A run of consecutive words is an anchor if, of the hashes of its words, the smallest is
that of its first or last word. Whether it is depends on nothing outside the run, so a
passage has the same anchors wherever it stands and an edit changes only those it
touches. A fingerprint holds all anchors in the order of their places. Two texts are
matched by place: anchors that both have count where they follow each other in both, as
in a shared passage. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanload.plans.assign import range_lookup
from spanload.plans.ranges import KeyProfile

RUN_WORDS = 3
#: The text of about this many bytes is ordered in one task.
RANGE_BYTES = 64 << 20
#: More ranges than this would make the expression that tells them apart too long.
MOST_RANGES = 2000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often lambdas in it refer to it."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column, run: int = RUN_WORDS) -> Column:
    """The anchors of a text as structs of their place (in words, from 0) and hash.

    Words are parted by white space and compared in lower case. A text of fewer words than
    a run, even an empty one, is one anchor; a null counts as empty.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    padded = F.when(F.size(words) >= run, words).otherwise(F.concat(words, F.array_repeat(F.lit(""), F.greatest(F.lit(run) - F.size(words), F.lit(0)))))

    def of(hashes: Column) -> Column:
        at = lambda i, j: F.get(hashes, i + j)
        edge = lambda i: F.least(*[at(i, j) for j in range(run)]) == F.least(at(i, 0), at(i, run - 1))
        places = F.filter(F.sequence(F.lit(0), F.size(hashes) - run), edge)
        return F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(*[at(i, j) for j in range(run)]).alias("hash")))

    return let(F.transform(padded, lambda w: F.xxhash64(w)), of)


def sketch(text: Column, run: int = RUN_WORDS) -> Column:
    """The distinct anchor hashes of a text, by first place."""
    return F.array_distinct(anchors(text, run)["hash"])


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def in_order(a: Column, b: Column) -> Column:
    """How many anchors two texts have in common at matching places: the first, and each
    that comes right after the same common anchor in both."""

    def ranked(x: Column, y: Column) -> Column:
        both = F.transform(F.array_intersect(x, y), lambda h, i: F.struct(h.alias("hash"), i.alias("i")))
        return F.sort_array(both)  # by hash, so that the ranks in both texts stand side by side

    places = F.sort_array(F.zip_with(ranked(a, b), ranked(b, a), lambda x, y: F.struct(x["i"].alias("i"), y["i"].alias("j"))))

    def step(done: Column, p: Column) -> Column:
        follows = (p["j"] == done["last"] + 1) | (done["n"] == 0)
        return F.struct(p["j"].alias("last"), (done["n"] + follows.cast("int")).alias("n"))

    return F.aggregate(places, F.struct(F.lit(0).alias("last"), F.lit(0).alias("n")), step, lambda done: done["n"])


def likeness(a: Column, b: Column) -> Column:
    """The share of all anchors of two texts that match by place, from 0 to 1."""
    return let(in_order(a, b), lambda n: n / F.greatest(F.size(a) + F.size(b) - n, F.lit(1)))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row with the text ``columns`` of the row that follows it in descending order of ``key``, as ``next_<name>``.

    After the last row comes the first. The key space is split into ranges of about equal size, each
    ordered on its own, and the first row of a range is also sent to the range before it.
    Of rows with equal keys any may come first; rows with a null key follow each other,
    and the last of them has no next.
    """
    size = rows.agg(sum((F.sum(F.coalesce(F.octet_length(c), F.lit(0))) for c in columns), F.lit(0))).first()[0] or 0
    n = min(MOST_RANGES, max(2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES))
    plan = KeyProfile(rows.select(key), key, zones=n, rows_per_zone=1).approx_plan(n)
    number, firsts = range_lookup(F.col(key), plan), [r[2] for r in plan.ranges]
    above = F.when(number == len(firsts), 1).otherwise(number + 1)
    place = lambda zone, extra: F.struct(zone.cast("int").alias("zone"), F.lit(extra).alias("extra"))
    both = F.when(F.col(key).isin(firsts), F.array(place(number, 0), place(above, 1))).otherwise(F.array(place(number, 0)))
    order = Window.partitionBy("_place.zone").orderBy("_place.extra", F.desc(key))
    placed = rows.withColumn("_place", F.explode(both))
    following = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("_place.extra = 0").drop("_place")
