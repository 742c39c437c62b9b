"""Exact arithmetic and text predicates used by planning and keyed counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a counter: optional sign and at least one digit, after trimming blanks.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def bucket_number(cum: str, total: str, n: int) -> Column:
    """Bucket of a unit whose running weight is ``cum`` out of ``total``.

    grp = ((100 * cum - 1) * n) div (100 * total), clamped at 0, and 0 when the
    total is 0. The 0.01 offset keeps a unit that ends exactly on a boundary in
    the lower bucket. Computed in decimal(38,0) so byte weights cannot
    overflow, with integral ``div`` so no rounding creeps in.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    raw = F.expr(
        f"((100 * cast(`{cum}` as decimal(38,0)) - 1) * {int(n)}) "
        f"div (100 * cast(`{total}` as decimal(38,0)))"
    )
    return (
        F.when(F.col(total) == 0, F.lit(0))
        .otherwise(F.greatest(raw, F.lit(0)))
        .cast("int")
    )


def bucket_of(cum: int, total: int, n: int) -> int:
    """The same bucket formula on Python integers, for plan summaries on the driver."""
    if total == 0:
        return 0
    num = (100 * cum - 1) * n
    den = 100 * total
    q = abs(num) // den
    if num < 0:
        q = -q
    return max(q, 0)


def is_integer_text(value: Column) -> Column:
    """True when the trimmed text is an optional sign and digits."""
    return F.trim(value).rlike(INTEGER_PATTERN)


def add_to_integer(value: Column, n: Column) -> Column:
    """The integer that the trimmed text ``value`` shows plus ``n``, a whole number from 0 to below 10**18, as plain text.

    Decimals hold 38 digits. Longer numbers are added to at their last 18 digits, and what
    that carries or borrows goes on through the nines or zeros before them.
    """
    text = F.trim(value)
    digits = F.regexp_replace(text, "^[+-]?0*", "")
    short = (text.try_cast("decimal(38,0)") + n).cast("decimal(38,0)").cast("string")

    def long(d: Column) -> Column:
        head, tail = F.left(d, F.length(d) - 18), F.right(d, F.lit(18)).cast("decimal(20,0)")
        part = lambda pattern, i: F.regexp_extract(head, pattern, i)
        up = F.when(head.rlike("^9+$"), F.concat(F.lit("1"), F.translate(head, "9", "0"))).otherwise(
            F.concat(part("^(.*)([0-8])9*$", 1), (part("^(.*)([0-8])9*$", 2).cast("int") + 1).cast("string"), F.translate(part("(9*)$", 1), "9", "0"))
        )
        down = F.concat(part("^(.*)([1-9])0*$", 1), (part("^(.*)([1-9])0*$", 2).cast("int") - 1).cast("string"), F.translate(part("(0*)$", 1), "0", "9"))
        whole = F.lit(10**18).cast("decimal(20,0)")
        padded = lambda x: F.lpad(x.cast("decimal(18,0)").cast("string"), 18, "0")
        more, less = tail + n, tail - n
        above = F.when(more < whole, F.concat(head, padded(more))).otherwise(F.concat(up, padded(more - whole)))
        below = F.when(less >= 0, F.concat(head, padded(less))).otherwise(F.concat(down, padded(less + whole)))
        return F.when(text.startswith("-"), F.concat(F.lit("-"), F.regexp_replace(below, "^0+", ""))).otherwise(above)

    return F.when(F.length(digits) < 38, short).otherwise(long(digits))


def counter_problem(value: Column) -> Column:
    """Why a counter's text cannot be read: 'null', 'blank', 'not_integer', or NULL if readable."""
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.trim(value) == "", F.lit("blank"))
        .when(~is_integer_text(value), F.lit("not_integer"))
    )


# JSON writes timestamps with three decimals unless told otherwise; they have six.
WHOLE_VALUES = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_digest(columns: list[str]) -> Column:
    """A 64-bit hash of whole rows, nested values and the places of NULLs included; equal rows have equal digests."""
    return F.xxhash64(F.to_json(F.struct(*columns), WHOLE_VALUES))


def utf8_bytes(value: Column) -> Column:
    """Number of UTF-8 bytes of a string; NULL counts as 0."""
    return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
