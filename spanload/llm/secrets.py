"""Secrets in all versions of all files, scanned once per distinct content.

Every version is addressed by the digest of its content. A ledger records which rules, in
which version, each content has been scanned with and what they found, so a scan reads
only contents or rules that are new, and findings are joined back to every path that
holds the content. All of it is DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanload.workspace import new_location


class Rule(NamedTuple):
    """A kind of secret: ``part`` is the group that must have ``least`` characters."""

    kind: str
    version: int
    pattern: str
    part: int = 0
    least: int = 0


#: A private key from its BEGIN line through its headers and base64 lines, which may be quoted or have their line breaks
#: escaped, to its END line if it has one. A short line counts only at the end or before another line of the key.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"""(?:(?:\\[rn]|[\s"'>#*|,]|\+(?=\s))++(?:[A-Za-z0-9+/]{20,}+={0,2}|(?:Proc-Type|DEK-Info|Comment):[^\r\n\\]*+)"""
    r"""|(?:\r?\n|\\n)[\x20\t]*+[A-Za-z0-9+/]++={0,2}(?=[\x20\t]*+(?:[\r\n\\"']|\z)))*+"""
    r"""(?:(?:(?:\\[rn]|[\s"'>#*|,]|\+(?=\s))++[A-Za-z0-9+/]{1,19}+={1,2})?+(?:\\[rn]|[\s"'>#*|,]|\+(?=\s))*+-----END [A-Z ]*PRIVATE KEY-----)?+"""
)

#: In the order in which findings at one place are listed.
RULES = [
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 3, PRIVATE_KEY),
]
FOUND = "array<struct<start:int,place:int,kind:string,end:int>>"
MASK = "[secret]"


def spans(text: Column, rule: Rule, place: int) -> Column:
    """Where the rule matches, leftmost first and without overlap, in code points.

    The text between matches and the matches themselves alternate, so their lengths add
    up to the places. Matches whose part is too short are dropped after matching.
    """
    between, hits = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.part))
    pieces = F.arrays_zip(F.slice(between, 1, F.size(hits)).alias("b"), hits.alias("h"), parts.alias("p"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["b"])
        end = start + F.length(x["h"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(x["p"]) >= rule.least, F.array(span)).otherwise(F.array().cast(FOUND))
        return F.struct(end.alias("at"), F.concat(done["out"], kept).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("out"))
    found = F.aggregate(pieces, start, step, lambda done: done["out"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(FOUND))


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Ledger entries (blob, rules, found) for contents, and for rules, not in ``ledger`` yet.

    ``blob`` is the SHA-256 of the text, null counting as empty; ``rules`` lists the kinds
    and versions scanned now, ``found`` their matches, possibly none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.unhex(F.sha2(body, 256)).alias("blob"), body.alias("body"))
    blobs = blobs.groupBy("blob").agg(F.first("body").alias("body"))
    names = {f"{r.kind}@{r.version}": (i, r) for i, r in enumerate(rules)}
    every = F.array(*[F.lit(n) for n in names])
    if ledger is None:
        blobs = blobs.withColumn("rules", every)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("rules", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))))
        blobs = blobs.where(F.size("rules") > 0)
    empty = F.array().cast(FOUND)
    new = lambda name: F.lit(True) if ledger is None else F.array_contains("rules", name)
    found = [F.when(new(n), spans(F.col("body"), r, i)).otherwise(empty) for n, (i, r) in names.items()]
    return blobs.select("blob", "rules", F.concat(*found).alias("found"))


def record(versions: DataFrame, path: str | None = None, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Scans what the ledger at ``path`` lacks, adds it there and returns the whole ledger.

    Without a path a new ledger is begun in the session's shared folder.
    """
    spark = versions.sparkSession
    old = spark.read.parquet(path) if path else None
    at = path or new_location(spark, "secret-ledger")
    scan_new(versions, old, text, rules).write.mode("append").parquet(at)
    return spark.read.parquet(at)


def find_secrets(versions: DataFrame, ledger: DataFrame, text: str = "text", name: str = "found", rules: list[Rule] = RULES) -> DataFrame:
    """Every row of ``versions`` with the findings of its content, by start and then by rule, as column ``name``.

    Rows stay as they are, repeated or not; a null text has no findings. Only contents with
    findings of the given rules are joined, so most of the ledger is not moved; what an
    earlier version of a rule found no longer counts.
    """
    names = [f"{r.kind}@{r.version}" for r in rules]
    current = F.filter("rules", lambda n: n.isin(names))
    hits = ledger.where(F.size("found") > 0).select("blob", F.transform(current, lambda n: F.substring_index(n, "@", 1)).alias("kinds"), F.explode("found").alias("f"))
    hits = hits.where(F.expr("array_contains(kinds, f.kind)"))
    hits = hits.groupBy(F.col("blob").alias("_blob")).agg(F.sort_array(F.collect_set("f")).alias("_found"))
    blob = F.unhex(F.sha2(F.coalesce(versions[text], F.lit("")), 256))
    joined = versions.withColumn("_of", blob).join(hits, F.col("_of") == F.col("_blob"), "left")
    kept = [c for c in versions.columns if c != name]
    return joined.select(*kept, F.coalesce("_found", F.array().cast(FOUND)).alias(name))


def listed(found: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redact(text: Column, found: Column) -> Column:
    """The text with each run of overlapping findings replaced by a mask; a null stays null."""

    def step(done: Column, f: Column) -> Column:
        before = F.substr(text, done["at"] + 1, F.greatest(f["start"] - done["at"], F.lit(0)))
        mask = F.when(f["start"] >= done["at"], F.concat(before, F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(done["at"], f["end"]).alias("at"), F.concat(done["out"], mask).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(found, start, step, lambda d: F.concat(d["out"], F.substr(text, d["at"] + 1)))
    return F.when(F.size(found) > 0, masked).otherwise(text)


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long")
