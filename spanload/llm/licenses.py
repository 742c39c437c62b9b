"""Known licence texts by the digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, spelling and the copyright
line. With these evened out the copies are equal, so looking up a digest finds them.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The full text of each licence, in a file named by its SPDX identifier.
TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("spanload.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
MIT, ISC = TEXTS["MIT"], TEXTS["ISC"]

#: Headings that copies of texts without one of their own are given.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
}

#: Notices that stand for a licence.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]


def forms(license: str, text: str) -> list[str]:
    """The forms in which a licence's text is handed on: with and without a heading, the
    numbers of a short list, and the advice that follows the end of the terms."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    bodies = [text, terms, terms + end]
    if license in TITLES:
        bodies.append(re.sub(r"(?m)^\s*\d\. ", "", text))
    return list(dict.fromkeys(t + b for b in bodies for t in ("", *(f"{t}\n" for t in TITLES.get(license, [])))))


#: Licence texts and notices with their SPDX identifiers.
KNOWN = [(name, form) for name, text in sorted(TEXTS.items()) for form in forms(name, text)] + NOTICES

#: Spellings and phrases that count as equal.
SPELLINGS = {
    "licence": "license", "sublicence": "sublicense", "licenced": "licensed", "noncommercial": "non commercial",
    "merchantibility": "merchantability", "https": "http", "copyright owner": "copyright holder",
}

#: What begins a copyright statement: the word or sign with a year, (c), © or a place to fill in. The word alone also stands in licence texts.
COPYRIGHT = r"(?:copyright[\s:,]*+(?:\(c\)|©|[<\[{]?(?:\d{4}|yyyy|year)\b)|(?:©|\(c\))\s*+(?:copyright\b|\d{4}\b))"
#: What follows the copyright statement in licence texts.
OPENINGS = r"(?:permission\s+is\s+hereby|permission\s+to\s+use|redistribution\s+and\s+use|everyone\s+is\s+permitted|licensed\s+under\s+the\s+apache|this\s+(?:program|library)\b|gnomovision\s+comes)"


#: Words that licences use and names of copyright holders don't.
TERMS = r"\b(?:licen[cs]es?|licensed|terms|conditions|warranty|distribute)\b"


def without_statement(part: Column) -> Column:
    """The text before a licence's opening, less the copyright statements right before it, however many holders they name."""
    terms = F.regexp_extract(part, rf"^[\s\S]*{TERMS}", 0)
    statement = F.substr(part, F.length(terms) + 1)
    return F.concat(terms, F.split(statement, COPYRIGHT, 2)[0], F.lit(" "))


def canonical(text: Column) -> Column:
    """Lower case words with single blanks between them, without copyright statements, in one spelling.

    A statement ends where a licence begins, wherever lines break, or else with its line.
    """
    parts = F.split(F.lower(text), rf"(?={OPENINGS})")
    before = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), without_statement)
    body = F.concat(F.array_join(before, ""), F.element_at(parts, -1))
    body = F.regexp_replace(body, rf"(?m)^[^\p{{L}}\n]*{COPYRIGHT}.*$", " ")
    body = F.regexp_replace(body, r"[^\p{L}\p{N}]+", " ")
    for old, new in SPELLINGS.items():
        body = F.regexp_replace(body, rf"\b{old}\b", new)
    body = F.regexp_replace(body, r"\bneither the names? of (?:(?!neither the name).)+? nor the names? of", "neither the name of the copyright holder nor the names of")
    return F.trim(body)


def telling_words(forms: list[str]) -> list[str]:
    """Words of which every canonical form has at least one, in all spellings: texts without any need no digest."""
    chosen: list[str] = []
    for form in sorted(forms, key=len):
        words = form.split()
        if words and not set(chosen) & set(words):
            chosen.append(max(words, key=len))
    return chosen + [old for old, new in SPELLINGS.items() if set(new.split()) & set(chosen)]


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] = KNOWN, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences of each document: one row per known text that the document, or a whole line of it, equals.

    Columns: the document's id, line (from 1; 0 for the document as a whole), license and
    digest. A text of a single line counts once, as a whole. Nulls, empty texts and texts
    without letters have none; repeated rows give repeated results. The known digests are a
    few rows sent to every executor, so documents are not moved.
    """
    spark = docs.sparkSession
    digest = lambda c: F.sha2(canonical(c), 256)
    forms = spark.createDataFrame(known, "license string, body string").select("license", digest(F.col("body")), canonical(F.col("body"))).collect()
    table = spark.createDataFrame(sorted({(r[0], r[1]) for r in forms}), "license string, digest string")
    lines = F.split(F.col(text), "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array(text), lines)).otherwise(F.array(text))
    parts = docs.select(F.col(doc_id), F.posexplode(units).alias("line", "body"))
    telling = F.lower("body").rlike("|".join(telling_words([r[2] for r in forms])))
    digests = parts.withColumn("digest", F.when(telling, digest(F.col("body"))))
    return digests.join(F.broadcast(table), "digest").select(doc_id, "line", "license", "digest")
