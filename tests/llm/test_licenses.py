import textwrap
import time

import pytest

from spanload.llm import licenses


def test_copies_of_a_licence_are_found(texts):
    docs = texts([
        (1, "Copyright (c) 2020 Someone\n\n" + licenses.MIT.upper().replace(",", "").replace("SUBLICENSE", "sublicence")),
        (2, "Some text.\nlicensed under the Apache Licence version 2.0\nMore."),
        (3, "Released under the MIT License."), (4, None), (5, ""), (6, "No license here at all"),
        (7, licenses.MIT[:-30]), (8, "x " * 30000), (3, "Released under the MIT License."),
    ], extra=True)
    got = sorted((r.doc_id, r.line, r.license) for r in licenses.find_licenses(docs).collect())
    assert got == [(1, 0, "MIT"), (2, 2, "Apache-2.0"), (3, 0, "MIT"), (3, 0, "MIT")]
    assert licenses.find_licenses(texts([])).collect() == []


@pytest.mark.parametrize("name", sorted(licenses.TEXTS))
def test_line_breaks_do_not_matter(texts, name):
    text = " ".join(licenses.TEXTS[name].split())
    docs = [text, *(textwrap.fill(text, width, break_long_words=False) for width in (30, 47, 60, 72, 79, 80, 100, 120))]
    docs += [f"Copyright (c) 2020 Someone Else and others\n{d}" for d in docs] if name in licenses.TITLES else []
    found = licenses.find_licenses(texts(list(enumerate(docs)))).where("line = 0").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i in range(len(docs))]


def test_usual_forms_of_full_texts(texts):
    bsd, apache = licenses.TEXTS["BSD-3-Clause"], licenses.TEXTS["Apache-2.0"]
    docs = texts([
        (1, "BSD 3-Clause License\n\nCopyright (c) 2019, Someone\nAll rights reserved.\n\n" + bsd.replace("the copyright holder nor", "Someone Inc. nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
        (2, apache.replace("[yyyy] [name of copyright owner]", "2020 Someone")), (3, apache[: apache.index("END OF TERMS")]),
        (4, "The MIT License (MIT) Copyright © 2020 Someone " + " ".join(licenses.MIT.split())), (5, licenses.TEXTS["BSD-2-Clause"]),
    ])
    found = licenses.find_licenses(docs).where("line = 0").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "BSD-3-Clause"), (2, "Apache-2.0"), (3, "Apache-2.0"), (4, "MIT"), (5, "BSD-2-Clause")]


def test_any_number_of_copyright_holders(texts):
    """Also on lines of their own, in one line with the text, and where a licence is only mentioned after them."""
    holders = ",\n  ".join(f"Person Number{i} of Company {i}" for i in range(60))
    bsd = licenses.TEXTS["BSD-3-Clause"].replace("the copyright holder nor", f"{holders} nor")
    docs = [
        f"MIT License\n\nCopyright (c) 2020 {holders}\n\n{licenses.MIT}", " ".join(f"Copyright (c) 2020 {holders} {licenses.MIT}".split()),
        "".join(f"Copyright (c) 20{i} Person {i}\n" for i in range(10, 60)) + licenses.MIT, f"Copyright 2020 {holders}\n{bsd}",
    ]
    found = licenses.find_licenses(texts([*enumerate(docs), (9, f"Copyright 2020 {holders}")])).where("line = 0").collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "BSD-3-Clause")]


def test_many_statements_without_a_licence_take_little_time(texts):
    start = time.monotonic()
    docs = texts([(1, "Copyright 2020 Person, see the license. Neither the name of anyone.\n" * 20_000)])
    assert licenses.find_licenses(docs).collect() == [] and time.monotonic() - start < 60


def test_every_line_against_a_plain_comparison(texts):
    """Canonical forms written out by hand, for texts of one line."""
    known = [("A", "Licensed under A."), ("B", "You may use, copy and sublicense it")]
    lines = ["licensed UNDER a", "Licensed under A!", "licensed under ab", "you may use copy, and sublicence it;", "", "You may use copy"]
    plain = {"licensed under a": "A", "you may use copy and sublicense it": "B"}
    words = lambda line: " ".join("".join(c if c.isalnum() else " " for c in line.lower()).split()).replace("sublicence", "sublicense")
    got = licenses.find_licenses(texts([(1, "\n".join(lines)), *((10 + i, x) for i, x in enumerate(lines))]), known).collect()
    want = [(1, i, plain[words(x)]) for i, x in enumerate(lines, 1) if words(x) in plain] + [(10 + i, 0, plain[words(x)]) for i, x in enumerate(lines) if words(x) in plain]
    assert sorted((r.doc_id, r.line, r.license) for r in got) == sorted(want)
