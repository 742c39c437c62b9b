import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanload.llm.packing import deal, pack, sizes_of
from spanload.llm.token_files import pack_chunk, read_token_files, unpack_chunk, write_token_files
from spanload.llm.tokens import encoder, vocabulary
from spanload.workspace import new_location

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", " ", "\n", "a  b", " a", "a ", "foo\nbar baz", "\nfoo", "foo\n", "don't stop, it's", "Été É́ İstanbul ß", "a\x1cb",
       "12,5 a.b", "x<|endoftext|>y", "你好 мир", "a\tb", "...", ". x", "é", "\r\n", "a b"]


@pytest.mark.parametrize("file", FILES)
@pytest.mark.parametrize("text", ODD)
def test_ids_are_those_of_the_library(file, text):
    e = encoder(vocabulary(file))
    assert e(text) == e.whole(text)


@pytest.mark.parametrize("file", FILES)
@given(text=st.text(alphabet=" \n\tabAB.,'1éßΣ́\x1c -", max_size=30))
@settings(max_examples=300, deadline=None)
def test_ids_of_any_text(file, text):
    e = encoder(vocabulary(file))
    assert e(text) == e.whole(text)


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [0, 1, 7, 8, 9, 100])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype="<u4").tobytes()
    assert unpack_chunk(n, 8, *pack_chunk(ids, 8, bits, 3)) == ids


def expected(rows, file, end):
    e, start, out = encoder(vocabulary(file)), 0, {}
    for doc, text in sorted(rows):
        ids = e.whole(text or "") + np.array([end], "<u4").tobytes()
        out[doc] = (start, len(ids) // 4, ids)
        start += len(ids) // 4
    return out


def test_token_files_read_back(spark, texts):
    rows = [(5, "one two"), (3, None), (9, ""), (-4, "long words " * 3000), (7, "one two"), (8, "É ß")]
    path = new_location(spark, "tokens")
    write_token_files(texts(rows, extra=True), path, vocabulary(FILES[0]), bits=True)
    got = {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in read_token_files(spark, path).collect()}
    assert got == expected(rows, FILES[0], 0)


def test_token_files_of_no_documents(spark, texts):
    path = new_location(spark, "tokens")
    write_token_files(texts([]), path, vocabulary(FILES[0]))
    assert read_token_files(spark, path).collect() == []


def test_null_ids_and_repeated_rows_are_kept(spark, texts):
    path = new_location(spark, "tokens")
    write_token_files(texts([(None, "a"), (1, "b"), (1, "b")]), path, vocabulary(FILES[0]))
    assert sorted((r.start, r.doc_id) for r in read_token_files(spark, path).collect()) == [(0, None), (2, 1), (4, 1)]


def test_every_id_is_packed_once(texts):
    rows = [(i, "word and more " * (i * i % 97)) for i in range(120)] + [(500, None), (501, ""), (502, "very long " * 9000)]
    pieces = pack(texts(rows, extra=True).repartition(3), vocabulary(FILES[1]), length=64).collect()
    want = expected(rows, FILES[1], 1)
    docs, sequences = {}, {}
    for p in pieces:
        assert p.length * 4 == len(p.ids) and p.doc_tokens == want[p.doc_id][1]
        docs.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {d: b"".join(x[1] for x in sorted(v)) for d, v in docs.items()} == {d: w[2] for d, w in want.items()}
    short = 0
    for v in sequences.values():
        at = 0
        for offset, n in sorted(v):
            assert offset == at
            at += n
        assert at <= 64 and at & (at - 1) == 0
        short += at < 64
    assert short <= 3 * 6


def test_cheapest_sequence_with_room_takes_the_next_document():
    out = deal([(0, 0, 6), (1, 0, 5), (2, 0, 3), (3, 0, 2)], [8, 8])
    assert {(d, k) for d, _, _, k, _ in out} == {(0, 0), (1, 1), (2, 1), (3, 0)}


@given(total=st.integers(0, 5000))
def test_sizes_hold_all_ids(total):
    assert sum(sizes_of(total, 64)) == total


def test_packing_no_documents(texts):
    assert pack(texts([]), vocabulary(FILES[1])).collect() == []
