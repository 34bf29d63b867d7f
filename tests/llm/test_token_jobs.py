import os
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from tillsight.llm.bpe import codec, round_trip
from tillsight.llm.packing import pack_documents, packing_patterns
from tillsight.llm.token_files import pack, read_token_lengths, unpack, write_token_pages
from tillsight.llm.token_ids import TokenIds

WORDS, BYTES = (f"{os.environ['TOKENIZER_DIR']}/{n}" for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))


def ids_of(library, text):
    return np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoders():
    return [TokenIds(open(p, encoding="utf-8").read()) for p in (WORDS, BYTES)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from([*"ab'ſS1 \t\n\x1c\x85\xa0é.,İΣ×漢\u0301\u3000", "<|endoftext|>", "  ", " \n", "Ab, ", "é.\n", "x" * 300]), max_size=12)
       .map("".join))
def test_ids_match_the_library_on_odd_spacing(encoders, text):
    for own in encoders:
        assert own.encode([text, "and " + text]) == [ids_of(own.library, text), ids_of(own.library, "and " + text)]
    own = codec(open(WORDS, encoding="utf-8").read())
    (ids, decoded), = own.encode([text])
    assert ids == ids_of(own.library, text)
    assert decoded == own.library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_round_trip_of_texts(spark, data_root):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    library = Tokenizer.from_file(WORDS)
    got = {r.doc_id: r for r in round_trip(documents(spark, texts), WORDS).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = ids_of(library, text)
        decoded = library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)
        assert got[i].n_tokens == len(ids) // 4 and got[i].ids_sha256 == sha256(ids).hexdigest()
        assert got[i].decoded_sha256 == sha256(decoded.encode()).hexdigest()


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 3000), st.integers(1, 52), st.integers(0, 2**32))
def test_packed_ids_come_back(n, bits, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 2**bits, n, dtype=np.uint64) >> rng.integers(0, bits + 1, n).astype(np.uint64)
    assert (unpack(*pack(ids), n) == ids).all()


def test_token_pages_hold_all_documents_in_order(spark, tmp_path):
    texts = ODD_TEXTS * 8
    path = f"file://{tmp_path}/pages"
    write_token_pages(documents(spark, texts, first_id=-5), path, WORDS, end_id=2)
    got = sorted(read_token_lengths(spark, path).collect())
    library, start = Tokenizer.from_file(WORDS), 0
    assert [r.doc_id for r in got] == [i - 5 for i in range(len(texts))]
    for r, text in zip(got, texts):
        ids = ids_of(library, text) + b"\2\0\0\0"
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens


def test_token_pages_of_an_empty_table(spark, tmp_path):
    path = f"file://{tmp_path}/none"
    write_token_pages(documents(spark, ["a"]).limit(0), path, WORDS, end_id=2)
    assert read_token_lengths(spark, path).count() == 0


def test_patterns_hold_every_length_with_little_padding():
    rng = np.random.default_rng(3)
    lengths = np.concatenate((rng.integers(1, 129, 4000), np.full(500, 128), np.full(3000, 2)))
    histogram = dict(zip(*[x.tolist() for x in np.unique(lengths, return_counts=True)]))
    patterns = packing_patterns(histogram, 128)
    held = defaultdict(int)
    for count, pieces in patterns:
        assert sum(length * n for length, n in pieces) <= 128
        for length, n in pieces:
            held[length] += count * n
    assert held == histogram
    assert sum(n for n, _ in patterns) * 128 < 1.03 * lengths.sum()


def test_pieces_tile_documents_and_sequences(spark):
    texts = ODD_TEXTS * 6
    library = Tokenizer.from_file(BYTES)
    rows = pack_documents(documents(spark, texts), BYTES, end_id=1, capacity=64).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(docs) == list(range(len(texts)))
    for i, own in docs.items():
        ids, at = ids_of(library, texts[i]) + b"\1\0\0\0", 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) // 4
            assert r.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(documents(spark, ["a"]).limit(0), BYTES, end_id=1).count() == 0
