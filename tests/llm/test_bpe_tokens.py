"""Byte-level BPE: equality with the library on whole texts, and exact round trips."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carveout.llm import bpe_tokens as bpe


@pytest.fixture(scope="module")
def coder():
    return bpe.encoding(bpe.read_ranks(bpe.ranks_path()))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["word", "'s", " ", "  ", "\n", "\n\n", " \t", "é", "12", "!?", " ", "　x", "\x1c"]), max_size=60))
def test_parts_encode_like_the_whole(parts):
    coder = bpe.encoding(bpe.read_ranks(bpe.ranks_path()))
    text = "".join(parts)
    for size in (1, 3, 8):
        assert "".join(bpe.pieces(text, size)) == text
        assert bpe.encode(text, coder, size) == coder.encode_ordinary(text)


def test_white_space_beyond_the_patterns_stack(coder):
    text = "a" + "\n" * 1_500_000 + " b"
    ids = bpe.encode(text, coder)
    assert coder.decode_bytes(ids) == text.encode()


def test_rows_of_every_kind(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Grüße, 世界! it's", None), (4, "Grüße, 世界! it's", "x"), (5, "ab " * 60_000, "y"), (6, "\0 <|endoftext|>", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = {r.doc_id: r for r in bpe.encode_documents(docs, bpe.read_ranks(bpe.ranks_path())).collect()}
    coder = bpe.encoding(bpe.read_ranks(bpe.ranks_path()))
    for doc_id, text, _ in rows:
        ids = coder.encode_ordinary(text or "")
        r = got[doc_id]
        assert r.token_ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(docs, bpe.read_ranks(bpe.ranks_path())).count() == 0
