"""Byte-level BPE encoding and decoding with the tiktoken library.

Texts are encoded by a local rank file, without special tokens. Before a long
text reaches the library it is cut at boundaries that no token can cross, so
neither the splitting pattern's stack nor its time depends on the text's
length: white space is never joined to what stands before it, and of a run of
white space only the last character can join what follows.

Defined results: a null text counts as empty; an empty text has no tokens and
decodes to no bytes. Rows are treated one by one, so repeated rows give
repeated results, and other columns (whatever their names) are not read.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from carveout.llm.wordscan import blocks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Split pattern that belongs to the rank file."""

PIECE_CHARS = 100_000
"""Longest text given to the library whole."""

# White space as the split pattern's \s has it (Unicode White_Space).
_WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_BLANKS = re.compile(f"{_WHITE}+")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> bytes:
    """The rank file's content, to be sent to the executors (under 1 MB)."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The library's encoder for a rank file's content, built once per process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in parts that encode independently.

    A part ends before white space, once it has ``size`` characters. White
    space longer than ``size`` is a part of its own, less its last character,
    which may belong to the word that follows.
    """
    at = 0
    for run in _BLANKS.finditer(text):
        begin, end = run.span()
        if begin - at >= size or end - begin > size:
            if begin > at:
                yield text[at:begin]
            at = begin
        if end - begin > size and end < len(text):
            yield text[begin : end - 1]
            at = end - 1
    if at < len(text):
        yield text[at:]


def encode(text: str, coder: tiktoken.Encoding, size: int = PIECE_CHARS) -> list[int]:
    """Token ids of a whole text, as the library gives them for the text in one piece."""
    if len(text) <= size:
        return coder.encode_ordinary(text)
    ids: list[int] = []
    for part in pieces(text, size):
        blank = len(part) > size and _BLANKS.fullmatch(part)
        ids += coder._encode_single_piece(part) if blank else coder.encode_ordinary(part)
    return ids


def encode_documents(docs: DataFrame, ranks: bytes, column: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``token_ids`` and the decoded bytes' digest for every row of ``docs``.

    ``token_ids`` holds the ids as an array, ``n_tokens`` their number,
    ``ids_sha256`` the digest of the decimal ids joined by commas, and
    ``decoded_sha256`` that of the bytes the ids decode to, which equals the
    text's own UTF-8 digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)
        decimal = [str(i).encode() for i in range(coder.n_vocab)]
        for batch in blocks(batches, "text"):
            counts, ids_digests, decoded_digests, found = [], [], [], []
            for text in batch.column("text").to_pylist():
                ids = encode(text or "", coder)
                found.append(pa.array(ids, pa.int32()))
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(b",".join(map(decimal.__getitem__, ids))).hexdigest())
                decoded_digests.append(hashlib.sha256(coder.decode_bytes(ids)).hexdigest())
            offsets = pa.array([0, *accumulate(counts)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.ListArray.from_arrays(offsets, pa.concat_arrays(found)),
                    pa.array(counts, pa.int64()),
                    pa.array(ids_digests),
                    pa.array(decoded_digests),
                ],
                names=["key", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    taken = docs.select(docs[key].alias("key"), docs[column].alias("text"))
    return taken.mapInArrow(run, schema).withColumnRenamed("key", key)


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and digests of every document under ``location``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    return encode_documents(docs, read_ranks(ranks_path())).drop("token_ids")
