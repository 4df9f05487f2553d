"""Benchmark decontamination by a broadcast set of word windows.

Every run of ten consecutive words of a benchmark item is a window; an item
with fewer words is one window of its own length. The hashes of all windows
are broadcast, documents are scanned once without a shuffle, and each hit is
verified against the item's words. Words are lower-cased (A-Z) alphanumeric
runs, so punctuation and spacing do not hide a leak.

A broadcast holds at most ``ITEM_BYTES`` of item text. A larger benchmark is
cut into blocks of that size and the documents pass through one scan per
block, still without a shuffle.

Defined results: a null or empty document has no words and no hits; an item
without words is in no document; an item without an id marks words but is not
listed; repeated items count once; with no items nothing is hit. Extra columns
are ignored by :func:`scan_documents` and kept by :func:`drop_leaked`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.llm.wordscan import NOT_ALPHANUMERIC, Words, blocks, cover, windows

WINDOW = 10
"""Words in a window."""

ITEM_BYTES = 8_000_000
"""Item text behind one broadcast set; its size is checked before collecting."""

_FILTER_BITS = 20


class Leaks:
    """Hashed windows of some items, by window length."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        ids, texts = [], []
        for item, text in items:
            ids.append(item)
            texts.append(text or "")
        words = Words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        found: dict[int, dict[int, tuple[bytes, set[str]]]] = defaultdict(dict)
        for length in sorted(set(np.minimum(words.count, window).tolist()) - {0}):
            at = words.inside(length)
            at = at if length == window else at[words.count[words.row[at]] == length]
            for i, h in zip(at.tolist(), windows(hashes, length)[at].tolist()):
                entry = found[length].setdefault(h, (_joined(words, i, length), set()))
                if ids[words.row[i]] is not None:
                    entry[1].add(ids[words.row[i]])
        self.by_length = dict(found)
        self.maybe = {}
        for length, known in found.items():
            self.maybe[length] = np.zeros(1 << _FILTER_BITS, np.bool_)
            self.maybe[length][np.fromiter(known, np.uint64, len(known)) & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every window found in ``words``."""
        hashes = words.hashes()
        for length, known in self.by_length.items():
            at = words.inside(length)
            if not len(at):
                continue
            seen = windows(hashes, length)[at]
            close = np.flatnonzero(self.maybe[length][seen & np.uint64((1 << _FILTER_BITS) - 1)])
            for i, h in zip(at[close].tolist(), seen[close].tolist()):
                entry = known.get(h)
                if entry and entry[0] == _joined(words, i, length):
                    yield i, length, entry[1]


def _joined(words: Words, first: int, length: int) -> bytes:
    return b" ".join(words.word(i) for i in range(first, first + length))


def _index_blocks(items: DataFrame, limit: int) -> Iterator[Leaks]:
    """The items as one or more sets, none from more than about ``limit`` bytes of text."""
    listed = items.select(items["item_id"].cast("string").alias("item"), items["text"].alias("text"))
    size = listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // limit) or 1
    for k in range(count):
        part = listed if count == 1 else listed.where(F.pmod(F.xxhash64("text"), F.lit(count)) == k)
        yield Leaks((r.item, r.text) for r in part.collect())


def scan_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Per document: its words, those hit, and the items with windows in it.

    Columns: ``key``, ``n_words``, ``hits`` (half-open ranges of word numbers
    that windows cover) and ``items`` (sorted item ids).
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, text string, n_words bigint, hits array<struct<start:bigint,stop:bigint>>, items array<string>"
    empty = F.expr("cast(array() as array<struct<start:bigint,stop:bigint>>)")
    state = docs.select(docs[key].alias("key"), docs["text"].alias("text")).select(
        "key", "text", F.lit(0).cast("bigint").alias("n_words"), empty.alias("hits"), F.expr("cast(array() as array<string>)").alias("items")
    )
    spark = docs.sparkSession
    scans = [_scan(spark.sparkContext.broadcast(leaks)) for leaks in _index_blocks(items, item_bytes)]
    return reduce(lambda frame, scan: frame.mapInArrow(scan, schema), scans, state).drop("text").withColumnRenamed("key", key)


def _scan(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = Words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            starts, stops, found = [], [], defaultdict(set)
            for first, length, items in shared.value.hits(words):
                starts.append(first)
                stops.append(first + length)
                found[words.row[first]] |= items
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for row in {int(words.row[i]) for i in starts}:
                items[row] = sorted(found[row].union(items[row]))
            for row, ranges in _ranges(words, starts, stops).items():
                hits[row] = _merged(hits[row] + ranges)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    batch.column("text"),
                    pa.array(words.count, pa.int64()),
                    pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                names=["key", "text", "n_words", "hits", "items"],
            )

    return run


def _ranges(words: Words, starts: list[int], stops: list[int]) -> dict[int, list[dict[str, int]]]:
    """Covered ranges of word numbers by text."""
    out: dict[int, list[dict[str, int]]] = defaultdict(list)
    if starts:
        for start, stop in zip(starts, stops):
            row = int(words.row[start])
            out[row].append({"start": start - int(words.first[row]), "stop": stop - int(words.first[row])})
    return {row: _merged(ranges) for row, ranges in out.items()}


def _merged(ranges: list[dict[str, int]]) -> list[dict[str, int]]:
    """The same words in ranges that do not touch."""
    out: list[dict[str, int]] = []
    for r in sorted(ranges, key=lambda r: r["start"]):
        if out and r["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], r["stop"])
        else:
            out.append(dict(r))
    return out


def drop_leaked(docs: DataFrame, items: DataFrame, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    spark, column = docs.sparkSession, docs.columns.index("text")

    def clean(shared):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, column):
                words = Words(batch.column(column), NOT_ALPHANUMERIC, lower=True)
                keep = np.ones(batch.num_rows, np.bool_)
                keep[[words.row[first] for first, _, _ in shared.value.hits(words)]] = False
                yield batch.filter(pa.array(keep))

        return run

    scans = [clean(spark.sparkContext.broadcast(leaks)) for leaks in _index_blocks(items, item_bytes)]
    return reduce(lambda frame, scan: frame.mapInArrow(scan, docs.schema), scans, docs)


def remove_leaks(docs: DataFrame, items: DataFrame, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` with the leaked words, and what stands between them, cut out of the texts."""
    spark, column = docs.sparkSession, docs.columns.index("text")

    def cut(shared):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, column):
                words = Words(batch.column(column), NOT_ALPHANUMERIC, lower=True)
                found = [(first, first + length) for first, length, _ in shared.value.hits(words)]
                if found:
                    starts, stops = np.array(found).T
                    gone = cover(words.start[starts], words.end[stops - 1], len(words.raw))
                    texts = batch.column(column).to_pylist()
                    raw = np.frombuffer(words.raw, np.uint8)
                    for row in set(words.row[starts].tolist()):
                        a, b = words.bounds[row], words.bounds[row + 1]
                        texts[row] = raw[a:b][~gone[a:b]].tobytes().decode()
                    batch = batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))
                yield batch

        return run

    scans = [cut(spark.sparkContext.broadcast(leaks)) for leaks in _index_blocks(items, item_bytes)]
    return reduce(lambda frame, scan: frame.mapInArrow(scan, docs.schema), scans, docs)


def leak_report(spark: SparkSession, location: str) -> DataFrame:
    """Every document under ``location`` with its benchmark hits, items as a digest."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    found = scan_documents(docs, spark.read.parquet(f"{location}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, r: n + r["stop"] - r["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
