"""Removal of passages that occur earlier in the corpus, by relative parsing.

Every text is parsed into factors relative to an index of all texts. A factor
is a stretch of neighbouring 20-word windows that share one anchor, the
eight-word run with the smallest hash inside each window. Anchors depend only
on the words around them, so a copied passage is cut into the same factors
wherever it stands, and the index needs one entry per factor (about one for
six words) instead of one per window.

* A factor whose anchor occurs once is new text.
* A factor that occurs earlier as a whole is a copy; all its windows go.
* At the boundaries of copied passages an anchor stands in different
  surroundings. There the first factor of each kind is checked window by
  window.

Grouped minima find the earliest place, so a passage that stands in a third of
all documents is combined before it is shuffled; joins on anchors are left to
adaptive execution, which splits hot keys. The documents are shuffled once, by
id; both steps that need texts read that one exchange.

A window is removed if the same words start earlier (in a smaller id, or
earlier in the same text), judged on the input.

Defined results: null and empty texts have no words and lose none; texts
shorter than a window are kept whole; rows that repeat an id count as one
document; a row without an id is kept whole and is no source for others. Extra
columns are ignored by :func:`removed_passages` and kept by :func:`drop_repeats`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.llm.wordscan import Words, blocks, combine, cover, windows
from carveout.sources.scratch import Scratch

WINDOW = 20
"""Words of the shortest passage that counts as repeated."""

ANCHOR = 8
"""Words of an anchor; a window holds ``WINDOW - ANCHOR + 1`` of them."""

_CHUNK = 100_000


def _anchors(runs: np.ndarray) -> np.ndarray:
    """For each window, the position of the leftmost smallest run inside it."""
    span = WINDOW - ANCHOR + 1
    views = np.lib.stride_tricks.sliding_window_view(runs, span)
    found = np.empty(len(views), np.int64)
    for at in range(0, len(views), _CHUNK):
        found[at : at + _CHUNK] = views[at : at + _CHUNK].argmin(axis=1)
    return found + np.arange(len(views))


def _factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor, content hash and place of every factor of every text."""
    for batch in blocks(batches):
        words = Words(batch.column("text"))
        at = words.inside(WINDOW)
        if not len(at):
            continue
        hashes = words.hashes()
        runs = windows(hashes, ANCHOR)
        anchor, row = _anchors(runs)[at], words.row[at]
        first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
        size = np.diff(np.append(first, len(at)))
        whole = windows(hashes, WINDOW)[at]
        content = combine(np.add.reduceat(combine(whole, whole), first), size.astype(np.uint64))
        start = at[first] - words.first[row[first]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(runs[anchor[first]].view(np.int64)),
                pa.array(content.view(np.int64)),
                batch.column("id").take(pa.array(row[first])),
                pa.array(start.astype(np.int32)),
                pa.array(size.astype(np.int32)),
            ],
            names=["anchor", "content", "id", "start", "size"],
        )


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window in the listed factors of each text."""
    for batch in blocks(batches):
        words = Words(batch.column("text"))
        whole = windows(words.hashes(), WINDOW)
        factors = batch.column("factors")
        parts = factors.flatten()
        row = np.repeat(np.arange(batch.num_rows), factors.value_lengths().to_numpy(zero_copy_only=False))
        start, size = (parts.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        place, row = np.repeat(start, size) + step, np.repeat(row, size)
        fits = place + WINDOW <= words.count[row]
        place, row = place[fits], row[fits]
        found = whole[words.first[row] + place].view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("id").take(pa.array(row)), pa.array(place.astype(np.int32))], names=["hash", "id", "start"])


def repeated_ranges(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``ranges`` of word numbers that earlier text covers, for documents with any.

    ``texts`` has the columns ``id`` and ``text``.
    """
    kind = texts.schema["id"].dataType.simpleString()
    texts = texts.where("id is not null")
    factors = texts.mapInArrow(_factors, f"anchor bigint, content bigint, id {kind}, start int, size int")
    known = factors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = scratch.materialize(factors.join(known, "anchor"), "factors")

    place = F.struct("id", "start")
    kinds = repeated.groupBy("anchor", "content").agg(F.min(F.struct("id", "start", "size")).alias("first"), F.count("*").alias("n"))
    kinds = scratch.materialize(kinds.select("anchor", "content", "first", "n"), "kinds")
    several = kinds.where("n > 1").select("content", F.col("anchor"), F.struct("first.id", "first.start").alias("first"))
    copies = repeated.join(several, ["anchor", "content"]).where(place != F.col("first")).select("id", "start", (F.col("start") + F.col("size") + (WINDOW - 1)).alias("stop"))

    bounds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    listed = kinds.join(bounds, "anchor").groupBy("first.id").agg(F.collect_list(F.struct("first.start", "first.size")).alias("factors"))
    checked = texts.join(listed, "id").mapInArrow(_windows, f"hash bigint, id {kind}, start int")
    earliest = checked.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    edges = checked.join(earliest, "hash").where(place != F.col("first")).select("id", "start", (F.col("start") + WINDOW).alias("stop"))
    return copies.unionByName(edges).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def _kept_words(text: str | None, ranges: list[dict[str, int]] | None) -> tuple[list[bytes], int]:
    """The words that no range covers, and the number of all."""
    words = (text or "").encode().split()
    if not ranges:
        return words, len(words)
    starts, stops = (np.minimum([r[k] for r in ranges], len(words)) for k in ("start", "stop"))
    return list(compress(words, ~cover(starts, stops, len(words)))), len(words)


def removed_passages(docs: DataFrame, scratch: Scratch, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and the digest of the kept words for every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            totals, removed, digests = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                kept, total = _kept_words(text, ranges)
                totals.append(total)
                removed.append(total - len(kept))
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            columns = [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_removed", "kept_sha256"])

    texts = docs.select(docs[key].alias("id"), docs["text"])
    kind = docs.schema[key].dataType.simpleString()
    # The same filter as in repeated_ranges, so that both joins read one exchange of the texts.
    found = texts.where("id is not null").join(repeated_ranges(texts, scratch), "id", "left")
    found = found.unionByName(texts.where("id is null"), allowMissingColumns=True)
    return found.mapInArrow(run, f"id {kind}, n_words bigint, n_removed bigint, kept_sha256 string").withColumnRenamed("id", key)


def drop_repeats(docs: DataFrame, scratch: Scratch, key: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages taken out; texts that lose words keep single spaces between the rest."""
    ranges = repeated_ranges(docs.select(docs[key].alias("id"), docs["text"].alias("text")), scratch)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    found = docs.select(row, docs[key].alias("id")).join(ranges, "id", "left")
    words = F.array_remove(F.split("row.text", r"[\x20\x09-\x0D]+"), "")
    outside = lambda word, i: ~F.exists("ranges", lambda r: (r["start"] <= i) & (i < r["stop"]))
    text = F.when(F.col("ranges").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(words, outside), " "))
    return found.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def passage_report(spark: SparkSession, location: str) -> DataFrame:
    """What repeats in every document under ``location``, and a digest of the rest."""
    return removed_passages(spark.read.parquet(f"{location}/documents.parquet"), Scratch(spark))
