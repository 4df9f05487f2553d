"""Licence notices in documents, by MinHash over overlapping text windows.

A template is cut into windows of at most 16 shingles of five words. For every
position of a document the minima of eight hash functions over as many shingles
are one-row bands that retrieve template windows: a window that shares two
thirds of its joint shingles with a template's (four fifths of each side) meets
it with a probability above 0.999. A retrieved template counts only if the text
around the place holds at least four fifths of its shingles. Where several match
one place, the one with the largest share counts, and of equal ones the longest.

Templates are few and short, so they travel with the task; documents are
scanned once, without a shuffle. Words are lower-cased alphanumeric runs.

Defined results: null and empty texts hold no notice; a template of fewer than
five words is one shingle; a template without words is ignored; repeated
notices are listed each. Extra columns are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.llm.license_texts import TEMPLATES
from carveout.llm.wordscan import NOT_ALPHANUMERIC, Words, blocks, windows

SHINGLE = 5
"""Words in a shingle."""

WINDOW = 16
"""Shingles in a text window."""

BANDS = 8
"""One-row bands, each the minimum of its own hash function."""

CONTAINED = 0.8
"""Share of a template's shingles that a match holds."""

_RANDOM = np.random.default_rng(9)
_SCALE = _RANDOM.integers(0, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Minimum of every run of ``length`` neighbours, by doubling."""
    out, span = values, 1
    while 2 * span <= length:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    return np.minimum(out[: len(values) - length + 1], out[length - span :])


def _best(found: list[tuple[int, int, int, str, float]]) -> list[tuple[int, int, int, str, float]]:
    """The notices without those that overlap one with a larger share of its template."""
    kept: dict[int, list[tuple[int, int, int, str, float]]] = defaultdict(list)
    for notice in sorted(found, key=lambda n: (-n[4], n[1] - n[2], n)):
        row, start, stop = notice[:3]
        if all(stop <= other[1] or other[2] <= start for other in kept[row]):
            kept[row].append(notice)
    return sorted(notice for notices in kept.values() for notice in notices)


class Templates:
    """Template shingles, and their window minima by shingle and window length."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.names, self.shingles, self.words = [], [], []
        self.groups: dict[tuple[int, int], list[dict[int, set[tuple[int, int]]]]] = defaultdict(lambda: [defaultdict(set) for _ in range(BANDS)])
        for name, text in templates:
            words = Words(pa.array([text]), NOT_ALPHANUMERIC, lower=True)
            if not len(words.start):
                continue
            size = min(SHINGLE, len(words.start))
            shingles = windows(words.hashes(), size)
            length = min(WINDOW, len(shingles))
            for band, scale in enumerate(_SCALE):
                for at, low in enumerate(_sliding_minima(shingles * scale, length).tolist()):
                    self.groups[size, length][band][low].add((len(self.names), at))
            self.names.append(name)
            self.shingles.append(np.unique(shingles))
            self.words.append(len(words.start))
        self.groups = {k: [dict(b) for b in v] for k, v in self.groups.items()}
        self.maybe = {k: [self._filter(b) for b in v] for k, v in self.groups.items()}

    @staticmethod
    def _filter(band: dict[int, set]) -> np.ndarray:
        out = np.zeros(1 << 16, np.bool_)
        out[np.fromiter(band, np.uint64, len(band)) >> np.uint64(48)] = True
        return out

    def find(self, words: Words) -> list[tuple[int, int, int, str, float]]:
        """Text, first word, word after the last, licence and share of the template, for every notice."""
        hashes, found = words.hashes(), []
        for (size, length), bands in self.groups.items():
            if len(hashes) < size + length - 1:
                continue
            shingles = windows(hashes, size)
            inside = np.zeros(len(shingles), np.bool_)
            inside[words.inside(size)] = True
            places: dict[int, set[int]] = defaultdict(set)
            used = BANDS if length > 1 else 1  # a single shingle has the same minimum in every band
            for scale, band, maybe in zip(_SCALE[:used], bands, self.maybe[size, length]):
                minima = _sliding_minima(shingles * scale, length)
                close = np.flatnonzero(maybe[minima >> np.uint64(48)])
                for at, low in zip(close.tolist(), minima[close].tolist()):
                    for template, offset in band.get(low, ()):
                        places[template].add(at - offset)
            for template, starts in places.items():
                found += self._verified(words, shingles, inside, template, sorted(starts))
        return _best(found)

    def _verified(self, words, shingles, inside, template: int, starts: list[int]) -> Iterator[tuple[int, int, int, str, float]]:
        """Each stretch near the retrieved places that holds enough of the template."""
        known, size = self.shingles[template], min(SHINGLE, self.words[template])
        slack = len(known) // 4
        done = -1
        for start in starts:
            a, b = max(0, start - slack, done), min(len(shingles), start + self.words[template] - size + 1 + slack)
            if a >= b:
                continue
            hits = a + np.flatnonzero(np.isin(shingles[a:b], known) & inside[a:b])
            if not len(hits):
                continue
            hits = hits[words.row[hits] == words.row[hits[len(hits) // 2]]]
            share = len(np.unique(shingles[hits])) / len(known)
            if share >= CONTAINED:
                row, done = int(words.row[hits[0]]), int(hits[-1]) + 1
                yield row, int(hits[0] - words.first[row]), int(hits[-1] + size - words.first[row]), self.names[template], share


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, key: str = "doc_id") -> DataFrame:
    """``key`` and ``notices`` (licence, word range, share of the template found) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(Templates(templates))
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("share", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            notices: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, start, stop, name, share in shared.value.find(Words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)):
                notices[row].append({"license": name, "start": start, "stop": stop, "share": share})
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(notices, kind)], names=["id", "notices"])

    texts = docs.select(docs[key].alias("id"), docs["text"].alias("text"))
    schema = f"id {docs.schema[key].dataType.simpleString()}, notices array<struct<license:string,start:bigint,stop:bigint,share:double>>"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", key)


def license_report(spark: SparkSession, location: str) -> DataFrame:
    """The licences named in every document under ``location``."""
    found = scan_licenses(spark.read.parquet(f"{location}/documents.parquet"))
    names = F.array_join(F.array_sort(F.array_distinct("notices.license")), ",")
    return found.select("doc_id", F.size("notices").cast("bigint").alias("n_notices"), names.alias("licenses"), "notices")
