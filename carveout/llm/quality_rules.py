"""Line-first quality rules.

Each line of a text is judged on its own: navigation bars, symbol noise,
shouting, missing end punctuation, boilerplate phrases, one word over and over,
and lines that repeat an earlier one. Failing lines are removed, and a document
that loses too large a share of its words is rejected, as is one that fails the
whole-text rules (too few words, or too many words inside repeated phrases).

Words are runs of characters other than the space and tab to carriage return;
lines are split at line feeds. All of it is counted on whole blocks of texts,
without a shuffle.

Defined results: a null or empty text has no words and is rejected for it; a
text without a single letter or line break is judged like any other; repeated
rows get the same verdict each. Extra columns are ignored by
:func:`judge_documents` and kept by :func:`clean_documents`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carveout.llm.wordscan import Words, blocks, combine, cover, windows

SYMBOLS = b"#*$%&|<>"

BOILERPLATE = re.compile(
    rb"all rights reserved|accept (?:all )?cookies|uses cookies|privacy policy|terms of (?:use|service)"
    rb"|sign up for|subscribe to our|click here|skip to content|enable javascript|lorem ipsum"
)
"""Phrases of page furniture, looked for in lower-cased lines of at most :data:`BOILERPLATE_WORDS` words."""

BOILERPLATE_WORDS = 30


@dataclass(frozen=True)
class Limits:
    """Where a line or a document fails."""

    min_words: int = 10
    """Fewest words of a document."""
    repeat_percent: int = 20
    """Most words of a document inside five-word phrases that occur twice."""
    phrase: int = 5
    """Words in such a phrase."""
    lost_share: float = 0.5
    """Largest share of a document's words that failing lines may hold."""
    symbol_share: float = 0.1
    """Most symbols per byte of a line's words."""
    bar_share: float = 0.2
    """Most vertical bars per word of a line."""
    upper_share: float = 0.6
    """Most capitals among the ASCII letters of a line with at least ``judged_words`` words."""
    mark_share: float = 0.3
    """Most exclamation marks per word of a line, beyond the first."""
    judged_words: int = 4
    """Shorter lines may end without punctuation and be in capitals, as headings are."""


class Verdicts:
    """Counts and verdicts for a block of texts; one array element per text or line."""

    def __init__(self, texts: pa.Array, limits: Limits):
        words = Words(texts)
        self.raw = words.raw
        self.n_words = words.count
        raw = np.frombuffer(words.raw, np.uint8)
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        self.word_chars = np.bincount(words.row, chars[words.end] - chars[words.start], words.rows).astype(np.int64)
        self.n_symbols = _per_text(_flags(words.raw, SYMBOLS), words.bounds)
        self.n_repeat_words = _repeated(words, limits.phrase)
        self.base_failed = (self.n_words < limits.min_words) | (100 * self.n_repeat_words > limits.repeat_percent * self.n_words)
        self._judge_lines(words, raw, limits)
        lost = np.bincount(self.line_row, self.line_words * self.line_failed, words.rows)
        self.kept = ~self.base_failed & (lost <= limits.lost_share * self.n_words)

    def _judge_lines(self, words: Words, raw: np.ndarray, limits: Limits) -> None:
        breaks = raw == 10
        cuts = np.flatnonzero(breaks)
        begin = np.sort(np.concatenate([words.bounds[:-1], cuts + 1]))
        end = np.sort(np.concatenate([words.bounds[1:], cuts]))
        row = np.repeat(np.arange(words.rows), _per_text(breaks, words.bounds) + 1)
        first_word, last_word = np.searchsorted(words.start, begin), np.searchsorted(words.start, end)
        count = last_word - first_word
        full = np.flatnonzero(count)
        self.line_start, self.line_end, self.line_words, self.line_row = begin[full], end[full], count[full], row[full]
        row = self.line_row
        n, size = self.line_words, self.line_end - self.line_start

        def of(flags: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return sums[self.line_end] - sums[self.line_start]

        upper, lower = of((raw >= 65) & (raw <= 90)), of((raw >= 97) & (raw <= 122))
        last = raw[words.end[last_word[full] - 1] - 1] if len(full) else np.zeros(0, np.uint8)
        stopped = np.isin(last, np.frombuffer(b".!?:;\"')", np.uint8)) | (last >= 0x80)
        judged = n >= limits.judged_words
        failed = of(_flags(words.raw, SYMBOLS)) > limits.symbol_share * size
        failed |= of(raw == ord("|")) > limits.bar_share * n
        failed |= of(raw == ord("!")) > 1 + limits.mark_share * n
        failed |= judged & (upper > limits.upper_share * (upper + lower))
        failed |= judged & ~stopped
        self.line_repeats = self._repeated_lines(words.raw, row)
        self.line_failed = failed | self.line_repeats | self._boilerplate(words.raw)
        self.n_dup_lines = np.bincount(row[self.line_repeats], minlength=words.rows)

    def _repeated_lines(self, raw: bytes, row: np.ndarray) -> np.ndarray:
        seen: set[bytes] = set()
        out, current = np.zeros(len(row), np.bool_), -1
        for i, (r, a, b) in enumerate(zip(row.tolist(), self.line_start.tolist(), self.line_end.tolist())):
            if r != current:
                seen, current = set(), r
            line = raw[a:b]
            if line in seen:
                out[i] = True
            else:
                seen.add(line)
        return out

    def _boilerplate(self, raw: bytes) -> np.ndarray:
        out = np.zeros(len(self.line_start), np.bool_)
        starts = np.array([m.start() for m in BOILERPLATE.finditer(raw.lower())], np.int64)
        at = np.searchsorted(self.line_start, starts, side="right") - 1
        out[at[at >= 0]] = True
        return out & (self.line_words <= BOILERPLATE_WORDS)


def _flags(raw: bytes, chars: bytes) -> np.ndarray:
    return np.frombuffer(raw.translate(bytes(b in chars for b in range(256))), np.bool_)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[bounds])


def _repeated(words: Words, length: int) -> np.ndarray:
    """Words of each text in windows that occur more than once in it."""
    at = words.inside(length)
    keys = combine(words.row[at].astype(np.uint64), windows(words.hashes(), length)[at])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), np.bool_)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    inside = cover(at[again], at[again] + length, len(words.row))
    return np.bincount(words.row[inside], minlength=words.rows)


def judge_documents(docs: DataFrame, limits: Limits = Limits(), key: str = "doc_id") -> DataFrame:
    """Counts and the verdict for every row of ``docs``."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = Verdicts(batch.column("text"), limits)
            columns = [pa.array(getattr(found, c), pa.int64()) for c in counts]
            lines = [pa.array(np.bincount(rows, minlength=batch.num_rows), pa.int64()) for rows in (found.line_row, found.line_row[found.line_failed])]
            verdicts = [pa.array(found.base_failed), pa.array(found.kept)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *columns, *verdicts, *lines], names=["key", *counts, "base_failed", "kept", "n_lines", "n_failed_lines"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, {', '.join(f'{c} bigint' for c in counts)}, base_failed boolean, kept boolean, n_lines bigint, n_failed_lines bigint"
    return docs.select(docs[key].alias("key"), docs["text"].alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def clean_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The accepted rows of ``docs``, their texts without the failing lines."""
    column = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            found = Verdicts(batch.column(column), limits)
            out = batch.column(column).to_pylist()
            lines = np.searchsorted(found.line_row, np.arange(batch.num_rows + 1))
            for row in np.flatnonzero(found.kept).tolist():
                own = slice(lines[row], lines[row + 1])
                if found.line_failed[own].any():
                    good = ~found.line_failed[own]
                    places = zip(found.line_start[own][good].tolist(), found.line_end[own][good].tolist())
                    out[row] = b"\n".join(found.raw[a:b] for a, b in places).decode()
            field = batch.schema.field(column)
            yield batch.set_column(column, field, pa.array(out, field.type)).filter(pa.array(found.kept))

    return docs.mapInArrow(run, docs.schema)


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Counts and verdicts for every document under ``location``."""
    return judge_documents(spark.read.parquet(f"{location}/documents.parquet"))
