"""Words of Arrow text columns as numpy arrays.

Splitting a text into Python strings costs far more than reading it. The
operators that compare word sequences need only where words start and end and
a 64-bit hash of each, so this module finds both for a whole block of texts at
once, on the UTF-8 bytes. Every byte of a non-ASCII character is 0x80 or
above, so a class that holds all such characters is a class of bytes.

Blocks are cut by size (:func:`blocks`), so memory follows the block size or
the longest single text, not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
"""Text handled at once; a longer text makes a block of its own."""

SPACES = bytes([0x20, *range(0x09, 0x0E)])
"""Separators of plain words: the space, and tab to carriage return."""

NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
"""Separators of alphanumeric words: all ASCII but digits and letters."""

LOWER = bytes(range(256)).lower()
"""Maps A-Z to a-z and leaves every other byte."""

_PAIR, _MIX, _FINAL = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_HALF, _TAIL = np.uint64(32), np.uint64(29)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each ordered pair of hashes."""
    h = a * _PAIR
    h += b
    h ^= h >> _HALF
    h *= _MIX
    h ^= h >> _TAIL
    return h


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(_offsets(batch.column(column))))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    found = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)
    return found.astype(np.int64)


class Words:
    """Words of a block of texts.

    ``start`` and ``end`` are byte positions in ``data``, ``row`` is the text a
    word belongs to, and ``first[r]`` is the index of text ``r``'s first word,
    with the number of all words at the end. A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: bytes = SPACES, lower: bool = False):
        texts = texts.fill_null("") if texts.null_count else texts
        offsets = _offsets(texts)
        begin, stop = int(offsets[0]), int(offsets[-1])
        held = texts.buffers()[2] if len(texts) else None
        raw = bytes(memoryview(held)[begin:stop]) if held is not None else b""
        self.bounds = offsets - begin
        self.raw = raw
        self.rows = len(texts)
        inside = np.frombuffer(raw.translate(bytes(b not in separators for b in range(256))), dtype=np.bool_)
        padded = (raw.translate(LOWER) if lower else raw) + bytes(8)
        self.data = np.frombuffer(padded, dtype=np.uint8)
        before, after = np.empty_like(inside), np.empty_like(inside)
        if len(inside):
            before[1:], after[:-1] = inside[:-1], inside[1:]
            edges = self.bounds[self.bounds < len(inside)]
            before[edges] = False
            after[edges - 1] = False
            after[-1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(self.rows), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, eight bytes at a time."""
        size = self.end - self.start
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        h = combine(size.astype(np.uint64), eight[self.start] & _MASKS[np.minimum(size, 8)])
        left, at = np.flatnonzero(size > 8), 8
        while len(left):
            part = eight[self.start[left] + at] & _MASKS[np.minimum(size[left] - at, 8)]
            h[left] = combine(h[left], part)
            at += 8
            left = left[size[left] > at]
        h *= _FINAL
        h ^= h >> _HALF
        return h

    def inside(self, length: int) -> np.ndarray:
        """Indices of the words at which a window of ``length`` words of one text starts."""
        n = len(self.row) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.row[:n] == self.row[length - 1 :])

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring hashes, by doubling.

    Runs that cross from one text into the next are included; select the
    others with :meth:`Words.inside`.
    """
    if len(hashes) < length:
        return hashes[:0]
    done, power, span = None, hashes, 1
    covered = 0
    while True:
        if length & span:
            done = power if done is None else combine(done[: len(power) - covered], power[covered:])
            covered += span
        span *= 2
        if span > length:
            return done[: len(hashes) - length + 1]
        power = combine(power[: len(power) - span // 2], power[span // 2 :])


def cover(starts: np.ndarray, stops: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in one of the half-open ranges."""
    steps = np.bincount(starts, minlength=total + 1).astype(np.int64)
    steps -= np.bincount(stops, minlength=total + 1)
    return np.cumsum(steps)[:total] > 0
