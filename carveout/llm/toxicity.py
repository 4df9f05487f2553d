"""Toxicity scores from a learned lexicon, with misspellings and context.

* The lexicon is learned from labelled documents: words, and stems of inflected
  words, that toxic documents hold far more often than others.
* Its terms form a trie. A Levenshtein automaton for one edit is intersected
  with that trie once, which gives one table of states; every word of a block
  of texts is then run through the table at the same time, a character per
  step, and nearly all words fall out after a few.
* Each hit is weighed by its surroundings: words inside quotation marks or next
  to a verb of reporting count apart from direct use.
* A logistic regression on the hit counts turns them into a score.

Defined results: null and empty texts have no hits and get the score of a text
without any; labels missing for a document, or null, are not used; without any
label every score is 0.5. Repeated rows get the same score. Extra columns are ignored by :func:`score_documents` and kept by
:func:`drop_toxic`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.llm.wordscan import Words, blocks, windows
from carveout.sources.scratch import Scratch

TRAINING_DOCUMENTS = 8_000
"""Bound on the labelled documents that the lexicon and the regression are fitted on, half of them toxic at most."""

FOLDS = 5
"""One document in so many, by the CRC of its id, is held out of training."""

STEM = range(4, 9)
"""Lengths of word beginnings considered as stems."""

FUZZY_LENGTH = 5
"""Shortest term that is also found with one edit."""

CONTEXT = 3
"""Words on either side of a hit that are looked at for quotation."""

_REPORTING = frozenset("said says say called calls quote quoted quoting wrote writes told word words term termed slur insult".split())
_QUOTES = frozenset("\"“”„‘’«»")
_BY_CODE = np.frombuffer(bytes(chr(c).isalnum() for c in range(0x110000)), np.bool_)

FEATURES = ("direct", "misspelled", "quoted")
"""Hits of terms used directly, with an edit, and in quotation."""


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(key.cast("string").cast("binary")) % FOLDS == 0


class Tokens:
    """Alphanumeric words of a block of texts, lower-cased, as positions in one string."""

    def __init__(self, texts: pa.Array):
        lowered = [(text or "").lower() for text in texts.to_pylist()]
        self.text = "\n".join(lowered) + "\n"
        self.chars = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.concatenate([[False], _BY_CODE[self.chars]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.row = np.searchsorted(np.cumsum([len(t) + 1 for t in lowered]), self.start, side="right")
        self.rows = len(lowered)

    def word(self, i: int) -> str:
        return self.text[self.start[i] : self.end[i]]


class Lexicon:
    """Terms and stems compiled into one table of states that allows an edit in long terms.

    A state of the intersection is a set of (trie node, edits made). State 0 is
    the empty set, from which no word recovers. ``kind`` is 1 for states that
    end an exact term or lie beyond a stem, 2 for those one edit away, else 0.
    """

    BEYOND = (-1, 0)

    def __init__(self, words: Iterable[str], stems: Iterable[str]):
        self.words, self.stems = sorted(set(words)), sorted(set(stems))
        self.next: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.fuzzy = {0}
        for stem, term in [*((False, w) for w in self.words), *((True, s) for s in self.stems)]:
            node = 0
            for char in term:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                node = self.next[node][char]
                if not stem and len(term) >= FUZZY_LENGTH:
                    self.fuzzy.add(node)
            self.ends[node] = "stem" if stem else self.ends.get(node, term)
        alphabet = sorted({c for node in self.next for c in node})
        self.codes = np.zeros(0x110000, np.int16)
        self.codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        states = {frozenset(): 0, frozenset({(0, 0)}): 1}
        table: list[list[int]] = []
        for state in (order := list(states)):
            row = []
            for char in ["", *alphabet]:
                after = self._after(state, char)
                if after not in states:
                    states[after] = len(states)
                    order.append(after)
                row.append(states[after])
            table.append(row)
        self.table, self.kind = np.array(table, np.int32), np.array([self._kind(s) for s in order], np.int8)

    def _after(self, state: frozenset, char: str) -> frozenset:
        """The states that one more character of a word leads to."""
        out = set()
        for node, edits in state:
            if node < 0:
                out.add(self.BEYOND)
                continue
            near = self.next[node]
            if char in near:
                out.add(self.BEYOND if self.ends.get(near[char]) == "stem" and not edits else (near[char], edits))
            if not edits:
                out.add((node, 1))  # a character too many
                out |= {(n, 1) for n in near.values()}  # another character
                out |= {(self.next[n][char], 1) for n in near.values() if char in self.next[n]}  # a character missing
        return frozenset((n, e) for n, e in out if not e or n in self.fuzzy)

    def _kind(self, state: frozenset) -> int:
        whole = {n for n, e in state if not e}
        if self.BEYOND[0] in whole or whole & self.ends.keys():
            return 1
        last = {m for n in whole for m in self.next[n].values()} | {n for n, e in state if e}
        return 2 if any(m in self.fuzzy and m in self.ends and len(self.ends[m]) >= FUZZY_LENGTH for m in last) else 0

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words that match, and their kinds."""
        codes, size = self.codes[tokens.chars], tokens.end - tokens.start
        alive, state, at = np.arange(len(size)), np.ones(len(size), np.int32), 0
        found, kinds = [], []
        while len(alive):
            state = self.table[state, codes[tokens.start[alive] + at]]
            at += 1
            done = (size[alive] == at) & (self.kind[state] > 0)
            found.append(alive[done])
            kinds.append(self.kind[state[done]])
            on = (state > 0) & (size[alive] > at)
            alive, state = alive[on], state[on]
        order = np.argsort(hits := np.concatenate([np.zeros(0, np.int64), *found]))
        return hits[order], np.concatenate([np.zeros(0, np.int8), *kinds])[order]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Counts of :data:`FEATURES` for each text."""
        tokens = Tokens(texts)
        out = np.zeros((tokens.rows, len(FEATURES)))
        for word, kind in zip(*(x.tolist() for x in self.find(tokens))):
            out[tokens.row[word], 2 if self._quoted(tokens, word) else kind - 1] += 1
        return out

    @staticmethod
    def _quoted(tokens: Tokens, word: int) -> bool:
        """Whether quotation marks stand on both sides of a hit, or a word of reporting next to it."""
        row = tokens.row[word]
        near = [i for i in range(max(0, word - CONTEXT), min(len(tokens.row), word + CONTEXT + 1)) if tokens.row[i] == row]
        before = tokens.text[tokens.start[near[0]] - 1 : tokens.start[word]] if tokens.start[near[0]] else tokens.text[: tokens.start[word]]
        after = tokens.text[tokens.end[word] : tokens.end[near[-1]] + 1]
        if _QUOTES & set(before) and _QUOTES & set(after):
            return True
        return any(tokens.word(i) in _REPORTING for i in near if i != word)


@dataclass(frozen=True)
class Model:
    """A lexicon and the weights of its features."""

    lexicon: Lexicon
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(self.lexicon.features(texts)) @ self.weights, -30, 30)))


def _inputs(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log1p(counts)])


def _sample(docs: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Labelled documents outside the held-out fold: at most half the bound from either class."""
    known = labels.where(F.col("toxic").isNotNull()).select(labels[key].alias("id"), F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["id"])
    known = known.where(~held_out(F.col("id")))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = F.lit(False)
    for toxic, size in sizes.items():
        share = min(1.0, TRAINING_DOCUMENTS / 2 / size)
        picked = picked | ((F.col("toxic") == toxic) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    texts = docs.select(docs[key].alias("id"), docs["text"].alias("text"))
    # Bounded by TRAINING_DOCUMENTS, so it is sent to the texts instead of shuffling them.
    return texts.join(F.broadcast(known.where(picked)), "id").select("text", "toxic")


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds one minimum over each text's five-word runs, which near copies mostly share."""
    for batch in blocks(batches):
        words = Words(batch.column("text"), lower=True)
        at = words.inside(5)
        least = np.full(batch.num_rows, np.iinfo(np.uint64).max)
        np.minimum.at(least, words.row[at], windows(words.hashes(), 5)[at])
        short = least == np.iinfo(np.uint64).max
        least[short] = [crc32((t or "").encode()) for t in batch.column("text").filter(pa.array(short)).to_pylist()] if short.any() else 0
        yield batch.append_column("copy", pa.array(least.view(np.int64)))


def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that hold each word and each word beginning."""
    for batch in blocks(batches):
        tokens, toxic = Tokens(batch.column("text")), batch.column("toxic").to_pylist()
        held: list[set[tuple[str, bool]]] = [set() for _ in toxic]
        for i, row in enumerate(tokens.row.tolist()):
            held[row].add((tokens.word(i), False))
        counts: dict[tuple[str, bool], list[int]] = {}
        for terms, label in zip(held, toxic):
            for term in terms | {(word[:n], True) for word, _ in terms for n in STEM if len(word) > n}:
                counts.setdefault(term, [0, 0])[label] += 1
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.bool_()), *(pa.array([counts[k][i] for k in keys], pa.int64()) for i in (0, 1))],
            names=["term", "stem", "clean", "toxic"],
        )


def fit(docs: DataFrame, labels: DataFrame, scratch: Scratch, key: str = "doc_id") -> Model:
    """Lexicon and weights from the labelled documents outside the held-out fold.

    A term must be at least twenty times as frequent among toxic documents as
    among clean ones, and be in one toxic document of a hundred and three in all.
    """
    sketched = _sample(docs, labels, key).mapInArrow(_sketched, "text string, toxic int, copy bigint")
    sample = scratch.materialize(sketched.dropDuplicates(["copy", "toxic"]), "training")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    counts = sample.mapInArrow(_terms, "term string, stem boolean, clean bigint, toxic bigint").groupBy("term", "stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = (F.col("toxic") >= max(3, 0.01 * toxic)) & (F.col("toxic") * (clean + 1) >= 20 * (F.col("clean") + 0.5) * (toxic + 1))
    found = counts.where(telling).collect()
    words = {r.term: r.toxic for r in found if not r.stem}
    stems = {r.term: r.toxic for r in found if r.stem}
    # A stem says more than a word only if it is in clearly more documents than any word it begins.
    stems = {s: n for s, n in stems.items() if n > 1.5 * max([w for t, w in words.items() if t.startswith(s)], default=0)}
    stems = {s for s in stems if not any(s[:n] in stems for n in range(1, len(s)))}
    lexicon = Lexicon((w for w in words if not any(w.startswith(s) for s in stems)), stems)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            features = shared.value.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in features.T), batch.column("toxic")], names=[*FEATURES, "toxic"])

    rows = sample.mapInArrow(count, ", ".join(f"{f} double" for f in FEATURES) + ", toxic int").collect()
    table = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, len(FEATURES) + 1)
    return Model(lexicon, _regression(_inputs(table[:, :-1]), table[:, -1]))


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps; the ridge keeps separable data finite."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), gradient)
    return weights


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is more toxic) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(shared.value.scores(batch.column("text")))], names=["id", "score"])

    texts = docs.select(docs[key].alias("id"), docs["text"].alias("text"))
    return texts.mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, score double").withColumnRenamed("id", key)


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more."""
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            yield batch.filter(pa.array(shared.value.scores(batch.column(column)) < limit))

    return docs.mapInArrow(run, docs.schema)


def toxicity_report(spark: SparkSession, location: str) -> DataFrame:
    """Score and prediction for every document under ``location``, learned from its labels."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{location}/labels.parquet"), Scratch(spark))
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_documents(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))
