"""Text quality by ordinal regression on graded ratings.

A cumulative-link model has one weight for each hashed text feature and ordered
thresholds between the grades: the probability of a grade of at least k is the
logistic function of the text's weighted sum less the k-th threshold. The
weights are shared by all grades, so a rare grade is learned from all ratings.
The expected grade ranks documents, a tail probability selects them.

Features are words and byte triples, hashed into a fixed number of buckets;
they are counted for whole blocks of texts at once, without a shuffle. The
model is fitted on a bounded sample of rated documents.

Defined results: null and empty texts have no features and get the grade that
the thresholds alone give; missing or null ratings are not used; with fewer
than two grades among the ratings all texts get the same. Repeated rows get the
same result. Extra columns are ignored by :func:`grade_documents` and kept by
:func:`select_documents`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.llm.wordscan import Words, blocks

TRAINING_DOCUMENTS = 4_000
"""Bound on the rated documents that the model is fitted on, spread evenly over the grades."""

BUCKETS = 4_096
"""Hashed features; half are for words, half for byte triples."""

_ROWS = 512


def features(texts: pa.Array) -> np.ndarray:
    """A row of unit length for each text: logarithms of its bucket counts."""
    parts = [_features(texts.slice(at, _ROWS)) for at in range(0, len(texts), _ROWS)]
    return np.concatenate(parts) if parts else np.zeros((0, BUCKETS), np.float32)


def _features(texts: pa.Array) -> np.ndarray:
    words, half = Words(texts), BUCKETS // 2
    cells = [words.row * BUCKETS + (words.hashes() % np.uint64(half)).astype(np.int64)]
    raw = words.data[: len(words.raw)].astype(np.int64)
    if len(raw) > 2:
        row = np.repeat(np.arange(words.rows), np.diff(words.bounds))
        triple = (raw[:-2] * 0x9E3B + raw[1:-1] * 0x85EB + raw[2:] * 0xC2B3) >> 3
        cells.append((row[:-2] * BUCKETS + half + triple % half)[row[:-2] == row[2:]])
    counts = np.bincount(np.concatenate(cells), minlength=words.rows * BUCKETS).reshape(words.rows, BUCKETS)
    out = np.log1p(counts, dtype=np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class OrdinalModel:
    """Shared weights and the ordered thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """For each text and each grade from the second, the probability of at least that grade."""
        return _logistic((x @ self.weights)[:, None] - self.thresholds)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_ordinal(x: np.ndarray, grades: np.ndarray, ridge: float = 2e-4, steps: int = 400, rate: float = 0.3) -> OrdinalModel:
    """Maximum likelihood by gradient steps with momentum and per-parameter scale.

    The thresholds are a first one and positive gaps, so they stay ordered.
    """
    levels = int(grades.max()) if len(grades) else 0
    if levels < 1 or len(np.unique(grades)) < 2:
        return OrdinalModel(np.zeros(x.shape[1], np.float32), np.zeros(max(levels, 1)))
    at_least = grades[:, None] >= np.arange(1, levels + 1)
    share = at_least.mean(axis=0).clip(0.01, 0.99)
    start = np.maximum.accumulate(np.log(1 / share - 1))
    weights = np.zeros(x.shape[1])
    first, gaps = start[0], np.log(np.maximum(np.diff(start), 0.1))
    params = np.concatenate([weights, [first], gaps])
    mean, scale = np.zeros_like(params), np.zeros_like(params)
    n = x.shape[1]
    for step in range(1, steps + 1):
        thresholds = params[n] + np.concatenate([[0], np.cumsum(np.exp(params[n + 1 :]))])
        # Probability of each text's own grade is the difference of two tails.
        tails = np.column_stack([np.ones(len(x)), _logistic((x @ params[:n].astype(np.float32))[:, None] - thresholds), np.zeros(len(x))])
        own = np.maximum(np.take_along_axis(tails, grades[:, None], 1) - np.take_along_axis(tails, grades[:, None] + 1, 1), 1e-9)
        slope = tails * (1 - tails)
        each = np.zeros_like(tails)
        np.put_along_axis(each, grades[:, None], np.take_along_axis(slope, grades[:, None], 1) / own, 1)
        np.put_along_axis(each, grades[:, None] + 1, -np.take_along_axis(slope, grades[:, None] + 1, 1) / own, 1)
        towards = each[:, 1:-1].mean(axis=0)
        gradient = np.concatenate(
            [
                -(each.sum(axis=1).astype(np.float32) @ x) / len(x) + ridge * params[:n],
                [towards.sum()],
                np.cumsum(towards[::-1])[::-1][1:] * np.exp(params[n + 1 :]),
            ]
        )
        mean, scale = 0.9 * mean + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8) / np.sqrt(step)
    thresholds = params[n] + np.concatenate([[0], np.cumsum(np.exp(params[n + 1 :]))])
    return OrdinalModel(params[:n].astype(np.float32), thresholds)


def fit(docs: DataFrame, ratings: DataFrame, key: str = "doc_id") -> OrdinalModel:
    """The model for ``ratings`` (``key`` and ``grade`` from 0) of some of ``docs``."""
    known = ratings.where("grade is not null").select(ratings[key].alias("id"), F.col("grade").cast("int").alias("grade")).dropDuplicates(["id"])
    sizes = {r.grade: r["count"] for r in known.groupBy("grade").count().collect()}
    picked = F.lit(False)
    for grade, size in sizes.items():
        share = min(1.0, TRAINING_DOCUMENTS / len(sizes) / size)
        picked = picked | ((F.col("grade") == grade) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    texts = docs.select(docs[key].alias("id"), docs["text"].alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = [x.astype(np.float16).tobytes() for x in features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(rows, pa.binary())], names=["grade", "features"])

    # The picked ids are bounded by TRAINING_DOCUMENTS and sent to the texts instead of shuffling them.
    rows = texts.join(F.broadcast(known.where(picked)), "id").select("text", "grade").mapInArrow(run, "grade int, features binary").collect()
    x = np.frombuffer(b"".join(r.features for r in rows), np.float16).astype(np.float32).reshape(-1, BUCKETS)
    return fit_ordinal(x, np.array([r.grade for r in rows], np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, key: str = "doc_id") -> DataFrame:
    """``key``, ``expected_grade`` and ``tails`` (probabilities of at least grade 1, 2, ...) for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            tails = shared.value.tails(features(batch.column("text")))
            columns = [batch.column("id"), pa.array(tails.sum(axis=1)), pa.array(tails.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "expected_grade", "tails"])

    texts = docs.select(docs[key].alias("id"), docs["text"].alias("text"))
    schema = f"id {docs.schema[key].dataType.simpleString()}, expected_grade double, tails array<double>"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", key)


def select_documents(docs: DataFrame, model: OrdinalModel, grade: int = 1, least: float = 0.5) -> DataFrame:
    """``docs`` that have at least ``grade`` with a probability of ``least``."""
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, column):
            yield batch.filter(pa.array(shared.value.tails(features(batch.column(column)))[:, grade - 1] >= least))

    return docs.mapInArrow(run, docs.schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity labels: 0 poor text, 1 sound but toxic, 2 sound."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2)).alias("grade"))


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Expected grade and selection for every document under ``location``, learned from its labels."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    model = fit(docs, ratings_of(spark.read.parquet(f"{location}/labels.parquet")))
    sound = F.col("tails")[0]
    return grade_documents(docs, model).select("doc_id", "expected_grade", sound.alias("sound_probability"), (sound >= 0.5).alias("kept"))
