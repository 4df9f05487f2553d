"""Near-duplicate documents by MinHash.

1. Every text becomes its set of distinct five-word shingles and 120 minima of
   universal hash functions over that set, in 24 bands of five, or 30 of four for
   links below 85 %.
2. Texts with equal sets form a class; only its smallest id goes on, so a
   group of exact copies costs one row however large it is.
3. Classes that share a band meet at the band's smallest id. The connected
   components of these meetings are candidate clusters.
4. Inside a cluster, pairs whose signatures agree are verified on their full
   shingle sets. Large clusters
   are cut into parts of bounded size and every two parts meet in a task of
   their own. A task returns only the links that connect its documents (a
   spanning forest), never all pairs.
5. Components of the verified links are the result.

Two documents with a similarity of 0.85, or of 0.8 with bands of four, share no
band with a probability below one in a million.

Defined results: null and empty texts, and those without words, have no
shingles and are linked with nothing; a text of fewer than five words is one
shingle; rows with the same id count as one document; a row without an id is
linked with nothing and kept; an empty table gives an empty result. Other
columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.llm.components import connected_components
from carveout.llm.wordscan import SPACES, Words, blocks, combine, windows
from carveout.sources.scratch import Scratch

SHINGLE = 5
"""Words in a shingle."""

MINIMA = 120
"""Minima in a signature."""

LINK_PERCENT = 85
"""Shared share of two documents' joint shingles from which they are linked, if no other is given."""

LEAST_AGREEMENT = 0.6
"""Signature agreement below which a pair's similarity is far from any link (over seven standard deviations)."""

PART_SHINGLES, PART_DOCUMENTS = 1_000_000, 2_000
"""Expected size of a cluster's part; a task compares two parts."""

_RANDOM = np.random.default_rng(20)
_SCALE = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _RANDOM.integers(0, 2**63, MINIMA, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and each text's number."""
    words = Words(texts, SPACES, lower=True)
    hashes = words.hashes()
    runs = windows(hashes, SHINGLE)
    sets = []
    for first, count in zip(words.first[:-1].tolist(), words.count.tolist()):
        if count >= SHINGLE:
            sets.append(np.unique(runs[first : first + count - SHINGLE + 1]))
        else:
            sets.append(windows(hashes[first : first + count], count) + np.uint64(count) if count else hashes[:0])
    return np.concatenate([*sets, hashes[:0]]), np.array([len(s) for s in sets], np.int64)


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The minima of every non-empty set, a row for each."""
    starts = np.concatenate([[0], np.cumsum(counts)])[:-1][counts > 0]
    out = np.empty((len(starts), MINIMA), np.uint32)
    held = np.empty_like(shingles)
    for i, (scale, shift) in enumerate(zip(_SCALE, _SHIFT)):
        if len(starts):
            np.multiply(shingles, scale, out=held)
            held += shift
            out[:, i] = np.minimum.reduceat(held, starts) >> np.uint64(32)
    return out


def _rows(link_percent: int) -> int:
    """Minima in a band, so that documents at the link threshold share one."""
    return 5 if link_percent >= 85 else 4


def _sketch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    n_bands = MINIMA // rows
    for batch in blocks(batches):
        shingles, counts = shingle_sets(batch.column("text"))
        minima = signatures(shingles, counts)
        bands = np.empty((len(minima), n_bands), np.uint64)
        for band in range(n_bands):
            h = np.full(len(minima), band, np.uint64)
            for row in range(rows):
                h = combine(h, minima[:, band * rows + row].astype(np.uint64))
            bands[:, band] = h
        stops = np.cumsum(counts)
        digests = [hashlib.blake2b(shingles[stop - n : stop], digest_size=16).digest() if n else None for stop, n in zip(stops.tolist(), counts.tolist())]
        full = counts > 0
        offsets = np.concatenate([[0], np.cumsum(full * n_bands)]).astype(np.int32)
        short = iter(minima.astype(np.uint8))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(counts),
                pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.view(np.int64).ravel())),
                pa.array([next(short).tobytes() if f else None for f in full], pa.binary()),
            ],
            names=["id", "n_shingles", "digest", "bands", "minima"],
        )


def _linked(table: pa.Table, link_percent: int) -> pa.Table:
    """Links that connect a cluster's documents, from their full sets.

    Of two different parts only pairs across them are compared; the parts
    themselves meet in tasks of their own.
    """
    table = table.sort_by("id").combine_chunks()
    ids, part = table.column("id").to_pylist(), table.column("part").to_numpy()
    shingles, counts = shingle_sets(table.column("text").chunk(0))
    _, terms = np.unique(shingles, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(counts)])
    across = part.min() != part.max() if len(part) else False
    minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint8).reshape(len(ids), -1)
    group, marked, links = np.arange(len(ids)), np.zeros(len(shingles) + 1, np.bool_), []
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, len(ids))
        others = others[(group[others] != group[i]) & ((part[others] != part[i]) | (not across))]
        others = others[(minima[others] == minima[i]).mean(axis=1) >= LEAST_AGREEMENT]
        own = terms[starts[i] : starts[i + 1]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[terms[starts[j] : starts[j + 1]]]) for j in others.tolist()], np.int64)
        marked[own] = False
        near = 100 * shared >= link_percent * (counts[i] + counts[others] - shared)
        for j in others[near].tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((ids[i], ids[j]))
    kind = table.schema.field("id").type
    return pa.table({"id": pa.array([a for a, _ in links], kind), "other": pa.array([b for _, b in links], kind)})


def near_duplicates(docs: DataFrame, scratch: Scratch, key: str = "doc_id", link_percent: int = LINK_PERCENT) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, itself included;
``kept`` marks the one document of each component that has it as its id.
    Documents are linked from ``link_percent`` of their joint shingles, 80 or more.
    """
    if not 80 <= link_percent <= 100:
        raise ValueError(f"link_percent must be from 80 to 100, not {link_percent}")
    rows = _rows(link_percent)
    texts = docs.select(docs[key].alias("id"), docs["text"].alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    sketches = scratch.materialize(
        texts.mapInArrow(lambda batches: _sketch(batches, rows), f"id {kind}, n_shingles bigint, digest binary, bands array<bigint>, minima binary"), "sketches"
    )
    classes = scratch.materialize(
        sketches.where("id is not null and digest is not null")
        .groupBy("digest")
        .agg(F.min_by(F.struct("n_shingles", "bands", "minima"), "id").alias("sketch"), F.min("id").alias("id"))
        .select("digest", "id", "sketch.*"),
        "classes",
    )
    clusters = connected_components(_candidates(classes), scratch, "clusters")
    links = scratch.materialize(_verified(texts, classes, clusters, kind, link_percent), "links")
    found = connected_components(links, scratch, "components")
    named = classes.select("digest", F.col("id").alias("node")).join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("class_component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("class_component", "id"))
    return (
        sketches.select("id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
    )


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs of a band's smallest id and each other class in that band."""
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
    return banded.join(shared, "band").where("id != other").select("id", "other").distinct()


def _verified(texts: DataFrame, classes: DataFrame, clusters: DataFrame, kind: str, link_percent: int) -> DataFrame:
    """Links between the classes of each candidate cluster."""
    roots = clusters.select(F.col("component").alias("node"), "component").distinct()
    members = clusters.unionByName(roots).withColumnRenamed("node", "id").join(classes.select("id", "n_shingles", "minima"), "id")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count("*") / PART_DOCUMENTS)).alias("parts")
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    placed = members.join(sizes, "component").select("id", "component", "minima", "parts", part)
    met = placed.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("with"))
    rows = texts.dropna(subset=["text"]).join(met, "id").select("component", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "id", "minima", "text")
    return rows.groupBy("component", "low", "high").applyInArrow(lambda table: _linked(table, link_percent), f"id {kind}, other {kind}")


def near_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """The component of every document under ``location``."""
    return near_duplicates(spark.read.parquet(f"{location}/documents.parquet"), Scratch(spark))


def drop_near_duplicates(docs: DataFrame, scratch: Scratch, key: str = "doc_id", link_percent: int = LINK_PERCENT) -> DataFrame:
    """``docs`` with one document of each component."""
    gone = near_duplicates(docs, scratch, key, link_percent).where(~F.col("kept")).select(key)
    return docs.join(gone, key, "left_anti").select(*docs.columns)
