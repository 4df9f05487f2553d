"""Connected components by alternating large-star and small-star steps.

Each step regroups edges around the smallest known neighbour, so every
component becomes a star around its smallest node in a logarithmic number of
steps. A step is two grouped minima (combined before the shuffle) and joins on
one key, whose hot keys adaptive execution splits. Before a step every task
contracts the edges it has read, which saves most of the steps. Each result is
written to the run's shared folder, which keeps plans short and survives lost
executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` but each component's smallest.

    ``edges`` has two columns of one orderable type; direction, repeats and
    loops do not matter. ``component`` is the smallest node reachable.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node != component")
    stars, step = scratch.materialize(pairs, f"{name}-0"), 0
    while not _all_stars(stars):
        step += 1
        stars = scratch.materialize(_small_star(_large_star(_contracted(stars))), f"{name}-{step}")
    return stars


def _all_stars(stars: DataFrame) -> bool:
    """Whether every node has one edge and no centre has an edge of its own."""
    ends = stars.select("node", F.lit(1).alias("out"), F.lit(0).alias("inward")).unionByName(
        stars.select(F.col("component").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("inward"))
    )
    counts = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("inward").alias("inward"))
    return counts.where("out > 1 or (out = 1 and inward = 1)").isEmpty()


def _contracted(stars: DataFrame) -> DataFrame:
    """The edges of each task as stars around the smallest node that they connect."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            root: dict = {}

            def find(node):
                while (above := root.get(node, node)) != node:
                    root[node] = root.get(above, above)
                    node = above
                return node

            for node, component in zip(*(c.to_pylist() for c in batch.columns)):
                high, low = find(node), find(component)
                if high != low:
                    root[max(high, low)] = min(high, low)
            found = [(node, find(node)) for node in root]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], batch.schema.field(i).type) for i in (0, 1)], schema=batch.schema)

    return stars.mapInArrow(run, stars.schema)


def _large_star(stars: DataFrame) -> DataFrame:
    """Connects each node's larger neighbours to the smallest of its neighbours and itself."""
    both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
    larger = both.where("component > node")
    return larger.join(least, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))


def _small_star(stars: DataFrame) -> DataFrame:
    """Connects each node and its smaller neighbours to the smallest of them."""
    placed = stars.repartition("node").distinct()
    least = placed.groupBy("node").agg(F.min("component").alias("low"))
    moved = placed.join(least, "node").where("component > low").select(F.col("component").alias("node"), F.col("low").alias("component"))
    return moved.unionByName(least.withColumnRenamed("low", "component")).distinct()
