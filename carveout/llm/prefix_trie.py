"""The tree of shared openings of a set of conversations.

Conversations that begin with the same turns need those turns only once, in a
training sequence or in a cache. Every distinct run of first turns is a node;
the report says how many conversations pass through it, how many end in it and
how much text sharing it saves.

1. Every turn gets a fingerprint of its conversation up to there: the combined
   hashes of the turns with their places, 128 bits wide, in one window.
2. Conversations that are equal as wholes collapse into one weighted sequence
   with the list of those that end there; the smallest id stands for it.
3. Sequences that are a proper beginning of another one are found by a join on
   fingerprints; the others are the leaves.
4. The sequences' prefixes, with their weights, are grouped into nodes.

Sums over subtrees need no walk through the levels. Each node belongs to the
smallest conversation that passes through it, so a conversation owns the lower
end of its own path, from one depth down to its last turn. A subtree is then the
rest of its owner's path and the whole owned ends of all others that pass, which
is one more grouping of the same prefixes.

A turn that a third of all conversations open with is aggregated before it is
shuffled. The list of conversations that end in one node is written in short
runs of neighbouring ids by many tasks; only its digest, which depends on the
order of all, is folded by one task, a run at a time.

Defined results: turns are ordered by ``turn``, null first, and equal ones by
their contents' hash; null roles and texts count as empty; rows without a
conversation id are left out; no conversations give no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carveout.sources.scratch import Scratch

RUN_BITS = 8
"""Ids that agree but for these lowest bits are listed together."""

NODE = ("depth", "a", "b")
"""A node: its depth and the two halves of its fingerprint."""


def turn_hashes(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, two hashes of role and text, and the text's length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), text, role).alias("two"), F.char_length(text).alias("chars")
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn as a prefix: its node, the node above it and its length."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    placed = turns.withColumn("depth", F.row_number().over(order).cast("bigint"))
    placed = placed.select("conv_id", "turn", "one", "two", "chars", "depth", F.xxhash64("depth", "one", "two").alias("x"), F.xxhash64("two", "one", "depth").alias("y"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = placed.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    return found.select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("x")).alias("above_a"), F.col("b").bitwiseXOR(F.col("y")).alias("above_b"), "chars")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, over its runs in order; a node's runs may span batches."""
    node, state = None, None
    for batch in batches:
        done = []
        for *key, run in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if key != node:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, sha256(run.encode())
            else:
                state.update(b"," + run.encode())
        if done:
            yield _rows(done)
    if node is not None:
        yield _rows([(*node, state.hexdigest())])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done))
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns[:3]] + [pa.array(columns[3], pa.string())], [*NODE, "ends_sha256"])


def _end_lists(ends: DataFrame) -> DataFrame:
    """A digest of the ids that end in each node, ascending."""
    runs = ends.groupBy(*NODE, F.shiftright("conv_id", RUN_BITS).alias("run")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    runs = runs.select(*NODE, "run", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").mapInArrow(_digests, "depth bigint, a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of first turns, the root (no turns) included.

    ``turns`` comes from :func:`turn_hashes`; ``conversations`` may name further
    ``conv_id`` without any turn. Returns ``conv_id`` (the smallest that passes),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (of the
    subtree), ``saved_tokens`` (characters that the subtree's conversations share,
    beyond one copy) and ``ends_sha256`` (of the ids that end here, ascending).
    """
    prefixes = scratch.materialize(_prefixes(turns), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    zero = [F.lit(0).cast("bigint").alias(c) for c in NODE]
    if conversations is not None:
        without = conversations.where("conv_id is not null").select("conv_id").distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(without.select("conv_id", *zero))
    ends = scratch.materialize(last, "ends")
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    sequences = scratch.materialize(sequences, "sequences")

    # Prefixes of the distinct sequences, with the empty one.
    weighted = sequences.select("conv_id", "weight", F.col("depth").alias("length"))
    roots = weighted.select("conv_id", *zero, zero[1].alias("above_a"), zero[2].alias("above_b"), F.lit(0).alias("chars"), "weight", "length")
    paths = scratch.materialize(prefixes.join(weighted, "conv_id").unionByName(roots), "paths")
    inner = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, list(NODE), "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.max("chars").alias("chars"), F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b")
    )
    nodes = scratch.materialize(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "nodes")
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"))
    owned = scratch.materialize(sequences.select("conv_id").join(owned, "conv_id", "left").join(leaves, "conv_id", "left"), "owned")

    passing = paths.select("conv_id", *NODE, "length").join(owned, "conv_id").groupBy(*NODE).agg(
        F.count_if((F.col("depth") < F.col("length")) & (F.col("top") <= F.col("depth") + 1)).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.coalesce(F.sum(F.when(F.col("top") > F.col("depth"), F.col("saved"))), F.lit(0)).alias("others"),
    )
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = nodes.select(*NODE, "conv_id", "n_convs", F.sum("saved").over(below).alias("rest"))

    # The parent of a path's highest owned node belongs to another conversation.
    parent = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"))
    parents = nodes.where("depth > 0").select(*NODE, "above_a", "above_b").join(parent, ["depth", "above_a", "above_b"]).select(*NODE, "parent_conv_id")
    found = rest.join(passing, list(NODE)).join(parents, list(NODE), "left").join(_end_lists(ends), list(NODE), "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("rest") + F.col("others")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
