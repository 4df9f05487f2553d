"""A hash tree over a table, with a proof for every row.

Each part of the table (a language, say) is a tree over its rows in key order,
and the parts' roots make one more tree. ``FAN_OUT`` neighbouring nodes become
the SHA-256 of their digests, level by level, until one is left. A row's proof
is the list of the digests beside its path; with it and the root, anybody can
check the row without the rest of the table.

While a parent is hashed, a copy of the hash state before each child is kept.
To fold a changed row into the root, the state before its place resumes with
the new digest and the siblings on its right; what lies on its left is never
hashed again.

Nothing is held whole by one task. Rows get their positions from a range
partitioning, so a part may hold the entire table. Blocks of ``FAN_OUT`` **
``LEVELS`` neighbours are folded each in a task of its own, their tops are the
rows of the next, far smaller tier, and so on. On the way back every block gets
the path above it once and completes its rows' proofs.

Defined results: nulls differ from empty texts and zeros; a null part is a part
of its own and comes first, as do null keys; rows that repeat a key are ordered
by digest; a table without rows has no root and returns no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.numbering import numbered
from carveout.sources.scratch import Scratch

FAN_OUT = 2
"""Neighbouring nodes that become one."""

LEVELS = 12
"""Levels that one task folds at once; a block has ``FAN_OUT`` ** ``LEVELS`` nodes."""

_BLOCK = FAN_OUT**LEVELS
_GROUP = ("known", "part")
_PATH = "known boolean, part string, pos bigint, lefts array<string>, rights array<string>, subroot string, root string"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 over the values, each with its length in bytes, so that none runs into the next."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digested(table: DataFrame, part: str, key: str, fields: Sequence[str], now: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of a table as :func:`manifest` takes them, each with a digest of its ``fields``.

    ``now`` names, for fields that may have changed since, the columns that hold
    their present values; ``found`` is the digest with those.
    """
    now = now or {}
    leaf, found = (leaf_digest([table[c] for c in columns]) for columns in (fields, [now.get(c, c) for c in fields]))
    return table.select(table[part].cast("string").alias("part"), table[key].alias("key"), leaf.alias("leaf"), found.alias("found"))


class _Block:
    """A block of nodes raised by some levels; parents keep their state before each child."""

    def __init__(self, nodes: list[bytes], levels: int):
        self.rows, self.states = [nodes], []
        for _ in range(levels):
            below, above, states = self.rows[-1], [], []
            for first in range(0, len(below), FAN_OUT):
                state = sha256()
                for child in below[first : first + FAN_OUT]:
                    states.append(state.copy())
                    state.update(child)
                above.append(state.hexdigest().encode())
            self.rows.append(above)
            self.states.append(states)

    def path(self, at: int) -> list[tuple[bytes, bytes]]:
        """Siblings to the left and to the right of a node's path, from the bottom up."""
        sides = []
        for row in self.rows[:-1]:
            first = at - at % FAN_OUT
            sides.append((b"".join(row[first:at]), b"".join(row[at + 1 : first + FAN_OUT])))
            at //= FAN_OUT
        return sides

    def fold(self, at: int, node: bytes) -> bytes:
        """The block's top, had another node stood at a place."""
        for row, states in zip(self.rows, self.states):
            state = states[at].copy()
            state.update(node + b"".join(row[at + 1 : at - at % FAN_OUT + FAN_OUT]))
            node = state.hexdigest().encode()
            at //= FAN_OUT
        return node


def _levels(total: int) -> int:
    """Levels to raise a block: all of them, or as many as leave one node of ``total``."""
    levels = 0
    while total > 1 and levels < LEVELS:
        total, levels = -(-total // FAN_OUT), levels + 1
    return levels


def _block(table: pa.Table) -> tuple[pa.Table, _Block]:
    table = table.sort_by("pos")
    nodes = [node.encode() for node in table["node"].to_pylist()]
    return table, _Block(nodes, _levels(table["total"][0].as_py()))


def _top(key: tuple, table: pa.Table) -> pa.Table:
    """One block as a node of the next tier."""
    known, part, block = (k.as_py() for k in key)
    _, held = _block(table)
    total = -(-table["total"][0].as_py() // _BLOCK)
    row = {"known": [known], "part": [part], "pos": [block], "total": [total], "node": [held.rows[-1][0].decode()]}
    return pa.table(row, pa.schema([("known", pa.bool_()), ("part", pa.string()), ("pos", pa.int64()), ("total", pa.int64()), ("node", pa.string())]))


def _paths(table: pa.Table, above: pa.Table) -> pa.Table:
    """The path to the root of every node of a block, given the block's own."""
    table, held = _block(table)
    lefts, rights, subroot, root = (above[c][0].as_py() for c in ("lefts", "rights", "subroot", "root"))
    paths = [held.path(at) for at in range(table.num_rows)]
    return table.select(["known", "part", "pos"]).append_column(
        "lefts", pa.array([[left.decode() for left, _ in path] + lefts for path in paths], pa.list_(pa.string()))
    ).append_column(
        "rights", pa.array([[right.decode() for _, right in path] + rights for path in paths], pa.list_(pa.string()))
    ).append_column("subroot", pa.array([subroot] * len(paths), pa.string())).append_column("root", pa.array([root] * len(paths), pa.string()))


def _proofs(table: pa.Table, above: pa.Table) -> pa.Table:
    """Proof digests of a block's rows, and the root that each row gives as it is found now."""
    table, held = _block(table)
    lefts, rights, subroot, root = (above[c][0].as_py() for c in ("lefts", "rights", "subroot", "root"))
    outer = "".join(left + right for left, right in zip(lefts, rights)).encode()
    # One state per level above the block serves all its rows.
    resumed = [(sha256(left.encode()), right.encode()) for left, right in zip(lefts, rights)]
    proofs, folded = [], []
    for at, found in enumerate(table["found"].to_pylist()):
        proofs.append(sha256(b"".join(left + right for left, right in held.path(at)) + outer).hexdigest())
        top = held.fold(at, found.encode())
        for before, right in resumed:
            state = before.copy()
            state.update(top + right)
            top = state.hexdigest().encode()
        folded.append(top.decode())
    n = table.num_rows
    return pa.table({
        "key": table["key"], "leaf": table["node"], "subroot": pa.array([subroot] * n, pa.string()), "root": pa.array([root] * n, pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
    })


def _grouped(tier: DataFrame):
    return tier.groupBy(*_GROUP, F.floor(F.col("pos") / _BLOCK).cast("bigint").alias("block"))


def _tiers(rows: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """``rows``, and above them ever smaller tiers of block tops, to one node for each part."""
    tiers, most = [rows], rows.agg(F.max("total")).first()[0] or 0
    while most > 1 or len(tiers) == 1:
        tops = _grouped(tiers[-1].select(*_GROUP, "pos", "total", "node")).applyInArrow(_top, "known boolean, part string, pos bigint, total bigint, node string")
        tiers.append(scratch.materialize(tops, f"{name}-{len(tiers)}"))
        most = -(-most // _BLOCK)
    return tiers


def _descend(tiers: list[DataFrame], paths: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Paths of the blocks of the lowest tier, from those of the highest."""
    for number, tier in reversed(list(enumerate(tiers[1:-1], 1))):
        paths = _grouped(tier).cogroup(paths.groupBy(*_GROUP, "pos")).applyInArrow(_paths, _PATH)
        paths = scratch.materialize(paths, f"{name}-paths-{number}")
    return paths


def manifest(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Root, proof and check of every row.

    ``rows`` has the columns ``part`` (text), ``key``, ``leaf`` (the digest the
    tree is built of) and ``found`` (the digest of the row as it is now). Returns
    ``key``, ``leaf``, ``subroot`` (of its part), ``root``, ``proof_sha256`` (over
    the digests beside its path, from the bottom up and left to right),
    ``folded_root`` (what ``found`` gives with that proof) and ``verified``.
    """
    nodes = rows.select(F.col("part").isNotNull().alias("known"), F.coalesce("part", F.lit("")).alias("part"), "key", F.col("leaf").alias("node"), "found")
    # Digests are written first: dealing rows by ranges reads its input twice.
    leaves = numbered(scratch.materialize(nodes, "leaves"), ("key", "node"), scratch, "dealt", within=_GROUP)
    lower = _tiers(leaves, scratch, "tier")
    subroots = lower[-1].select(F.lit(True).alias("known"), F.lit("").alias("part"), F.struct("known", "part").alias("key"), "node")
    upper = _tiers(numbered(subroots, ("key", "node"), scratch, "subroots", within=_GROUP), scratch, "upper")

    none = F.array().cast("array<string>")
    top = upper[-1].select(*_GROUP, "pos", none.alias("lefts"), none.alias("rights"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = _descend(upper, top, scratch, "upper")
    above = _grouped(upper[0]).cogroup(above.groupBy(*_GROUP, "pos")).applyInArrow(_paths, _PATH)
    above = upper[0].select("pos", F.col("key.known").alias("known"), F.col("key.part").alias("part"), F.col("node").alias("own")).join(above.drop(*_GROUP), "pos")
    above = above.select(*_GROUP, F.lit(0).cast("bigint").alias("pos"), "lefts", "rights", F.col("own").alias("subroot"), "root")
    above = _descend(lower, scratch.materialize(above, "parts"), scratch, "tier")

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = _grouped(leaves).cogroup(above.groupBy(*_GROUP, "pos")).applyInArrow(_proofs, schema)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
