"""Choosing persons whose rows fit a limit, in an order of preference.

The rule is greedy: persons are gone through in order, and everyone whose rows
still fit is kept. Done one by one that would be a single long task. But what
is left of the budget only shrinks, which allows large steps:

* A person who did not fit once never fits later, so only their first place in
  the order counts.
* While at least a quarter of what a step began with is left, everyone who costs
  no more than that quarter fits. A running total over all of them, summed in
  blocks by many tasks, finds the place where less is left, or where somebody
  more costly fits before that. Each step therefore uses up a quarter or more,
  and their number grows with the logarithm of the budget, not with the persons.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carveout.functions.columns import key_norm
from carveout.functions.numbering import numbered
from carveout.operators.subset import PKEY, Edge, parent_keys
from carveout.sources.scratch import Scratch

BLOCK_BITS = 16
"""Places that agree but for these lowest bits are summed by one task."""


def person_costs(tables: Mapping[str, DataFrame], owners: Mapping[str, str], through: list[Edge]) -> DataFrame:
    """Rows that each person brings along: ``_k`` (normalized key) and ``row_cost``.

    ``owners`` names the person key of each table. A table in ``through`` has
    none; its rows belong to the persons of the parent rows they point at.
    """
    counts = [
        tables[name].where(F.col(key).isNotNull()).groupBy(key_norm(key).alias("_k")).agg(F.count(F.lit(1)).alias("n")) for name, key in owners.items()
    ]
    for edge in through:
        rows = parent_keys(tables[edge.child], edge.column).groupBy(PKEY).agg(F.count(F.lit(1)).alias("n"))
        parent = tables[edge.parent].select(key_norm(edge.parent_key).alias(PKEY), key_norm(owners[edge.parent]).alias("_k")).where("_k is not null").distinct()
        counts.append(rows.join(parent, PKEY).groupBy("_k").agg(F.sum("n").alias("n")))
    return reduce(DataFrame.unionByName, counts).groupBy("_k").agg(F.sum("n").alias("row_cost"))


def ranked_candidates(scored: DataFrame, costs: DataFrame, scratch: Scratch) -> DataFrame:
    """Every candidate's first place: by rank in their practice and slot, then cost, practice and slot.

    Ranks follow activity, then key. They are numbered by ranges, as one slot
    may hold a large share of all persons.
    """
    scored = scratch.materialize(scored.withColumn("less_active", -F.col("encounters")), "scored")
    ranked = numbered(scored, ("less_active", "_k", "person_id"), scratch, "ranks", within=("practice_id", "slot"))
    place = F.struct((F.col("pos") + 1).cast("int").alias("rank"), "row_cost", "practice_id", "slot", "person_id")
    first = ranked.select("_k", "practice_id", "slot", "person_id", "pos").join(costs, "_k").groupBy("_k").agg(F.min(place).alias("first"))
    return scratch.materialize(first.select("first.*"), "candidates")


def fit_budget(candidates: DataFrame, order: tuple[str, ...], cost: str, budget: int, scratch: Scratch) -> DataFrame:
    """The candidates that a greedy pass in ``order`` keeps within ``budget``.

    ``order`` must tell all rows apart. Every row whose ``cost`` still fits is
    kept, the others are passed over.
    """
    rows = scratch.materialize(numbered(candidates, order, scratch, "ordered").drop("total"), "places")
    block = F.shiftright("pos", BLOCK_BITS)
    so_far = Window.partitionBy("block").orderBy("pos")
    blocks = Window.orderBy("block")
    kept, start, left = F.lit(False), -1, budget
    while True:
        small = F.col(cost) * 4 <= left
        live = rows.where((F.col("pos") > start) & (F.col(cost) <= left)).select("pos", F.col(cost).alias("cost"), F.when(small, F.col(cost)).otherwise(0).alias("sure"), block.alias("block"))
        sums = live.groupBy("block").agg(F.sum("sure").alias("sure"))
        sums = sums.select("block", (F.sum("sure").over(blocks) - F.col("sure")).alias("earlier"))
        used = live.withColumn("used", F.sum("sure").over(so_far) - F.col("sure")).join(sums, "block").withColumn("used", F.col("used") + F.col("earlier") + F.col("cost"))
        # The first place after which less than a quarter is left, or where a costly row fits.
        turn = F.when(F.col("sure") < F.col("cost"), F.col("used") <= left).otherwise((left - F.col("used")) * 4 < left)
        stop = used.where(turn).agg(F.min(F.struct("pos", "used")).alias("stop")).first().stop
        if stop is None:
            return rows.where(kept | ((F.col("pos") > start) & small)).drop("pos")
        kept = kept | (F.col("pos").between(start + 1, stop.pos) & small) | (F.col("pos") == stop.pos)
        start, left = stop.pos, left - stop.used
