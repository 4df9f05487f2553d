"""Few persons who together show every value in use.

A copy of the most active persons misses what is rare: a provider with few
patients, a status that hardly occurs. Here the first pick is the person who
shows the most different values (cases), and each further pick shows the most
that no earlier one does.

What a person would add only shrinks as others are picked, so an old count is an
upper bound. Persons are therefore fetched in blocks, those who add most first.
Picks are made from a block as long as its best beats the bound of everyone
outside it; then what all persons add is counted anew. Of persons who show the
same cases only the first is looked at, as the others never add anything.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from carveout.functions.columns import key_norm, name_norm
from carveout.functions.frames import literal_frame
from carveout.sources.scratch import Scratch

BLOCK = 2_000
"""Persons fetched at once, each with the cases that are still missing."""

PICKS = StructType(
    [
        StructField("pick", IntegerType()),
        StructField("person_id", StringType()),
        StructField("new_cases", LongType()),
        StructField("covered_cases", LongType()),
    ]
)


def shown_cases(tables: Mapping[str, DataFrame], columns: Mapping[str, tuple[str, Sequence[str]]]) -> DataFrame:
    """``_k`` (normalized person key) and ``case``: every value that a person's rows hold, once.

    ``columns`` names each table's person key and the columns whose values
    count. Letter case and trailing blanks make no difference; null and blank
    values are no cases; equal values of two columns are two cases.
    """

    def of_table(table: str, owner: str, names: Sequence[str]) -> DataFrame:
        values = [F.when(F.trim(name) != "", F.concat(F.lit(f"{table}.{name}="), name_norm(name))) for name in names]
        return tables[table].select(key_norm(owner).alias("_k"), F.explode(F.array(*values)).alias("case"))

    rows = reduce(DataFrame.unionByName, [of_table(table, *named) for table, named in columns.items()])
    return rows.where("_k is not null and case is not null").distinct()


def _from_block(block: list, bound: tuple[int, str] | None) -> Iterator[tuple[str, set[str]]]:
    """Picks and what each adds, while none outside the block can come first.

    ``bound`` is the place in the order, (-cases, key), of the first one outside.
    """
    seen: set[str] = set()
    heap = [(-len(row.cases), row.first._k, row.first.person_id, set(row.cases)) for row in block]
    heapq.heapify(heap)
    while heap:
        _, key, person, cases = heapq.heappop(heap)
        cases -= seen
        place = (-len(cases), key)
        if heap and place > heap[0][:2]:
            heapq.heappush(heap, (*place, person, cases))
        elif not cases or (bound is not None and place > bound):
            return
        else:
            seen |= cases
            yield person, cases


def cover_cases(candidates: DataFrame, shown: DataFrame, scratch: Scratch, block: int = BLOCK) -> DataFrame:
    """The picks in order: ``pick``, ``person_id``, ``new_cases`` and ``covered_cases``.

    ``candidates`` has ``person_id``; ties go to the lowest key. There are at most
    as many picks as cases, which are codes and names of places, not data.
    """
    persons = candidates.select(key_norm("person_id").alias("_k"), "person_id")
    sets = shown.join(persons, "_k").groupBy("_k", "person_id").agg(F.array_sort(F.collect_list("case")).alias("cases"))
    sets = scratch.materialize(sets.groupBy("cases").agg(F.min(F.struct("_k", "person_id")).alias("first")), "case-sets")
    picks, covered = [], []
    while True:
        missing = F.array_except("cases", F.from_json(F.lit(json.dumps(covered)), "array<string>"))
        left = sets.select("first", missing.alias("cases")).where(F.size("cases") > 0)
        rows = left.orderBy(F.size("cases").desc(), "first._k").limit(block + 1).collect()
        if not rows:
            return literal_frame(scratch.spark, picks, PICKS)
        bound = (-len(rows[block].cases), rows[block].first._k) if len(rows) > block else None
        for person, cases in _from_block(rows[:block], bound):
            covered.extend(cases)
            picks.append((len(picks) + 1, person, len(cases), len(covered)))
