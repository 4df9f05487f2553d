"""Differences between two copies of a table, against a comparison row by row."""

from __future__ import annotations

import random

import pytest

from carveout.operators.compare import compare_tables
from carveout.sources.scratch import Scratch

SCHEMA = "id string, a string, b string, n bigint, t timestamp_ntz"


def differences(spark, old, new):
    frames = [spark.createDataFrame([(k, *v) for k, v in rows.items()], SCHEMA) for rows in (old, new)]
    got = compare_tables(*frames, "id", Scratch(spark)).collect()
    found = {r.row_key: (r.change, r.changed_columns) for r in got}
    assert len(found) == len(got)
    return found


def test_every_difference_is_listed(spark):
    rng = random.Random(4)
    row = lambda: (rng.choice(["x", "X", "x ", "", None]), rng.choice(["", "1:x", None]), rng.choice([0, 1, None]), None)
    old, new = ({f"k{rng.randrange(300)}": row() for _ in range(200)} for _ in range(2))
    want = {k: ("removed", "") for k in old.keys() - new.keys()} | {k: ("added", "") for k in new.keys() - old.keys()}
    for k in old.keys() & new.keys():
        names = [name for name, was, now in zip("abnt", old[k], new[k], strict=True) if was != now]
        if names:
            want[k] = ("changed", ",".join(names))
    assert differences(spark, old, new) == want
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert differences(spark, new, old) == {k: (swapped[change], names) for k, (change, names) in want.items()}
    assert differences(spark, old, old) == {}


def test_other_columns_are_refused(spark):
    with pytest.raises(ValueError, match="different columns"):
        compare_tables(spark.range(1), spark.range(1).selectExpr("cast(id as int) id"), "id", Scratch(spark))
