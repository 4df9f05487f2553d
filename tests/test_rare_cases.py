"""Persons who show all cases, against a plain greedy selection."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import duck

from carveout.operators import rare_cases as rc
from carveout.plans import select_jobs
from carveout.sources.scratch import Scratch


def greedy(shown):
    picks, seen = [], set()
    while True:
        person = min(shown, key=lambda p: (-len(shown[p] - seen), p), default=None)
        if person is None or not shown[person] - seen:
            return picks
        new = len(shown[person] - seen)
        seen |= shown[person]
        picks.append((len(picks) + 1, person, new, len(seen)))


@pytest.mark.parametrize("block", [1, 3, 50])
def test_blocks_equal_a_plain_selection(spark, block):
    rng = random.Random(block)
    shown = {f"P{i:03}": {f"c{int(40 * rng.random() ** 2)}" for _ in range(rng.randrange(9))} for i in range(80)}
    persons = spark.createDataFrame([(p.lower(),) for p in shown], "person_id string")
    cases = spark.createDataFrame([(p, c) for p, found in shown.items() for c in found], "_k string, case string")
    got = rc.cover_cases(persons, cases, Scratch(spark), block).collect()
    assert [(r.pick, r.person_id.upper(), r.new_cases, r.covered_cases) for r in got] == greedy(shown)


def test_nobody_shows_anything(spark):
    persons, cases = spark.createDataFrame([("a",)], "person_id string"), spark.createDataFrame([], "_k string, case string")
    assert rc.cover_cases(persons, cases, Scratch(spark)).collect() == []


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_cases_of_the_clinic(spark, request, where):
    location = request.getfixturevalue(where)
    con, shown = duck(location), defaultdict(set)
    persons = {p.upper(): p for p, name in con.sql("select person_id, last_name from person").fetchall() if not (name or "").lower().startswith("testt")}
    for table, (owner, columns) in select_jobs.CASES.items():
        for column in columns:
            for person, value in con.sql(f"select distinct upper({owner}), lower(rtrim({column}, ' ')) from {table}").fetchall():
                if person in persons and value:
                    shown[person].add((table, column, value))
    want = [(pick, persons[p], new, covered) for pick, p, new, covered in greedy(shown)]
    assert [tuple(r) for r in select_jobs.select_rare_cases(spark, location).collect()] == want and want
