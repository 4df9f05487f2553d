"""Copies within a limit, against one plain pass over the candidates."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from conftest import duck

from carveout.operators import budget as bg
from carveout.plans import budget_run, select_jobs
from carveout.plans.clinic import clinic_policy
from carveout.plans.extract import open_extract
from carveout.sources.scratch import Scratch


def greedy(costs, left):
    kept = []
    for place, cost in enumerate(costs):
        if cost <= left:
            kept.append(place)
            left -= cost
    return kept


@pytest.mark.parametrize("budget", [0, 1, 57, 400, 5_000, 10**7])
def test_large_steps_equal_a_plain_pass(spark, monkeypatch, budget):
    monkeypatch.setattr(bg, "BLOCK_BITS", 3)
    rng = random.Random(budget)
    costs = [rng.choice([0, 1, 2, 3, 10, rng.randrange(1, 60), rng.randrange(1, 3000)]) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(costs)), "place int, cost long")
    got = bg.fit_budget(rows, ("place",), "cost", budget, Scratch(spark)).collect()
    assert sorted(r.place for r in got) == greedy(costs, budget)


def test_no_candidates(spark):
    assert bg.fit_budget(spark.createDataFrame([], "place int, cost long"), ("place",), "cost", 9, Scratch(spark)).collect() == []


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_copy_of_the_clinic(spark, request, where):
    location = request.getfixturevalue(where)
    con = duck(location)
    rows_of = lambda sql: con.sql(sql).fetchall()
    cost = Counter()
    for table, key in budget_run.OWNERS.items():
        cost.update(dict(rows_of(f"select upper({key}), count(*) from {table} where {key} is not null group by 1")))
    through = "from trans_detail d join transactions t on upper(d.trans_id) = upper(t.trans_id) where t.person_id is not null"
    cost.update(dict(rows_of(f"select upper(t.person_id), count(*) {through} group by 1")))
    budget = sum(rows_of(f"select count(*) from {t}")[0][0] for t in budget_run.BUDGET_TABLES) // 20
    ranked = select_jobs.top_k_per_cohort(spark, location, 10**9).collect()
    left, want = budget, {}
    for r in sorted(ranked, key=lambda r: (r["rank"], cost[r.person_id.upper()], r.practice_id, r.slot)):
        rows = cost[r.person_id.upper()]
        if r.person_id not in want and rows <= left:
            want[r.person_id] = (r.practice_id, r.slot, r["rank"], rows)
            left -= rows

    scratch = Scratch(spark)
    db = open_extract(spark, location, ("practice", *budget_run.BUDGET_TABLES))
    got = budget_run.write_within_budget(db, clinic_policy(), scratch.table_path("copy"), scratch)
    assert {r.person_id: (r.practice_id, r.slot, r["rank"], r.row_cost) for r in got.collect()} == want and want
    written = {t: spark.read.parquet(scratch.table_path(f"copy/{t}")) for t in budget_run.BUDGET_TABLES}
    assert sum(df.count() for df in written.values()) <= budget
    assert {r.person_id for r in written["person"].collect()} == set(want)
    assert written["trans_detail"].join(written["transactions"], "trans_id", "left_anti").count() == 0
