"""A quick preview of how many rows each keyed table keeps.

Before a long strip run, the operator wants rough output sizes. The preview
reads only key columns, computes every parent key set exactly (the keep set
is exact), and tests a Bernoulli sample of each child table's keys against
them, scaling the surviving count by the sampling fraction. With ``n`` rows
and a kept share ``p`` the standard error is ``sqrt(n·p·(1-p)/fraction)``
rows, so the relative error shrinks as tables grow.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.operators import subset as sb
from carveout.policy import KeyRule, Policy


def estimate_kept_rows(
    tables: Mapping[str, DataFrame],
    tests: Mapping[str, list[tuple[KeyRule, str]]],
    keep_keys: DataFrame,
    policy: Policy,
    fraction: float = 0.1,
    seed: int = 17,
    exact: tuple[str, ...] = (),
) -> DataFrame:
    """Estimated surviving rows per table: (table_name, est_rows_out).

    ``tests`` gives each table's (pass, column) key tests; parents are cut by
    their own earlier-pass tests before their keys are taken. Tables named in
    ``exact`` are counted without sampling.
    """
    by_lower = {n.lower(): n for n in tables}

    def parent_set(rule: KeyRule) -> DataFrame:
        if rule.parent_table.lower() == policy.keep_set_table.lower():
            return keep_keys
        name = by_lower[rule.parent_table.lower()]
        earlier = [(c, parent_set(r)) for r, c in tests.get(name, []) if r.pass_no < rule.pass_no]
        cols = sorted({rule.parent_key} | {c for c, _ in earlier})
        return sb.parent_keys(sb.cut(tables[name].select(*cols), earlier), rule.parent_key)

    key_sets = {r.pass_no: parent_set(r) for r in policy.key_rules if _used(r, tests)}
    parts = []
    for name, table_tests in tests.items():
        if not table_tests:
            continue
        cols = sorted({c for _, c in table_tests})
        f = 1.0 if name in exact else fraction
        base = tables[name].select(*cols)
        sample = base if f >= 1.0 else base.sample(fraction=f, seed=seed)
        survived = sb.cut(sample, [(c, key_sets[r.pass_no]) for r, c in table_tests])
        parts.append(
            survived.agg((F.count(F.lit(1)) / F.lit(f)).alias("est_rows_out")).select(
                F.lit(name).alias("table_name"), "est_rows_out"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _used(rule: KeyRule, tests: Mapping[str, list[tuple[KeyRule, str]]]) -> bool:
    return any(r.pass_no == rule.pass_no for t in tests.values() for r, _ in t)
